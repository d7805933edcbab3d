-- Aggregates over all of an applicant's bureau loans.
SELECT
    sk_id_curr,
    count(sk_id_bureau) AS bureau_sk_id_bureau_count,
    min(days_credit)::INT AS bureau_days_credit_min,
    max(days_credit)::INT AS bureau_days_credit_max,
    nullif(avg(days_credit), 'NaN') AS bureau_days_credit_mean,
    min(credit_day_overdue)::INT AS bureau_credit_day_overdue_min,
    max(credit_day_overdue)::INT AS bureau_credit_day_overdue_max,
    nullif(avg(credit_day_overdue), 'NaN') AS bureau_credit_day_overdue_mean,
    min(days_credit_enddate)::DOUBLE AS bureau_days_credit_enddate_min,
    max(days_credit_enddate)::DOUBLE AS bureau_days_credit_enddate_max,
    nullif(avg(days_credit_enddate), 'NaN') AS bureau_days_credit_enddate_mean,
    min(days_enddate_fact)::DOUBLE AS bureau_days_enddate_fact_min,
    max(days_enddate_fact)::DOUBLE AS bureau_days_enddate_fact_max,
    nullif(avg(days_enddate_fact), 'NaN') AS bureau_days_enddate_fact_mean,
    max(amt_credit_max_overdue)::DOUBLE AS bureau_amt_credit_max_overdue_max,
    nullif(avg(amt_credit_max_overdue), 'NaN') AS bureau_amt_credit_max_overdue_mean,
    max(amt_credit_sum)::DOUBLE AS bureau_amt_credit_sum_max,
    nullif(avg(amt_credit_sum), 'NaN') AS bureau_amt_credit_sum_mean,
    nullif(coalesce(sum(amt_credit_sum), 0), 'NaN') AS bureau_amt_credit_sum_sum,
    max(amt_credit_sum_debt)::DOUBLE AS bureau_amt_credit_sum_debt_max,
    nullif(avg(amt_credit_sum_debt), 'NaN') AS bureau_amt_credit_sum_debt_mean,
    nullif(coalesce(sum(amt_credit_sum_debt), 0), 'NaN') AS bureau_amt_credit_sum_debt_sum,
    max(amt_credit_sum_overdue)::DOUBLE AS bureau_amt_credit_sum_overdue_max,
    nullif(avg(amt_credit_sum_overdue), 'NaN') AS bureau_amt_credit_sum_overdue_mean,
    nullif(coalesce(sum(amt_credit_sum_overdue), 0), 'NaN') AS bureau_amt_credit_sum_overdue_sum,
    max(amt_annuity)::DOUBLE AS bureau_amt_annuity_max,
    nullif(avg(amt_annuity), 'NaN') AS bureau_amt_annuity_mean,
    nullif(coalesce(sum(amt_annuity), 0), 'NaN') AS bureau_amt_annuity_sum,
    min(bureau_enddate_fact_diff)::DOUBLE AS bureau_bureau_enddate_fact_diff_min,
    max(bureau_enddate_fact_diff)::DOUBLE AS bureau_bureau_enddate_fact_diff_max,
    nullif(avg(bureau_enddate_fact_diff), 'NaN') AS bureau_bureau_enddate_fact_diff_mean,
    min(bureau_credit_fact_diff)::DOUBLE AS bureau_bureau_credit_fact_diff_min,
    max(bureau_credit_fact_diff)::DOUBLE AS bureau_bureau_credit_fact_diff_max,
    nullif(avg(bureau_credit_fact_diff), 'NaN') AS bureau_bureau_credit_fact_diff_mean,
    min(bureau_credit_enddate_diff)::DOUBLE AS bureau_bureau_credit_enddate_diff_min,
    max(bureau_credit_enddate_diff)::DOUBLE AS bureau_bureau_credit_enddate_diff_max,
    nullif(avg(bureau_credit_enddate_diff), 'NaN') AS bureau_bureau_credit_enddate_diff_mean,
    min(bureau_credit_debt_ratio)::DOUBLE AS bureau_bureau_credit_debt_ratio_min,
    max(bureau_credit_debt_ratio)::DOUBLE AS bureau_bureau_credit_debt_ratio_max,
    nullif(avg(bureau_credit_debt_ratio), 'NaN') AS bureau_bureau_credit_debt_ratio_mean,
    min(bureau_credit_debt_diff)::DOUBLE AS bureau_bureau_credit_debt_diff_min,
    max(bureau_credit_debt_diff)::DOUBLE AS bureau_bureau_credit_debt_diff_max,
    nullif(avg(bureau_credit_debt_diff), 'NaN') AS bureau_bureau_credit_debt_diff_mean,
    nullif(avg(bureau_is_dpd), 'NaN') AS bureau_bureau_is_dpd_mean,
    sum(bureau_is_dpd)::BIGINT AS bureau_bureau_is_dpd_sum,
    nullif(avg(bureau_is_dpd_over120), 'NaN') AS bureau_bureau_is_dpd_over120_mean,
    sum(bureau_is_dpd_over120)::BIGINT AS bureau_bureau_is_dpd_over120_sum
FROM ${bureau_row_features}
GROUP BY sk_id_curr
