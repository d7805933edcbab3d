-- Aggregates over all monthly rows of all of an applicant's bureau loans.
WITH months AS (
    SELECT
        sk_id_curr,
        months_balance,
        if(status IN ('1', '2', '3', '4', '5'), 1, 0) AS bureau_bal_is_dpd,
        if(status = '5', 1, 0) AS bureau_bal_is_dpd_over120
    FROM bureau_balance
    JOIN bureau USING (sk_id_bureau)
)
SELECT
    sk_id_curr,
    count(sk_id_curr) AS bureau_bal_sk_id_curr_count,
    min(months_balance)::INT AS bureau_bal_months_balance_min,
    max(months_balance)::INT AS bureau_bal_months_balance_max,
    nullif(avg(months_balance), 'NaN') AS bureau_bal_months_balance_mean,
    nullif(avg(bureau_bal_is_dpd), 'NaN') AS bureau_bal_bureau_bal_is_dpd_mean,
    sum(bureau_bal_is_dpd)::BIGINT AS bureau_bal_bureau_bal_is_dpd_sum,
    nullif(avg(bureau_bal_is_dpd_over120), 'NaN') AS bureau_bal_bureau_bal_is_dpd_over120_mean,
    sum(bureau_bal_is_dpd_over120)::BIGINT AS bureau_bal_bureau_bal_is_dpd_over120_sum
FROM months
GROUP BY sk_id_curr
