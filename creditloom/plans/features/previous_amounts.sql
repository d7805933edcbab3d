-- Amounts and timing of each applicant's earlier applications.
SELECT
    sk_id_curr,
    count(sk_id_curr) AS prev_sk_id_curr_count,
    nullif(avg(amt_credit), 'NaN') AS prev_amt_credit_mean,
    max(amt_credit)::DOUBLE AS prev_amt_credit_max,
    nullif(coalesce(sum(amt_credit), 0), 'NaN') AS prev_amt_credit_sum,
    nullif(avg(amt_annuity), 'NaN') AS prev_amt_annuity_mean,
    max(amt_annuity)::DOUBLE AS prev_amt_annuity_max,
    nullif(coalesce(sum(amt_annuity), 0), 'NaN') AS prev_amt_annuity_sum,
    nullif(avg(amt_application), 'NaN') AS prev_amt_application_mean,
    max(amt_application)::DOUBLE AS prev_amt_application_max,
    nullif(coalesce(sum(amt_application), 0), 'NaN') AS prev_amt_application_sum,
    nullif(avg(amt_down_payment), 'NaN') AS prev_amt_down_payment_mean,
    max(amt_down_payment)::DOUBLE AS prev_amt_down_payment_max,
    nullif(coalesce(sum(amt_down_payment), 0), 'NaN') AS prev_amt_down_payment_sum,
    nullif(avg(amt_goods_price), 'NaN') AS prev_amt_goods_price_mean,
    max(amt_goods_price)::DOUBLE AS prev_amt_goods_price_max,
    nullif(coalesce(sum(amt_goods_price), 0), 'NaN') AS prev_amt_goods_price_sum,
    min(rate_down_payment)::DOUBLE AS prev_rate_down_payment_min,
    max(rate_down_payment)::DOUBLE AS prev_rate_down_payment_max,
    nullif(avg(rate_down_payment), 'NaN') AS prev_rate_down_payment_mean,
    min(days_decision)::INT AS prev_days_decision_min,
    max(days_decision)::INT AS prev_days_decision_max,
    nullif(avg(days_decision), 'NaN') AS prev_days_decision_mean,
    nullif(avg(cnt_payment), 'NaN') AS prev_cnt_payment_mean,
    nullif(coalesce(sum(cnt_payment), 0), 'NaN') AS prev_cnt_payment_sum,
    nullif(avg(prev_credit_diff), 'NaN') AS prev_prev_credit_diff_mean,
    max(prev_credit_diff)::DOUBLE AS prev_prev_credit_diff_max,
    nullif(coalesce(sum(prev_credit_diff), 0), 'NaN') AS prev_prev_credit_diff_sum,
    nullif(avg(prev_credit_appl_ratio), 'NaN') AS prev_prev_credit_appl_ratio_mean,
    max(prev_credit_appl_ratio)::DOUBLE AS prev_prev_credit_appl_ratio_max,
    nullif(avg(prev_goods_diff), 'NaN') AS prev_prev_goods_diff_mean,
    max(prev_goods_diff)::DOUBLE AS prev_prev_goods_diff_max,
    nullif(coalesce(sum(prev_goods_diff), 0), 'NaN') AS prev_prev_goods_diff_sum,
    nullif(avg(prev_goods_appl_ratio), 'NaN') AS prev_prev_goods_appl_ratio_mean,
    max(prev_goods_appl_ratio)::DOUBLE AS prev_prev_goods_appl_ratio_max,
    nullif(avg(prev_days_last_due_diff), 'NaN') AS prev_prev_days_last_due_diff_mean,
    max(prev_days_last_due_diff)::DOUBLE AS prev_prev_days_last_due_diff_max,
    nullif(coalesce(sum(prev_days_last_due_diff), 0), 'NaN') AS prev_prev_days_last_due_diff_sum,
    nullif(avg(prev_interests_rate), 'NaN') AS prev_prev_interests_rate_mean,
    max(prev_interests_rate)::DOUBLE AS prev_prev_interests_rate_max
FROM ${previous_row_features}
GROUP BY sk_id_curr
