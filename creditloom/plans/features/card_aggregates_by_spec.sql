-- A summary of each card.
WITH present AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM credit_card_balance
)
SELECT
    sk_id_prev,
    count(months_balance) AS loan_months_balance_count,
    count(DISTINCT months_balance) AS loan_months_balance_nunique,
    min(months_balance)::INT AS loan_months_balance_min,
    max(months_balance)::INT AS loan_months_balance_max,
    count(DISTINCT amt_credit_limit_actual) AS loan_amt_credit_limit_actual_nunique,
    min(amt_credit_limit_actual)::INT AS loan_amt_credit_limit_actual_min,
    max(amt_credit_limit_actual)::INT AS loan_amt_credit_limit_actual_max,
    nullif(avg(amt_balance), 'NaN') AS loan_amt_balance_mean,
    max(amt_balance)::DOUBLE AS loan_amt_balance_max,
    count(amt_drawings_atm_current) AS loan_amt_drawings_atm_current_count,
    nullif(avg(amt_drawings_atm_current), 'NaN') AS loan_amt_drawings_atm_current_mean,
    nullif(coalesce(sum(amt_drawings_atm_current), 0), 'NaN') AS loan_amt_drawings_atm_current_sum,
    count(amt_payment_current) AS loan_amt_payment_current_count,
    max(amt_payment_current)::DOUBLE AS loan_amt_payment_current_max,
    nullif(coalesce(sum(amt_payment_current), 0), 'NaN') AS loan_amt_payment_current_sum,
    max(sk_dpd)::INT AS loan_sk_dpd_max,
    sum(sk_dpd)::BIGINT AS loan_sk_dpd_sum
FROM present
GROUP BY sk_id_prev
