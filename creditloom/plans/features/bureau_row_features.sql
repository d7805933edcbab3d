-- Bureau loans with date gaps, the debt ratio and gap, and overdue flags.
WITH present AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM bureau
)
SELECT
    *,
    nullif(days_credit_enddate::DOUBLE - days_enddate_fact, 'NaN') AS bureau_enddate_fact_diff,
    days_credit::DOUBLE - days_enddate_fact AS bureau_credit_fact_diff,
    days_credit::DOUBLE - days_credit_enddate AS bureau_credit_enddate_diff,
    nullif(amt_credit_sum_debt::DOUBLE / amt_credit_sum, 'NaN') AS bureau_credit_debt_ratio,
    nullif(amt_credit_sum_debt::DOUBLE - amt_credit_sum, 'NaN') AS bureau_credit_debt_diff,
    if(credit_day_overdue > 0, 1, 0) AS bureau_is_dpd,
    if(credit_day_overdue > 120, 1, 0) AS bureau_is_dpd_over120
FROM present
