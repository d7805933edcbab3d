-- Earlier applications without placeholder dates, and with gaps, ratios and the implied interest rate.
WITH present AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM previous_application
),
dated AS (
    SELECT * REPLACE (
        nullif(days_first_drawing, 365243) AS days_first_drawing,
        nullif(days_first_due, 365243) AS days_first_due,
        nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
        nullif(days_last_due, 365243) AS days_last_due,
        nullif(days_termination, 365243) AS days_termination
    )
    FROM present
)
SELECT
    *,
    nullif(amt_application::DOUBLE - amt_credit, 'NaN') AS prev_credit_diff,
    nullif(amt_application::DOUBLE - amt_goods_price, 'NaN') AS prev_goods_diff,
    nullif(amt_credit::DOUBLE / amt_application, 'NaN') AS prev_credit_appl_ratio,
    nullif(amt_goods_price::DOUBLE / amt_application, 'NaN') AS prev_goods_appl_ratio,
    nullif(days_last_due_1st_version::DOUBLE - days_last_due, 'NaN') AS prev_days_last_due_diff,
    nullif((amt_annuity::DOUBLE * cnt_payment / amt_credit - 1) / cnt_payment, 'NaN') AS prev_interests_rate
FROM dated
