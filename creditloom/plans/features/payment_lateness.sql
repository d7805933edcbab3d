-- Payments with NaN as NULL, and with their days late and shortfall.
WITH present AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM installments_payments
)
SELECT
    *,
    nullif(days_entry_payment::DOUBLE - days_instalment, 'NaN') AS days_late,
    nullif(amt_instalment::DOUBLE - amt_payment, 'NaN') AS shortfall
FROM present
