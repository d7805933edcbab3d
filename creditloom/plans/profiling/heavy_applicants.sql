-- Applicants with at least 0.5% of the rows of a history.
WITH history AS (
    SELECT 'previous_application' AS table_name, sk_id_curr FROM previous_application
    UNION ALL
    SELECT 'bureau' AS table_name, sk_id_curr FROM bureau
    UNION ALL
    SELECT 'pos_cash_balance' AS table_name, sk_id_curr FROM pos_cash_balance
    UNION ALL
    SELECT 'installments_payments' AS table_name, sk_id_curr FROM installments_payments
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, sk_id_curr FROM credit_card_balance
)
SELECT
    table_name,
    sk_id_curr,
    count(*) AS est_rows,
    (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS n_table_rows
FROM history
GROUP BY table_name, sk_id_curr
QUALIFY 200 * est_rows >= n_table_rows
