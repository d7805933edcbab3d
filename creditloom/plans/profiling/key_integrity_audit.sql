-- Orphans and skew on every link between the tables.
WITH links (child_table, key_column) AS (VALUES
    ('previous_application', 'sk_id_curr'),
    ('bureau', 'sk_id_curr'),
    ('pos_cash_balance', 'sk_id_curr'),
    ('installments_payments', 'sk_id_curr'),
    ('credit_card_balance', 'sk_id_curr'),
    ('pos_cash_balance', 'sk_id_prev'),
    ('installments_payments', 'sk_id_prev'),
    ('credit_card_balance', 'sk_id_prev'),
    ('bureau_balance', 'sk_id_bureau')
),
children (child_table, key_column, id) AS (
    SELECT 'previous_application', 'sk_id_curr', sk_id_curr FROM previous_application
    UNION ALL
    SELECT 'bureau', 'sk_id_curr', sk_id_curr FROM bureau
    UNION ALL
    SELECT 'pos_cash_balance', 'sk_id_curr', sk_id_curr FROM pos_cash_balance
    UNION ALL
    SELECT 'installments_payments', 'sk_id_curr', sk_id_curr FROM installments_payments
    UNION ALL
    SELECT 'credit_card_balance', 'sk_id_curr', sk_id_curr FROM credit_card_balance
    UNION ALL
    SELECT 'pos_cash_balance', 'sk_id_prev', sk_id_prev FROM pos_cash_balance
    UNION ALL
    SELECT 'installments_payments', 'sk_id_prev', sk_id_prev FROM installments_payments
    UNION ALL
    SELECT 'credit_card_balance', 'sk_id_prev', sk_id_prev FROM credit_card_balance
    UNION ALL
    SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau FROM bureau_balance
),
parents (key_column, id, known) AS (
    SELECT 'sk_id_curr', sk_id_curr, true FROM application_train
    UNION ALL
    SELECT 'sk_id_curr', sk_id_curr, true FROM application_test
    UNION ALL
    SELECT 'sk_id_prev', sk_id_prev, true FROM previous_application
    UNION ALL
    SELECT 'sk_id_bureau', sk_id_bureau, true FROM bureau
),
sizes AS (SELECT child_table, key_column, id, count(*) AS size FROM children GROUP BY ALL)
SELECT
    child_table,
    key_column,
    coalesce(sum(size), 0)::BIGINT AS n_rows,
    count(id) AS n_keys,
    coalesce(sum(size) FILTER (WHERE known IS NULL), 0)::BIGINT AS n_orphan_rows,
    count(id) FILTER (WHERE known IS NULL) AS n_orphan_keys,
    coalesce(max(size), 0) AS max_rows_per_key
FROM links
LEFT JOIN sizes USING (child_table, key_column)
LEFT JOIN parents USING (key_column, id)
GROUP BY child_table, key_column
