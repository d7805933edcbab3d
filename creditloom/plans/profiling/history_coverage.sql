-- How many applicants of each split have each history, and how much of it.
WITH history AS (
    SELECT sk_id_curr, 'previous_application' AS source_table FROM previous_application
    UNION ALL
    SELECT sk_id_curr, 'bureau' AS source_table FROM bureau
    UNION ALL
    SELECT sk_id_curr, 'bureau_balance' AS source_table FROM bureau_balance JOIN bureau USING (sk_id_bureau)
    UNION ALL
    SELECT sk_id_curr, 'pos_cash_balance' AS source_table FROM pos_cash_balance
    UNION ALL
    SELECT sk_id_curr, 'installments_payments' AS source_table FROM installments_payments
    UNION ALL
    SELECT sk_id_curr, 'credit_card_balance' AS source_table FROM credit_card_balance
),
sizes AS (SELECT sk_id_curr, source_table, count(*) AS size FROM history GROUP BY ALL),
applicants AS (
    SELECT sk_id_curr, 'train' AS split FROM application_train UNION ALL SELECT sk_id_curr, 'test' FROM application_test
),
pairs AS (
    SELECT split, unnest([
        'previous_application', 'bureau', 'bureau_balance', 'pos_cash_balance', 'installments_payments',
        'credit_card_balance'
    ]) AS source_table
    FROM (VALUES ('train'), ('test')) AS splits (split)
)
SELECT
    split,
    source_table,
    count(sk_id_curr) AS n_applicants,
    count(size) AS n_with_history,
    n_with_history / nullif(n_applicants, 0) AS coverage,
    coalesce(sum(size), 0)::BIGINT AS n_rows,
    coalesce(max(size), 0) AS max_rows
FROM pairs
LEFT JOIN applicants USING (split)
LEFT JOIN sizes USING (sk_id_curr, source_table)
GROUP BY split, source_table
