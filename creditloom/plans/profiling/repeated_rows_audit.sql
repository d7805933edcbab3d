-- Repeated and conflicting rows of the monthly and payment histories.
SELECT
    'bureau_balance' AS table_name,
    (SELECT count(*) FROM bureau_balance) AS n_rows,
    coalesce(sum(variants), 0)::BIGINT AS n_distinct_rows,
    count(*) AS n_grain_keys,
    count(*) FILTER (WHERE variants > 1) AS n_conflicting_keys
FROM (SELECT count(*) AS variants FROM (SELECT DISTINCT * FROM (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM bureau_balance
)) GROUP BY sk_id_bureau, months_balance)
UNION ALL
SELECT
    'pos_cash_balance' AS table_name,
    (SELECT count(*) FROM pos_cash_balance) AS n_rows,
    coalesce(sum(variants), 0)::BIGINT AS n_distinct_rows,
    count(*) AS n_grain_keys,
    count(*) FILTER (WHERE variants > 1) AS n_conflicting_keys
FROM (SELECT count(*) AS variants FROM (SELECT DISTINCT * FROM (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM pos_cash_balance
)) GROUP BY sk_id_prev, months_balance)
UNION ALL
SELECT
    'installments_payments' AS table_name,
    (SELECT count(*) FROM installments_payments) AS n_rows,
    coalesce(sum(variants), 0)::BIGINT AS n_distinct_rows,
    count(*) AS n_grain_keys,
    count(*) FILTER (WHERE variants > 1) AS n_conflicting_keys
FROM (SELECT count(*) AS variants FROM (SELECT DISTINCT * FROM (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM installments_payments
)) GROUP BY sk_id_prev, num_instalment_version, num_instalment_number)
UNION ALL
SELECT
    'credit_card_balance' AS table_name,
    (SELECT count(*) FROM credit_card_balance) AS n_rows,
    coalesce(sum(variants), 0)::BIGINT AS n_distinct_rows,
    count(*) AS n_grain_keys,
    count(*) FILTER (WHERE variants > 1) AS n_conflicting_keys
FROM (SELECT count(*) AS variants FROM (SELECT DISTINCT * FROM (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM credit_card_balance
)) GROUP BY sk_id_prev, months_balance)
