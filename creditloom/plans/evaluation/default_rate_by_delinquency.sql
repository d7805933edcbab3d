-- The default rate per history and worst level of arrears.
WITH levels AS (
    SELECT
        target,
        unnest(['bureau', 'bureau_balance', 'pos_cash_balance', 'installments_payments', 'credit_card_balance'])
            AS source_table,
        unnest([bureau_level, bureau_bal_level, pos_level, ins_level, card_level]) AS level
    FROM application_train
    JOIN ${delinquency_across_sources} USING (sk_id_curr)
)
SELECT
    source_table,
    coalesce(level, -1) AS arrears_level,
    count(*) AS n_applicants,
    sum(target)::BIGINT AS n_bad,
    avg(target) AS default_rate
FROM levels
GROUP BY ALL
