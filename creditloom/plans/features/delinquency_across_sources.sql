-- Each applicant's worst arrears per history: 0 never late, 1 late, 2 severely late.
WITH own_days AS (
    SELECT sk_id_curr, 'pos' AS source, sk_dpd::DOUBLE AS days FROM pos_cash_balance
    UNION ALL
    SELECT sk_id_curr, 'card', sk_dpd FROM credit_card_balance
    UNION ALL
    SELECT sk_id_curr, 'ins', days_late FROM ${payment_lateness}
),
rated AS (
    SELECT sk_id_curr, source, CASE WHEN days >= 120 THEN 2 WHEN days > 0 THEN 1 ELSE 0 END AS level FROM own_days
    UNION ALL
    SELECT sk_id_curr, 'bureau', CASE WHEN credit_day_overdue > 120 THEN 2 WHEN credit_day_overdue > 0 THEN 1 ELSE 0 END
    FROM bureau
    UNION ALL
    SELECT sk_id_curr, 'bureau_bal', CASE WHEN status = '5' THEN 2 WHEN status IN ('1', '2', '3', '4') THEN 1 ELSE 0 END
    FROM bureau_balance
    JOIN bureau USING (sk_id_bureau)
)
SELECT
    sk_id_curr,
    max(level) FILTER (WHERE source = 'bureau') AS bureau_level,
    max(level) FILTER (WHERE source = 'bureau_bal') AS bureau_bal_level,
    max(level) FILTER (WHERE source = 'pos') AS pos_level,
    max(level) FILTER (WHERE source = 'ins') AS ins_level,
    max(level) FILTER (WHERE source = 'card') AS card_level,
    max(level) AS worst_level,
    (count(DISTINCT source) FILTER (WHERE level > 0))::INT AS n_late_sources
FROM (SELECT sk_id_curr FROM application_train UNION ALL SELECT sk_id_curr FROM application_test)
LEFT JOIN rated USING (sk_id_curr)
GROUP BY sk_id_curr
