-- The watch list once every balance has arrived.
WITH months AS (
    SELECT sk_id_curr, months_balance, sk_dpd, months_balance > -20 AS is_recent FROM pos_cash_balance
    UNION ALL
    SELECT sk_id_curr, months_balance, sk_dpd, months_balance >= -3 FROM credit_card_balance
)
SELECT
    sk_id_curr,
    count(*) AS n_months,
    count(*) FILTER (WHERE sk_dpd > 0) AS n_late,
    count(*) FILTER (WHERE sk_dpd >= 120) AS n_over_120,
    max(sk_dpd) AS max_dpd,
    max(months_balance) FILTER (WHERE sk_dpd > 0) AS last_late_month,
    count(*) FILTER (WHERE sk_dpd > 0 AND is_recent) AS n_recent_late
FROM months
GROUP BY sk_id_curr
HAVING n_late > 0
