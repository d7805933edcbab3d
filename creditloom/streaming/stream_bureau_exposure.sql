-- Active outside debt once every report has arrived.
SELECT
    sk_id_curr,
    count(*) AS n_active,
    count(*) FILTER (WHERE credit_day_overdue > 0) AS n_overdue,
    nullif(coalesce(sum(amt_credit_sum), 0), 'NaN') AS amt_credit,
    nullif(coalesce(sum(amt_credit_sum_debt), 0), 'NaN') AS amt_debt
FROM ${upsert_bureau_updates}
WHERE credit_active = 'Active'
GROUP BY sk_id_curr
