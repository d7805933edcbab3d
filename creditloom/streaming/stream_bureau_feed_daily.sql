-- Distinct messages per UTC day.
SELECT
    make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
    count(*) AS n_reports,
    count(*) FILTER (WHERE credit_active = 'Active') AS n_active,
    count(*) FILTER (WHERE credit_day_overdue > 0) AS n_overdue,
    count(*) FILTER (WHERE credit_day_overdue > 120) AS n_over_120,
    n_overdue / n_reports AS overdue_share
FROM (SELECT DISTINCT ON (update_id) * FROM bureau_updates)
GROUP BY sent_date
