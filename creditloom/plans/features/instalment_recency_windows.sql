-- Payment behaviour per applicant and look-back period.
WITH payments AS (SELECT *, unnest([30, 90, 180, 365, 730]) AS window_days FROM ${payment_lateness})
SELECT
    sk_id_curr,
    window_days,
    count(*) AS n_payments,
    count(DISTINCT sk_id_prev) AS n_loans,
    count(*) FILTER (WHERE days_late > 0) AS n_late,
    count(*) FILTER (WHERE days_late >= 120) AS n_over_120,
    n_late / n_payments AS late_share,
    max(days_late) AS max_days_late,
    nullif(coalesce(sum(amt_payment), 0), 'NaN') AS amt_paid,
    nullif(coalesce(sum(shortfall), 0), 'NaN') AS amt_shortfall
FROM payments
WHERE days_entry_payment >= -window_days
GROUP BY sk_id_curr, window_days
