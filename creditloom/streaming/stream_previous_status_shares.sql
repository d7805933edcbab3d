-- Approval and refusal shares once every decision has arrived.
SELECT
    sk_id_curr,
    count(*) AS prev_sk_id_curr_count,
    max(days_decision) AS last_decision,
    any_value(prev_approved_count) / count(*) AS prev_approved_ratio,
    any_value(prev_refused_count) / count(*) AS prev_refused_ratio
FROM previous_application
LEFT JOIN ${previous_status_counts} USING (sk_id_curr)
GROUP BY sk_id_curr
