-- The amounts, with refusals and approvals as shares of all earlier applications.
SELECT
    amounts.*,
    prev_refused_count / prev_sk_id_curr_count AS prev_refused_ratio,
    prev_approved_count / prev_sk_id_curr_count AS prev_approved_ratio
FROM ${previous_amounts} AS amounts
LEFT JOIN ${previous_status_counts} USING (sk_id_curr)
