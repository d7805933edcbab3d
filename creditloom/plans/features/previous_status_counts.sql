-- Approvals and refusals of the applicants who have at least one.
SELECT
    sk_id_curr,
    count(*) FILTER (WHERE name_contract_status = 'Approved') AS prev_approved_count,
    count(*) FILTER (WHERE name_contract_status = 'Refused') AS prev_refused_count
FROM previous_application
WHERE name_contract_status IN ('Approved', 'Refused')
GROUP BY sk_id_curr
