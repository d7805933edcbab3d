-- Granted and refused amounts per applicant.
WITH totals AS (SELECT sk_id_curr, count(*) AS n_all FROM previous_application GROUP BY sk_id_curr)
SELECT
    sk_id_curr,
    name_contract_status,
    count(*) AS n_rows,
    count(*) / any_value(n_all) AS share,
    nullif(coalesce(sum(amt_application), 0), 'NaN') AS amt_application_sum,
    nullif(coalesce(sum(amt_credit), 0), 'NaN') AS amt_credit_sum,
    max(amt_credit)::DOUBLE AS amt_credit_max,
    nullif(avg(amt_annuity), 'NaN') AS amt_annuity_mean,
    max(days_decision) AS last_decision
FROM ${previous_row_features}
JOIN totals USING (sk_id_curr)
WHERE name_contract_status IN ('Approved', 'Refused')
GROUP BY sk_id_curr, name_contract_status
