-- Approved earlier loans beside what was paid on them.
WITH paid AS (
    SELECT
        sk_id_prev,
        count(*) AS n_payments,
        count(DISTINCT num_instalment_number) AS n_instalments,
        count(*) FILTER (WHERE days_late > 0) AS n_late,
        max(days_late) AS max_days_late,
        nullif(coalesce(sum(amt_payment), 0), 'NaN') AS amt_paid
    FROM ${payment_lateness}
    GROUP BY sk_id_prev
),
approved AS (
    SELECT sk_id_prev, sk_id_curr, amt_credit::DOUBLE AS amt_credit
    FROM ${previous_row_features}
    WHERE name_contract_status = 'Approved'
)
SELECT *, nullif(amt_paid / amt_credit, 'NaN') AS paid_credit_ratio
FROM approved
LEFT JOIN paid USING (sk_id_prev)
