-- The exact curve that approx_payment_density estimates.
WITH series AS (
    SELECT 0 AS label, amt_payment::DOUBLE AS value
    FROM installments_payments
    WHERE isfinite(amt_payment) AND amt_payment < 500000
)
SELECT point_no, x, density, bandwidth, n
FROM ${series_curves}
WHERE chart = 'curve'
