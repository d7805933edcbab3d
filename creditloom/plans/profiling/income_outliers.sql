-- Incomes beyond the fences of their box plot.
WITH series AS (SELECT 0 AS label, * FROM ${main_values} WHERE column_name = 'amt_income_total')
SELECT
    sk_id_curr,
    target,
    value AS amt_income_total,
    if(value < low_fence, 'low', 'high') AS side,
    if(value < low_fence, low_fence, high_fence) AS fence
FROM series
JOIN ${series_summary} USING (label)
WHERE value < low_fence OR value > high_fence
