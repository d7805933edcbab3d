-- Violins of the incomes below 500,000 per outcome.
WITH series AS (
    SELECT target AS label, value FROM ${main_values} WHERE column_name = 'amt_income_total' AND value < 500000
)
SELECT label AS target, point_no, x, density, n, q1, median, q3, whisker_low, whisker_high
FROM ${series_curves}
JOIN ${series_boxes} USING (label, n)
WHERE chart = 'violin'
