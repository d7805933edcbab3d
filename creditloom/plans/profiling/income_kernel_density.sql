-- The density curve of all incomes.
WITH series AS (SELECT 0 AS label, value FROM ${main_values} WHERE column_name = 'amt_income_total')
SELECT point_no, x, density, bandwidth
FROM ${series_curves}
WHERE chart = 'curve'
