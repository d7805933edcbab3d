-- Violins of the main application columns per outcome.
WITH series AS (
    SELECT {column_name: column_name, target: target} AS label, value
    FROM ${main_values}
)
SELECT label.column_name, label.target, point_no, x, density, n, q1, median, q3, whisker_low, whisker_high
FROM ${series_curves}
JOIN ${series_boxes} USING (label, n)
WHERE chart = 'violin'
