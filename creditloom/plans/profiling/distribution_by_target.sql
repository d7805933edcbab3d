-- Density bars and curves of the main application columns per outcome.
WITH series AS (
    SELECT {column_name: column_name, target: target} AS label, value
    FROM ${main_values}
    WHERE value < 500000 OR NOT starts_with(column_name, 'amt_')
)
SELECT label.column_name, label.target, chart, bin_no AS point_no, bin_low AS x, density
FROM ${series_bins}
WHERE chart = 'bars'
UNION ALL
SELECT label.column_name, label.target, chart, point_no, x, density
FROM ${series_curves}
WHERE chart = 'curve'
