-- Every chart of the income study.
WITH incomes AS (FROM ${main_values} WHERE column_name = 'amt_income_total'),
series AS (
    SELECT 'all' AS label, value FROM incomes
    UNION ALL
    SELECT 'under_1m', value FROM incomes WHERE value < 1000000
    UNION ALL
    SELECT 'target_' || target, value FROM incomes WHERE value < 500000
)
SELECT label AS population, chart, bin_no AS point_no, bin_low AS x, if(chart = 'bars', density, n_rows) AS y
FROM ${series_bins}
WHERE chart = 'bars' OR label IN ('all', 'under_1m')
UNION ALL
SELECT label, chart, point_no, x, density
FROM ${series_curves}
WHERE chart = 'curve' OR label IN ('target_0', 'target_1')
UNION ALL
SELECT
    label,
    'box',
    unnest([0, 1, 2, 3, 4]),
    unnest([whisker_low, q1, median, q3, whisker_high]),
    unnest([n_low, NULL, NULL, NULL, n_high])
FROM ${series_boxes}
WHERE label <> 'under_1m'
