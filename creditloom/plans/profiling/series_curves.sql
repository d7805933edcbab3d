-- The kernel density of each series on the grid of a 'curve' and on that of a 'violin', from every value.
WITH grids AS (
    SELECT *, unnest(['curve', 'violin']) AS chart, unnest([200, 100]) AS points, unnest([3, 2]) * bandwidth AS margin
    FROM ${series_summary}
    WHERE lo < hi
),
places AS (
    SELECT *, lo - margin + point_no * (hi - lo + 2 * margin) / (points - 1) AS x
    FROM (SELECT *, unnest(range(points))::INT AS point_no FROM grids)
),
heights AS (
    SELECT
        label, chart, point_no, x, bandwidth, n,
        avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM places
    JOIN series USING (label)
    GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-200, 0, height) AS density
FROM heights
