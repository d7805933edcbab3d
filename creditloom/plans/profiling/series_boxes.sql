-- The box plot of each series.
SELECT
    label, n, q1, median, q3,
    min(value) FILTER (WHERE value >= low_fence) AS whisker_low,
    max(value) FILTER (WHERE value <= high_fence) AS whisker_high,
    count(*) FILTER (WHERE value < low_fence) AS n_low,
    count(*) FILTER (WHERE value > high_fence) AS n_high
FROM series
JOIN ${series_summary} USING (label)
GROUP BY ALL
