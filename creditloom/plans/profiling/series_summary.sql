-- Size, range, bandwidth and quartiles of each series in a relation `series (label, value)` of finite values.
SELECT
    label,
    count(*) AS n,
    min(value) AS lo,
    max(value) AS hi,
    stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence
FROM series
GROUP BY label
