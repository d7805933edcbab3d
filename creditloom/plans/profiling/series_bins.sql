-- Each series in ten bins ('histogram') and in Freedman-Diaconis bins ('bars').
WITH layouts AS (
    SELECT
        label,
        n,
        if(lo = hi, lo - 0.5, lo) AS low,
        if(lo = hi, hi + 0.5, hi) AS high,
        unnest(['histogram', 'bars']) AS chart,
        unnest([10, least(50, if(q1 = q3, floor(sqrt(n)), ceil((hi - lo) / (2 * (q3 - q1) * pow(n, -1 / 3)))))]) AS k
    FROM ${series_summary}
),
counted AS (
    SELECT label, chart, least(k - 1, floor(k * (value - low) / (high - low)))::INT AS bin_no, count(*) AS found
    FROM series
    JOIN layouts USING (label)
    GROUP BY ALL
)
SELECT
    label,
    chart,
    bin_no,
    low + bin_no * (high - low) / k AS bin_low,
    low + (bin_no + 1) * (high - low) / k AS bin_high,
    coalesce(found, 0) AS n_rows,
    n_rows / (n * (high - low) / k) AS density
FROM (SELECT *, unnest(range(k::INT))::INT AS bin_no FROM layouts)
LEFT JOIN counted USING (label, chart, bin_no)
