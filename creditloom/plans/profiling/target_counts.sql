-- Applications per label.
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, target NULLS LAST))::INT AS rank_no,
    target,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER () AS share
FROM ${stacked_applications}
GROUP BY target
