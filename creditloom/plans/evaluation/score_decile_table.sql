-- Ten equal bands by the second outside score.
WITH banded AS (
    SELECT
        target,
        ext_source_2 AS score,
        (10 * (row_number() OVER (ORDER BY ext_source_2, sk_id_curr) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM application_train
    WHERE NOT isnan(ext_source_2)
)
SELECT
    decile,
    count(*) AS n_rows,
    sum(target)::BIGINT AS n_bad,
    min(score) AS min_score,
    max(score) AS max_score,
    avg(target) AS default_rate,
    sum(sum(target)) OVER (ORDER BY decile) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
FROM banded
GROUP BY decile
