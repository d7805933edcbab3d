-- Bad and good loans at or below each value of the second outside score.
WITH counts AS (
    SELECT ext_source_2 AS cutoff, sum(target) AS bad, sum(1 - target) AS good
    FROM application_train
    WHERE NOT isnan(ext_source_2)
    GROUP BY cutoff
)
SELECT
    cutoff,
    (sum(bad) OVER (ORDER BY cutoff))::BIGINT AS n_bad,
    (sum(good) OVER (ORDER BY cutoff))::BIGINT AS n_good,
    n_bad / nullif(sum(bad) OVER (), 0) AS true_positive_rate,
    n_good / nullif(sum(good) OVER (), 0) AS false_positive_rate
FROM counts
