-- The AUC per label of a relation `scored (label, target, risk)`, by the Mann-Whitney formula with mean ranks for ties.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY label ORDER BY risk NULLS LAST)
            + (count(*) OVER (PARTITION BY label, risk) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT
    label,
    count(risk) FILTER (WHERE target = 1) AS n_bad,
    count(risk) FILTER (WHERE target = 0) AS n_good,
    (sum(mean_rank) FILTER (WHERE target = 1 AND risk IS NOT NULL) - n_bad * (n_bad + 1) / 2)
        / nullif(n_bad * n_good, 0) AS auc
FROM ranked
GROUP BY label
