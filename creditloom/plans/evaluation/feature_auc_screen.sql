-- Class means and AUC of every numeric application column.
WITH scored AS (
    SELECT column_name AS label, target, if(isfinite(value), value, NULL) AS risk
    FROM ${application_numbers}
    WHERE target IS NOT NULL OR sk_id_curr IS NULL
),
means AS (
    SELECT label, avg(risk) FILTER (WHERE target = 1) AS mean_bad, avg(risk) FILTER (WHERE target = 0) AS mean_good
    FROM scored
    GROUP BY label
)
SELECT label AS column_name, n_bad, n_good, mean_bad, mean_good, auc
FROM ${rank_sum_auc}
JOIN means USING (label)
