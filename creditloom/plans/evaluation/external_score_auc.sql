-- AUC and log loss of the outside scores.
WITH scored AS (
    SELECT
        column_name AS label,
        target,
        -value AS risk,
        if(value IS NULL, NULL, greatest(1e-15, least(1 - 1e-15, 1 - value))) AS probability
    FROM ${application_numbers}
    WHERE (target IS NOT NULL OR sk_id_curr IS NULL) AND starts_with(column_name, 'ext_source_')
),
losses AS (SELECT label, avg(-ln(if(target = 1, probability, 1 - probability))) AS log_loss FROM scored GROUP BY label)
SELECT label AS score_name, n_bad, n_good, auc, log_loss
FROM ${rank_sum_auc}
JOIN losses USING (label)
