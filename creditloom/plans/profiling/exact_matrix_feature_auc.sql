-- The exact figures that approx_matrix_feature_auc estimates.
WITH scored AS (SELECT column_name AS label, target, value AS risk FROM ${matrix_numbers} WHERE target IS NOT NULL)
SELECT label AS column_name, n_bad, n_good, auc
FROM ${rank_sum_auc}
