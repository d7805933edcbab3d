-- Gaps, infinities and range of every numeric feature.
SELECT
    column_name,
    count(sk_id_curr) - count(value) AS n_null,
    count(*) FILTER (WHERE isinf(value) AND value > 0) AS n_pos_inf,
    count(*) FILTER (WHERE isinf(value) AND value < 0) AS n_neg_inf,
    count(*) FILTER (WHERE isfinite(value)) AS n_finite,
    min(value) FILTER (WHERE isfinite(value)) AS min_value,
    max(value) FILTER (WHERE isfinite(value)) AS max_value,
    avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM ${matrix_numbers}
GROUP BY column_name
