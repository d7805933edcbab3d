-- The drift of each column in a relation `compared (sk_id_curr, target, column_name, value)`.
WITH shares AS (
    SELECT
        column_name,
        value,
        if(sk_id_curr IS NULL, NULL, target IS NULL) AS is_new,
        count(value) FILTER (WHERE NOT is_new) OVER up_to / count(value) FILTER (WHERE NOT is_new) OVER whole AS train,
        count(value) FILTER (WHERE is_new) OVER up_to / count(value) FILTER (WHERE is_new) OVER whole AS test
    FROM compared
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
)
SELECT
    column_name,
    count(value) FILTER (WHERE NOT is_new) AS n_train,
    count(value) FILTER (WHERE is_new) AS n_test,
    avg((value IS NULL)::INT) FILTER (WHERE NOT is_new) AS null_share_train,
    avg((value IS NULL)::INT) FILTER (WHERE is_new) AS null_share_test,
    max(nullif(abs(train - test), 'NaN')) AS max_gap
FROM shares
GROUP BY column_name
