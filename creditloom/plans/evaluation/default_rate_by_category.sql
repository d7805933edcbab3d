-- The default rate of every text value, most frequent first.
SELECT
    column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, min(sk_id_curr)))::INT AS rank_no,
    category,
    count(*) AS n_rows,
    sum(target)::BIGINT AS n_bad,
    avg(target) AS default_rate
FROM ${application_texts}
WHERE target IS NOT NULL
GROUP BY column_name, category
