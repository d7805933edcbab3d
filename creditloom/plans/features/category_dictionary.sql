-- Codes in order of first appearance: labelled rows first, then by applicant.
WITH categories AS (
    SELECT column_name, category, min({is_new: target IS NULL, id: sk_id_curr}) AS first_seen, count(*) AS n_rows
    FROM ${application_texts}
    WHERE category IS NOT NULL
    GROUP BY column_name, category
)
SELECT
    column_name,
    category,
    (row_number() OVER (PARTITION BY column_name ORDER BY first_seen) - 1)::INT AS code,
    first_seen.id AS first_id,
    n_rows
FROM categories
