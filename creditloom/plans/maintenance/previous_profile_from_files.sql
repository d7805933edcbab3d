-- The features of earlier applications after the last delivered line of each has replaced the stored row.
WITH merged AS (
    FROM (FROM previous_application UNION ALL BY NAME FROM ${ingest_previous_csv})
    QUALIFY row_number() OVER (PARTITION BY sk_id_prev ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
)
FROM (WITH previous_application AS (FROM merged) FROM ${previous_profile})
JOIN (SELECT sk_id_curr, count(file_id) AS n_from_files FROM merged GROUP BY sk_id_curr) USING (sk_id_curr)
