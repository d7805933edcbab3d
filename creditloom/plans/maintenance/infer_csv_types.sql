-- The kinds of field under every header name, and the type that follows.
WITH lines AS ${delivered_lines},
mentions AS (
    SELECT column_name, count(DISTINCT file_id) AS n_files
    FROM (SELECT file_id, unnest(header) AS column_name FROM lines WHERE line_no = 1)
    GROUP BY column_name
),
cells AS (
    SELECT unnest(header) AS column_name, unnest(fields) AS field
    FROM lines
    WHERE line_no > 1 AND len(fields) = len(header)
),
kinds AS (
    SELECT
        column_name,
        CASE
            WHEN field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN 'missing'
            WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'integer'
            WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM cells
)
SELECT
    column_name,
    n_files,
    count(*) FILTER (WHERE kind = 'missing') AS n_missing,
    count(*) FILTER (WHERE kind = 'integer') AS n_integer,
    count(*) FILTER (WHERE kind = 'decimal') AS n_decimal,
    count(*) FILTER (WHERE kind = 'text') AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END
        AS inferred_type
FROM mentions
LEFT JOIN kinds USING (column_name)
GROUP BY column_name, n_files
