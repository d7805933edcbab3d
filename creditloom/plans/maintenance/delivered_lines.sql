-- The non-empty lines of all delivered files with their unquoted fields, which are NULL if the quoting is broken.
WITH split AS (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM previous_csv_files),
numbered AS (SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM split),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda raw: if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
        ) END AS fields
    FROM numbered
    WHERE line <> ''
),
headers AS (SELECT file_id, list_transform(fields, lambda name: lower(name)) AS header FROM parsed WHERE line_no = 1)
FROM parsed
LEFT JOIN headers USING (file_id)
