WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), marked AS (
    SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 8 AS widespread FROM lines
), cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT widespread), '') AS text,
        count(*) FILTER (widespread) AS n_lines_removed
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
