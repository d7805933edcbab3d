-- Each data line once per column of previous_application, with the text it has there and whether that fits the type.
WITH declared AS (
    SELECT column_name, replace(lower(column_type), 'integer', 'int') AS data_type, row_number() OVER () AS column_no
    FROM (DESCRIBE previous_application)
),
cells AS (
    SELECT *, fields[list_position(header, column_name)] AS field
    FROM ${delivered_lines}, declared
    WHERE line_no > 1
)
SELECT
    * EXCLUDE (field),
    if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, field) AS content,
    coalesce(CASE data_type
        WHEN 'bigint' THEN regexp_full_match(content, '[+-]?[0-9]+') AND try_cast(content AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(content, '[+-]?[0-9]+') AND try_cast(content AS INT) IS NOT NULL
        WHEN 'float' THEN
            content IS NULL OR regexp_full_match(content, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        ELSE true
    END, false) AS fits
FROM cells
