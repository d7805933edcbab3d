-- The data lines that a typed load rejects, with the first thing that is wrong with each.
SELECT
    file_id,
    line_no,
    line,
    CASE
        WHEN fields IS NULL THEN 'broken quoting'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'wrong number of fields'
        ELSE arg_min(
            column_name || if(data_type = 'float', ' is', ' is missing or') || ' not a valid ' || data_type, column_no
        ) FILTER (WHERE NOT fits)
    END AS problem
FROM ${delivered_cells}
GROUP BY file_id, line_no, line, fields, header
HAVING problem IS NOT NULL
