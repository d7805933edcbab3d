-- The drift of every numeric feature of the full table, the computed ones in single precision.
WITH compared AS (
    SELECT * REPLACE (
        if(regexp_matches(column_name, '^(apps|prev|bureau|pos|ins|card)_'), value::FLOAT::DOUBLE, value) AS value
    )
    FROM ${matrix_numbers}
)
FROM ${compared_drift}
