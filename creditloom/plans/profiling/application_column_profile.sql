-- Type, filled and missing values of every application column.
WITH applications AS ${stacked_applications},
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM applications) ON COLUMNS(*) INTO NAME column_name VALUE n_filled),
described AS (SELECT column_name, column_type, row_number() OVER () - 1 AS place FROM (DESCRIBE application_train))
SELECT
    column_name,
    place::INT AS column_no,
    if(column_type = 'VARCHAR', 'string', lower(column_type)) AS data_type,
    n_filled,
    (SELECT count(*) FROM applications) - n_filled AS n_missing
FROM described
JOIN filled USING (column_name)
