-- Box plots of the main application columns.
WITH series AS (SELECT column_name AS label, value FROM ${main_values})
SELECT label AS column_name, * EXCLUDE (label)
FROM ${series_boxes}
