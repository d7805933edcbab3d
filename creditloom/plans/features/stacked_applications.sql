-- Labelled and new applications in one table, with NaN as NULL.
WITH stacked AS (FROM application_train UNION ALL BY NAME FROM application_test)
SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
FROM stacked
