-- The latest report on every bureau loan.
WITH latest AS (
    FROM (FROM bureau UNION ALL BY NAME SELECT * EXCLUDE (sent_at) FROM bureau_updates)
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_bureau ORDER BY days_credit_update DESC, update_id DESC NULLS LAST
    ) = 1
)
SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
FROM latest
