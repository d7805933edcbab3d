-- The bureau features over the latest reports, marking the applicants who gained or lost a loan row.
WITH latest_reports AS ${upsert_bureau_updates},
winners AS (FROM latest_reports WHERE update_id IS NOT NULL),
touched AS (
    SELECT sk_id_curr FROM winners UNION SELECT sk_id_curr FROM bureau SEMI JOIN winners USING (sk_id_bureau)
)
SELECT *, sk_id_curr IN (FROM touched) AS refreshed
FROM (WITH bureau AS (FROM latest_reports) FROM ${bureau_profile})
