-- The same aggregates over active loans only.
WITH active AS (FROM bureau WHERE credit_active = 'Active')
SELECT sk_id_curr, COLUMNS('^bureau_(.*)') AS 'bureau_act_\1'
FROM (WITH bureau AS (FROM active) FROM ${bureau_all_loans})
