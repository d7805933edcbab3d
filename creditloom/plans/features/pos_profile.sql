-- Goods and cash loan balances per applicant, for all time and for recent months.
WITH present AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM pos_cash_balance
),
flagged AS (
    SELECT
        *,
        if(sk_dpd > 0, 1, 0) AS pos_is_dpd,
        if(sk_dpd > 0 AND sk_dpd < 120, 1, 0) AS pos_is_dpd_under_120,
        if(sk_dpd >= 120, 1, 0) AS pos_is_dpd_over_120
    FROM present
),
periods AS (
    SELECT
        sk_id_curr,
        period,
        count(sk_id_curr) AS sk_id_curr_count,
        min(months_balance)::INT AS months_balance_min,
        nullif(avg(months_balance), 'NaN') AS months_balance_mean,
        max(months_balance)::INT AS months_balance_max,
        min(sk_dpd)::INT AS sk_dpd_min,
        max(sk_dpd)::INT AS sk_dpd_max,
        nullif(avg(sk_dpd), 'NaN') AS sk_dpd_mean,
        sum(sk_dpd)::BIGINT AS sk_dpd_sum,
        min(cnt_instalment)::DOUBLE AS cnt_instalment_min,
        max(cnt_instalment)::DOUBLE AS cnt_instalment_max,
        nullif(avg(cnt_instalment), 'NaN') AS cnt_instalment_mean,
        nullif(coalesce(sum(cnt_instalment), 0), 'NaN') AS cnt_instalment_sum,
        min(cnt_instalment_future)::DOUBLE AS cnt_instalment_future_min,
        max(cnt_instalment_future)::DOUBLE AS cnt_instalment_future_max,
        nullif(avg(cnt_instalment_future), 'NaN') AS cnt_instalment_future_mean,
        nullif(coalesce(sum(cnt_instalment_future), 0), 'NaN') AS cnt_instalment_future_sum,
        nullif(avg(pos_is_dpd), 'NaN') AS pos_is_dpd_mean,
        sum(pos_is_dpd)::BIGINT AS pos_is_dpd_sum,
        nullif(avg(pos_is_dpd_under_120), 'NaN') AS pos_is_dpd_under_120_mean,
        sum(pos_is_dpd_under_120)::BIGINT AS pos_is_dpd_under_120_sum,
        nullif(avg(pos_is_dpd_over_120), 'NaN') AS pos_is_dpd_over_120_mean,
        sum(pos_is_dpd_over_120)::BIGINT AS pos_is_dpd_over_120_sum
    FROM (
        SELECT *, 'all' AS period FROM flagged
        UNION ALL
        SELECT *, 'recent' FROM flagged WHERE months_balance > -20
    )
    GROUP BY sk_id_curr, period
)
FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, period)) AS 'pos_\0' FROM periods WHERE period = 'all')
LEFT JOIN (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, period)) AS 'pos_m20\0' FROM periods WHERE period = 'recent'
) USING (sk_id_curr)
