-- Card balances per applicant, for all time and for the last three months, one column each.
WITH present AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM credit_card_balance
),
flagged AS (
    SELECT
        *,
        nullif(amt_balance::DOUBLE / amt_credit_limit_actual, 'NaN') AS balance_limit_ratio,
        nullif(amt_drawings_current::DOUBLE / amt_credit_limit_actual, 'NaN') AS drawing_limit_ratio,
        if(sk_dpd > 0, 1, 0) AS card_is_dpd,
        if(sk_dpd > 0 AND sk_dpd < 120, 1, 0) AS card_is_dpd_under_120,
        if(sk_dpd >= 120, 1, 0) AS card_is_dpd_over_120
    FROM present
),
periods AS (
    SELECT
        sk_id_curr,
        period,
        count(sk_id_curr) AS sk_id_curr_count,
        max(amt_balance)::DOUBLE AS amt_balance_max,
        max(amt_credit_limit_actual)::INT AS amt_credit_limit_actual_max,
        max(amt_drawings_atm_current)::DOUBLE AS amt_drawings_atm_current_max,
        nullif(coalesce(sum(amt_drawings_atm_current), 0), 'NaN') AS amt_drawings_atm_current_sum,
        max(amt_drawings_current)::DOUBLE AS amt_drawings_current_max,
        nullif(coalesce(sum(amt_drawings_current), 0), 'NaN') AS amt_drawings_current_sum,
        max(amt_drawings_pos_current)::DOUBLE AS amt_drawings_pos_current_max,
        nullif(coalesce(sum(amt_drawings_pos_current), 0), 'NaN') AS amt_drawings_pos_current_sum,
        max(amt_inst_min_regularity)::DOUBLE AS amt_inst_min_regularity_max,
        nullif(avg(amt_inst_min_regularity), 'NaN') AS amt_inst_min_regularity_mean,
        max(amt_payment_total_current)::DOUBLE AS amt_payment_total_current_max,
        nullif(coalesce(sum(amt_payment_total_current), 0), 'NaN') AS amt_payment_total_current_sum,
        max(amt_total_receivable)::DOUBLE AS amt_total_receivable_max,
        nullif(avg(amt_total_receivable), 'NaN') AS amt_total_receivable_mean,
        max(cnt_drawings_atm_current)::DOUBLE AS cnt_drawings_atm_current_max,
        nullif(coalesce(sum(cnt_drawings_atm_current), 0), 'NaN') AS cnt_drawings_atm_current_sum,
        max(cnt_drawings_current)::INT AS cnt_drawings_current_max,
        nullif(avg(cnt_drawings_current), 'NaN') AS cnt_drawings_current_mean,
        sum(cnt_drawings_current)::BIGINT AS cnt_drawings_current_sum,
        nullif(avg(cnt_drawings_pos_current), 'NaN') AS cnt_drawings_pos_current_mean,
        nullif(avg(sk_dpd), 'NaN') AS sk_dpd_mean,
        max(sk_dpd)::INT AS sk_dpd_max,
        sum(sk_dpd)::BIGINT AS sk_dpd_sum,
        min(balance_limit_ratio)::DOUBLE AS balance_limit_ratio_min,
        max(balance_limit_ratio)::DOUBLE AS balance_limit_ratio_max,
        min(drawing_limit_ratio)::DOUBLE AS drawing_limit_ratio_min,
        max(drawing_limit_ratio)::DOUBLE AS drawing_limit_ratio_max,
        nullif(avg(card_is_dpd), 'NaN') AS card_is_dpd_mean,
        sum(card_is_dpd)::BIGINT AS card_is_dpd_sum,
        nullif(avg(card_is_dpd_under_120), 'NaN') AS card_is_dpd_under_120_mean,
        sum(card_is_dpd_under_120)::BIGINT AS card_is_dpd_under_120_sum,
        nullif(avg(card_is_dpd_over_120), 'NaN') AS card_is_dpd_over_120_mean,
        sum(card_is_dpd_over_120)::BIGINT AS card_is_dpd_over_120_sum
    FROM (
        SELECT *, 'all' AS period FROM flagged
        UNION ALL
        SELECT *, 'recent' FROM flagged WHERE months_balance >= -3
    )
    GROUP BY sk_id_curr, period
)
FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, period)) AS 'card_\0' FROM periods WHERE period = 'all')
LEFT JOIN (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, period)) AS 'card_m3\0' FROM periods WHERE period = 'recent'
) USING (sk_id_curr)
