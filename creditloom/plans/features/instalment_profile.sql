-- Payments per applicant, for all time and for the last year.
WITH present AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END
    FROM installments_payments
),
flagged AS (
    SELECT
        *,
        nullif(amt_instalment::DOUBLE - amt_payment, 'NaN') AS amt_diff,
        nullif((amt_payment::DOUBLE + 1) / (amt_instalment::DOUBLE + 1), 'NaN') AS amt_ratio,
        nullif(days_entry_payment::DOUBLE - days_instalment, 'NaN') AS sk_dpd,
        if(sk_dpd > 0, 1, 0) AS ins_is_dpd,
        if(sk_dpd > 0 AND sk_dpd < 120, 1, 0) AS ins_is_dpd_under_120,
        if(sk_dpd >= 120, 1, 0) AS ins_is_dpd_over_120
    FROM present
),
periods AS (
    SELECT
        sk_id_curr,
        period,
        count(sk_id_curr) AS sk_id_curr_count,
        count(DISTINCT num_instalment_version) AS num_instalment_version_nunique,
        nullif(avg(days_entry_payment), 'NaN') AS days_entry_payment_mean,
        max(days_entry_payment)::DOUBLE AS days_entry_payment_max,
        nullif(coalesce(sum(days_entry_payment), 0), 'NaN') AS days_entry_payment_sum,
        nullif(avg(days_instalment), 'NaN') AS days_instalment_mean,
        max(days_instalment)::DOUBLE AS days_instalment_max,
        nullif(coalesce(sum(days_instalment), 0), 'NaN') AS days_instalment_sum,
        nullif(avg(amt_instalment), 'NaN') AS amt_instalment_mean,
        max(amt_instalment)::DOUBLE AS amt_instalment_max,
        nullif(coalesce(sum(amt_instalment), 0), 'NaN') AS amt_instalment_sum,
        nullif(avg(amt_payment), 'NaN') AS amt_payment_mean,
        max(amt_payment)::DOUBLE AS amt_payment_max,
        nullif(coalesce(sum(amt_payment), 0), 'NaN') AS amt_payment_sum,
        nullif(avg(amt_diff), 'NaN') AS amt_diff_mean,
        min(amt_diff)::DOUBLE AS amt_diff_min,
        max(amt_diff)::DOUBLE AS amt_diff_max,
        nullif(coalesce(sum(amt_diff), 0), 'NaN') AS amt_diff_sum,
        nullif(avg(amt_ratio), 'NaN') AS amt_ratio_mean,
        max(amt_ratio)::DOUBLE AS amt_ratio_max,
        nullif(avg(sk_dpd), 'NaN') AS sk_dpd_mean,
        min(sk_dpd)::DOUBLE AS sk_dpd_min,
        max(sk_dpd)::DOUBLE AS sk_dpd_max,
        nullif(avg(ins_is_dpd), 'NaN') AS ins_is_dpd_mean,
        sum(ins_is_dpd)::BIGINT AS ins_is_dpd_sum,
        nullif(avg(ins_is_dpd_under_120), 'NaN') AS ins_is_dpd_under_120_mean,
        sum(ins_is_dpd_under_120)::BIGINT AS ins_is_dpd_under_120_sum,
        nullif(avg(ins_is_dpd_over_120), 'NaN') AS ins_is_dpd_over_120_mean,
        sum(ins_is_dpd_over_120)::BIGINT AS ins_is_dpd_over_120_sum
    FROM (
        SELECT *, 'all' AS period FROM flagged
        UNION ALL
        SELECT *, 'recent' FROM flagged WHERE days_entry_payment >= -365
    )
    GROUP BY sk_id_curr, period
)
FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, period)) AS 'ins_\0' FROM periods WHERE period = 'all')
LEFT JOIN (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, period)) AS 'ins_d365\0' FROM periods WHERE period = 'recent'
) USING (sk_id_curr)
