-- All 102 bureau features, one column each.
SELECT
    *,
    bureau_act_bureau_is_dpd_sum / bureau_sk_id_bureau_count AS bureau_act_is_dpd_ratio,
    bureau_act_bureau_is_dpd_over120_sum / bureau_sk_id_bureau_count AS bureau_act_is_dpd_over120_ratio
FROM ${bureau_all_loans}
LEFT JOIN ${bureau_active_loans} USING (sk_id_curr)
LEFT JOIN ${bureau_monthly_status} USING (sk_id_curr)
