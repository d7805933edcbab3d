-- Applications with all 326 features, one column each.
FROM ${application_features_flat}
LEFT JOIN ${previous_profile} USING (sk_id_curr)
LEFT JOIN ${bureau_profile_flat} USING (sk_id_curr)
LEFT JOIN ${pos_profile} USING (sk_id_curr)
LEFT JOIN ${instalment_profile} USING (sk_id_curr)
LEFT JOIN ${card_profile_flat} USING (sk_id_curr)
