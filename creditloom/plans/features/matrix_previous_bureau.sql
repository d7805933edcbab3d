-- Applications with the features of earlier applications and of the bureau, without the two active shares.
SELECT
    sk_id_curr, target, amt_income_total, amt_credit, amt_annuity, amt_goods_price, cnt_fam_members, days_birth,
    days_employed, own_car_age, ext_source_1, ext_source_2, ext_source_3,
    contract_kind, sales_channel, owns_car, owns_home, income_kind, education_level, family_state, housing_kind,
    occupation, employer_sector, employer_name, branch_code, apply_weekday, wall_material, heating_kind,
    loan_purpose,
    map(
        list_value(UNPACK(alias(COLUMNS('^(cnt_[ce]|days_[ipr]|hour_|region_|town_|flag_|building_)')))),
        list_value(UNPACK(COLUMNS('^(cnt_[ce]|days_[ipr]|hour_|region_|town_|flag_|building_)')::DOUBLE))
    ) AS other_numbers,
    COLUMNS('^apps_'),
    map(
        list_value(UNPACK(alias(COLUMNS('^prev_')))),
        list_value(UNPACK(COLUMNS('^prev_')::DOUBLE))
    ) AS prev_features,
    map(
        list_value(UNPACK(alias(COLUMNS('^bureau_')))),
        list_value(UNPACK(COLUMNS('^bureau_')::DOUBLE))
    ) AS bureau_features
FROM ${application_features_flat}
LEFT JOIN ${previous_profile} USING (sk_id_curr)
LEFT JOIN ${bureau_all_loans} USING (sk_id_curr)
LEFT JOIN ${bureau_active_loans} USING (sk_id_curr)
LEFT JOIN ${bureau_monthly_status} USING (sk_id_curr)
