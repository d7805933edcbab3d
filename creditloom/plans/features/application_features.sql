-- Applications with their features, and the numbers that no formula reads in a map.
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
    COLUMNS('^apps_')
FROM ${application_features_flat}
