-- One row per application and text column, NULL included.
SELECT sk_id_curr, target, column_name, category
FROM ${stacked_applications}
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    contract_kind, sales_channel, owns_car, owns_home, income_kind, education_level, family_state, housing_kind,
    occupation, employer_sector, employer_name, branch_code, apply_weekday, wall_material, heating_kind,
    loan_purpose
))
