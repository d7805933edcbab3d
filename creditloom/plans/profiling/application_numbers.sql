-- One row per application and numeric column, NULL included. One more without an applicant keeps every column listed.
WITH numbers AS (
    SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (
        sk_id_curr, target, contract_kind, sales_channel, owns_car, owns_home, income_kind, education_level,
        family_state, housing_kind, occupation, employer_sector, employer_name, branch_code, apply_weekday,
        wall_material, heating_kind, loan_purpose
    ))::DOUBLE
    FROM ${stacked_applications}
    UNION ALL BY NAME
    SELECT NULL AS sk_id_curr
)
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target))))
