-- The full feature table with text coded.
SELECT
    features.* REPLACE (
        codes.contract_kind AS contract_kind,
        codes.sales_channel AS sales_channel,
        codes.owns_car AS owns_car,
        codes.owns_home AS owns_home,
        codes.income_kind AS income_kind,
        codes.education_level AS education_level,
        codes.family_state AS family_state,
        codes.housing_kind AS housing_kind,
        codes.occupation AS occupation,
        codes.employer_sector AS employer_sector,
        codes.employer_name AS employer_name,
        codes.branch_code AS branch_code,
        codes.apply_weekday AS apply_weekday,
        codes.wall_material AS wall_material,
        codes.heating_kind AS heating_kind,
        codes.loan_purpose AS loan_purpose
    ),
    if(target IS NULL, 'test', 'train') AS split
FROM ${matrix_full} AS features
JOIN ${application_codes} AS codes USING (sk_id_curr)
