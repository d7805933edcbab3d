-- The code of every text of every application; -1 for NULL.
SELECT
    sk_id_curr,
    coalesce(max(code) FILTER (WHERE column_name = 'contract_kind'), -1) AS contract_kind,
    coalesce(max(code) FILTER (WHERE column_name = 'sales_channel'), -1) AS sales_channel,
    coalesce(max(code) FILTER (WHERE column_name = 'owns_car'), -1) AS owns_car,
    coalesce(max(code) FILTER (WHERE column_name = 'owns_home'), -1) AS owns_home,
    coalesce(max(code) FILTER (WHERE column_name = 'income_kind'), -1) AS income_kind,
    coalesce(max(code) FILTER (WHERE column_name = 'education_level'), -1) AS education_level,
    coalesce(max(code) FILTER (WHERE column_name = 'family_state'), -1) AS family_state,
    coalesce(max(code) FILTER (WHERE column_name = 'housing_kind'), -1) AS housing_kind,
    coalesce(max(code) FILTER (WHERE column_name = 'occupation'), -1) AS occupation,
    coalesce(max(code) FILTER (WHERE column_name = 'employer_sector'), -1) AS employer_sector,
    coalesce(max(code) FILTER (WHERE column_name = 'employer_name'), -1) AS employer_name,
    coalesce(max(code) FILTER (WHERE column_name = 'branch_code'), -1) AS branch_code,
    coalesce(max(code) FILTER (WHERE column_name = 'apply_weekday'), -1) AS apply_weekday,
    coalesce(max(code) FILTER (WHERE column_name = 'wall_material'), -1) AS wall_material,
    coalesce(max(code) FILTER (WHERE column_name = 'heating_kind'), -1) AS heating_kind,
    coalesce(max(code) FILTER (WHERE column_name = 'loan_purpose'), -1) AS loan_purpose
FROM ${application_texts}
LEFT JOIN ${category_dictionary} USING (column_name, category)
GROUP BY sk_id_curr
