-- The same with the mean spread in place of a missing one.
SELECT * REPLACE (coalesce(apps_ext_source_std, avg(apps_ext_source_std) OVER ()) AS apps_ext_source_std)
FROM ${application_formulas}
