-- The AUC of the second outside score per customer group and branch.
WITH scored AS (
    SELECT {column_name: column_name, category: category} AS label, target, -ext_source_2 AS risk
    FROM application_train
    UNPIVOT (category FOR column_name IN (
        contract_kind, sales_channel, income_kind, education_level, occupation, branch_code
    ))
    WHERE NOT isnan(ext_source_2)
)
SELECT label.column_name, label.category, n_bad, n_good, auc
FROM ${rank_sum_auc}
