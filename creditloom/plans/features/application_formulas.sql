-- Applications with their 13 features, before the gaps in the score spread are filled.
WITH scored AS (
    SELECT *, list_filter([ext_source_1, ext_source_2, ext_source_3], lambda score: score IS NOT NULL) AS scores
    FROM ${stacked_applications}
),
centred AS (
    SELECT *, list_sum(list_transform(scores, lambda score: (score - list_avg(scores)) ** 2)) AS squares FROM scored
)
SELECT
    * EXCLUDE (scores, squares),
    nullif(list_avg(scores), 'NaN') AS apps_ext_source_mean,
    if(len(scores) > 1, sqrt(nullif(squares, 'NaN') / (len(scores) - 1)), NULL) AS apps_ext_source_std,
    nullif(amt_annuity / amt_credit, 'NaN') AS apps_annuity_credit_ratio,
    nullif(amt_goods_price / amt_credit, 'NaN') AS apps_goods_credit_ratio,
    nullif(amt_annuity / amt_income_total, 'NaN') AS apps_annuity_income_ratio,
    nullif(amt_credit / amt_income_total, 'NaN') AS apps_credit_income_ratio,
    nullif(amt_goods_price / amt_income_total, 'NaN') AS apps_goods_income_ratio,
    nullif(amt_income_total / cnt_fam_members, 'NaN') AS apps_cnt_fam_income_ratio,
    nullif(days_employed / days_birth, 'NaN') AS apps_employed_birth_ratio,
    nullif(amt_income_total / days_employed, 'NaN') AS apps_income_employed_ratio,
    nullif(amt_income_total / days_birth, 'NaN') AS apps_income_birth_ratio,
    nullif(own_car_age / days_birth, 'NaN') AS apps_car_birth_ratio,
    nullif(own_car_age / days_employed, 'NaN') AS apps_car_employed_ratio
FROM centred
