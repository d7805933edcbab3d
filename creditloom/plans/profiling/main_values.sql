-- The finite values of the main columns of the labelled applications.
SELECT sk_id_curr, target, column_name, value
FROM application_train
UNPIVOT (value FOR column_name IN (
    amt_income_total, amt_credit, amt_annuity, amt_goods_price, cnt_fam_members, days_birth, days_employed,
    own_car_age, ext_source_1, ext_source_2, ext_source_3
))
WHERE isfinite(value)
