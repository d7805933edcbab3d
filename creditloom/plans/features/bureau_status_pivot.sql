-- An applicant's bureau loan-months per status code.
SELECT
    sk_id_curr,
    count(*) AS n_months,
    count(*) FILTER (WHERE status = '0') AS n_status_0,
    count(*) FILTER (WHERE status = '1') AS n_status_1,
    count(*) FILTER (WHERE status = '2') AS n_status_2,
    count(*) FILTER (WHERE status = '3') AS n_status_3,
    count(*) FILTER (WHERE status = '4') AS n_status_4,
    count(*) FILTER (WHERE status = '5') AS n_status_5,
    count(*) FILTER (WHERE status = 'C') AS n_status_c,
    count(*) FILTER (WHERE status = 'X') AS n_status_x,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN ('0', '1', '2', '3', '4', '5', 'C', 'X')) AS n_status_other
FROM bureau_balance
JOIN bureau USING (sk_id_bureau)
GROUP BY sk_id_curr
