-- The typed values of the good lines.
SELECT
    file_id,
    line_no,
    (max(content) FILTER (WHERE column_name = 'sk_id_prev'))::BIGINT AS sk_id_prev,
    (max(content) FILTER (WHERE column_name = 'sk_id_curr'))::BIGINT AS sk_id_curr,
    (max(content) FILTER (WHERE column_name = 'contract_kind'))::VARCHAR AS contract_kind,
    (max(content) FILTER (WHERE column_name = 'name_contract_status'))::VARCHAR AS name_contract_status,
    (max(content) FILTER (WHERE column_name = 'amt_application'))::FLOAT AS amt_application,
    (max(content) FILTER (WHERE column_name = 'amt_credit'))::FLOAT AS amt_credit,
    (max(content) FILTER (WHERE column_name = 'amt_annuity'))::FLOAT AS amt_annuity,
    (max(content) FILTER (WHERE column_name = 'amt_down_payment'))::FLOAT AS amt_down_payment,
    (max(content) FILTER (WHERE column_name = 'amt_goods_price'))::FLOAT AS amt_goods_price,
    (max(content) FILTER (WHERE column_name = 'rate_down_payment'))::FLOAT AS rate_down_payment,
    (max(content) FILTER (WHERE column_name = 'rate_interest_primary'))::FLOAT AS rate_interest_primary,
    (max(content) FILTER (WHERE column_name = 'rate_interest_privileged'))::FLOAT AS rate_interest_privileged,
    (max(content) FILTER (WHERE column_name = 'cnt_payment'))::FLOAT AS cnt_payment,
    (max(content) FILTER (WHERE column_name = 'days_decision'))::INT AS days_decision,
    (max(content) FILTER (WHERE column_name = 'days_first_drawing'))::FLOAT AS days_first_drawing,
    (max(content) FILTER (WHERE column_name = 'days_first_due'))::FLOAT AS days_first_due,
    (max(content) FILTER (WHERE column_name = 'days_last_due_1st_version'))::FLOAT AS days_last_due_1st_version,
    (max(content) FILTER (WHERE column_name = 'days_last_due'))::FLOAT AS days_last_due,
    (max(content) FILTER (WHERE column_name = 'days_termination'))::FLOAT AS days_termination,
    (max(content) FILTER (WHERE column_name = 'hour_appr_process_start'))::INT AS hour_appr_process_start,
    (max(content) FILTER (WHERE column_name = 'nflag_last_appl_in_day'))::INT AS nflag_last_appl_in_day,
    (max(content) FILTER (WHERE column_name = 'nflag_insured_on_approval'))::FLOAT AS nflag_insured_on_approval,
    (max(content) FILTER (WHERE column_name = 'sellerplace_area'))::INT AS sellerplace_area,
    (max(content) FILTER (WHERE column_name = 'seller_note'))::VARCHAR AS seller_note
FROM ${delivered_cells}
ANTI JOIN ${quarantined_previous_lines} USING (file_id, line_no)
GROUP BY file_id, line_no
