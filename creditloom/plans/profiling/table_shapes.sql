-- Rows and columns of the sources, the history blocks and the full feature table.
WITH applications AS ${stacked_applications},
previous_profile AS ${previous_profile},
bureau_profile AS ${bureau_profile_flat},
pos_profile AS ${pos_profile},
instalment_profile AS ${instalment_profile},
card_profile AS ${card_profile_flat},
matrix_full AS ${matrix_full_flat}
FROM (VALUES
    ('application_train', (SELECT count(*) FROM application_train),
        (SELECT count(*)::INT FROM (DESCRIBE FROM application_train))),
    ('application_test', (SELECT count(*) FROM application_test),
        (SELECT count(*)::INT FROM (DESCRIBE FROM application_test))),
    ('previous_application', (SELECT count(*) FROM previous_application),
        (SELECT count(*)::INT FROM (DESCRIBE FROM previous_application))),
    ('bureau', (SELECT count(*) FROM bureau),
        (SELECT count(*)::INT FROM (DESCRIBE FROM bureau))),
    ('bureau_balance', (SELECT count(*) FROM bureau_balance),
        (SELECT count(*)::INT FROM (DESCRIBE FROM bureau_balance))),
    ('pos_cash_balance', (SELECT count(*) FROM pos_cash_balance),
        (SELECT count(*)::INT FROM (DESCRIBE FROM pos_cash_balance))),
    ('installments_payments', (SELECT count(*) FROM installments_payments),
        (SELECT count(*)::INT FROM (DESCRIBE FROM installments_payments))),
    ('credit_card_balance', (SELECT count(*) FROM credit_card_balance),
        (SELECT count(*)::INT FROM (DESCRIBE FROM credit_card_balance))),
    ('applications', (SELECT count(*) FROM applications),
        (SELECT count(*)::INT FROM (DESCRIBE FROM applications))),
    ('previous_profile', (SELECT count(*) FROM previous_profile),
        (SELECT count(*)::INT FROM (DESCRIBE FROM previous_profile))),
    ('bureau_profile', (SELECT count(*) FROM bureau_profile),
        (SELECT count(*)::INT FROM (DESCRIBE FROM bureau_profile))),
    ('pos_profile', (SELECT count(*) FROM pos_profile),
        (SELECT count(*)::INT FROM (DESCRIBE FROM pos_profile))),
    ('instalment_profile', (SELECT count(*) FROM instalment_profile),
        (SELECT count(*)::INT FROM (DESCRIBE FROM instalment_profile))),
    ('card_profile', (SELECT count(*) FROM card_profile),
        (SELECT count(*)::INT FROM (DESCRIBE FROM card_profile))),
    ('matrix_full', (SELECT count(*) FROM matrix_full),
        (SELECT count(*)::INT FROM (DESCRIBE FROM matrix_full)))
) AS shapes (table_name, n_rows, n_columns)
