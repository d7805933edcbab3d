"""Names and declared schemas of the lender's source tables.

Types are matched by column name. A source may omit columns that no job needs and may include undeclared columns.
"""

from __future__ import annotations

APPLICANT_KEY = "sk_id_curr"
PREVIOUS_LOAN_KEY = "sk_id_prev"
BUREAU_LOAN_KEY = "sk_id_bureau"
TARGET = "target"

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "previous_application",
    "bureau",
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
SOURCE_TABLES = APPLICATION_TABLES + HISTORY_TABLES


def _numbered_columns(prefix: str, count: int, data_type: str) -> dict[str, str]:
    return {f"{prefix}_{number}": data_type for number in range(1, count + 1)}


# Application columns used in feature expressions.
APPLICATION_MEASURES = {
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "cnt_fam_members": "double",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "own_car_age": "double",
    **_numbered_columns("ext_source", 3, "double"),
}

APPLICATION = {
    APPLICANT_KEY: "bigint",
    TARGET: "bigint",
    **APPLICATION_MEASURES,
    "contract_kind": "string",
    "sales_channel": "string",
    "owns_car": "string",
    "owns_home": "string",
    "income_kind": "string",
    "education_level": "string",
    "family_state": "string",
    "housing_kind": "string",
    "occupation": "string",
    "employer_sector": "string",
    "employer_name": "string",
    "branch_code": "string",
    "apply_weekday": "string",
    "wall_material": "string",
    "heating_kind": "string",
    "loan_purpose": "string",
    "cnt_children": "bigint",
    "days_id_issued": "bigint",
    "hour_applied": "bigint",
    "region_rating": "bigint",
    "town_rating": "bigint",
    "days_registered": "double",
    "days_phone_changed": "double",
    "region_density": "double",
    **_numbered_columns("flag_contact", 6, "bigint"),
    **_numbered_columns("flag_address", 6, "bigint"),
    **_numbered_columns("flag_paper", 20, "bigint"),
    **_numbered_columns("cnt_enquiry", 6, "double"),
    **_numbered_columns("cnt_circle", 4, "double"),
    **_numbered_columns("building_stat", 43, "double"),
}

PREVIOUS_APPLICATION = {
    PREVIOUS_LOAN_KEY: "bigint",
    APPLICANT_KEY: "bigint",
    "contract_kind": "string",
    "name_contract_status": "string",
    "amt_application": "float",
    "amt_credit": "float",
    "amt_annuity": "float",
    "amt_down_payment": "float",
    "amt_goods_price": "float",
    "rate_down_payment": "float",
    "rate_interest_primary": "float",
    "rate_interest_privileged": "float",
    "cnt_payment": "float",
    "days_decision": "int",
    "days_first_drawing": "float",
    "days_first_due": "float",
    "days_last_due_1st_version": "float",
    "days_last_due": "float",
    "days_termination": "float",
    "hour_appr_process_start": "int",
    "nflag_last_appl_in_day": "int",
    "nflag_insured_on_approval": "float",
    "sellerplace_area": "int",
    "seller_note": "string",
}

BUREAU = {
    BUREAU_LOAN_KEY: "bigint",
    APPLICANT_KEY: "bigint",
    "credit_active": "string",
    "credit_kind": "string",
    "days_credit": "int",
    "credit_day_overdue": "int",
    "days_credit_enddate": "float",
    "days_enddate_fact": "float",
    "amt_credit_max_overdue": "float",
    "cnt_credit_prolong": "int",
    "amt_credit_sum": "float",
    "amt_credit_sum_debt": "float",
    "amt_credit_sum_limit": "float",
    "amt_credit_sum_overdue": "float",
    "days_credit_update": "int",
    "amt_annuity": "float",
}

BUREAU_BALANCE = {
    BUREAU_LOAN_KEY: "bigint",
    "months_balance": "int",
    "status": "string",
}

POS_CASH_BALANCE = {
    PREVIOUS_LOAN_KEY: "bigint",
    APPLICANT_KEY: "bigint",
    "months_balance": "int",
    "cnt_instalment": "float",
    "cnt_instalment_future": "float",
    "sk_dpd": "int",
    "sk_dpd_def": "int",
}

INSTALLMENTS_PAYMENTS = {
    PREVIOUS_LOAN_KEY: "bigint",
    APPLICANT_KEY: "bigint",
    "num_instalment_version": "float",
    "num_instalment_number": "int",
    "days_instalment": "float",
    "days_entry_payment": "float",
    "amt_instalment": "float",
    "amt_payment": "float",
}

CREDIT_CARD_BALANCE = {
    PREVIOUS_LOAN_KEY: "bigint",
    APPLICANT_KEY: "bigint",
    "months_balance": "smallint",
    "amt_balance": "float",
    "amt_credit_limit_actual": "int",
    "amt_drawings_atm_current": "float",
    "amt_drawings_current": "float",
    "amt_drawings_other_current": "float",
    "amt_drawings_pos_current": "float",
    "amt_inst_min_regularity": "float",
    "amt_payment_current": "float",
    "amt_payment_total_current": "float",
    "amt_receivable_principal": "float",
    "amt_recivable": "float",
    "amt_total_receivable": "float",
    "cnt_drawings_atm_current": "float",
    "cnt_drawings_current": "int",
    "cnt_drawings_other_current": "float",
    "cnt_drawings_pos_current": "float",
    "cnt_instalment_mature_cum": "float",
    "sk_dpd": "int",
    "sk_dpd_def": "int",
}

DECLARED_TYPES = {
    "applications": APPLICATION,
    "application_train": APPLICATION,
    "application_test": {
        name: data_type for name, data_type in APPLICATION.items() if name != TARGET
    },
    "previous_application": PREVIOUS_APPLICATION,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "pos_cash_balance": POS_CASH_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "bureau_updates": {"update_id": "bigint", "sent_at": "timestamp", **BUREAU},
    "previous_csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
}
