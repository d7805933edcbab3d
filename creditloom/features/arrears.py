"""Arrears levels across the payment histories, on a common scale: 0 never late, 1 late, 2 severely late."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.features import bureau, cards, instalments, pos
from creditloom.features.lateness import build_dpd_flags
from creditloom.functions.flags import flag
from creditloom.operators.columns import (
    to_aliased_columns,
    union_tables,
    with_expressions,
)
from creditloom.operators.joins import star_join
from creditloom.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY
from creditloom.sources.tables import LoanTables

# Maps each source table to its arrears level column.
LEVEL_COLUMNS = {
    "bureau": "bureau_level",
    "bureau_balance": "bureau_bal_level",
    "pos_cash_balance": "pos_level",
    "installments_payments": "ins_level",
    "credit_card_balance": "card_level",
}


def add_arrears_levels(applicants: DataFrame, tables: LoanTables) -> DataFrame:
    """Add the max arrears level per source (NULL if no rows), the overall max and the number of sources in arrears."""
    monthly_balances = with_expressions(tables["bureau_balance"], bureau.MONTHLY_FLAGS)
    per_loan = monthly_balances.groupBy(BUREAU_LOAN_KEY).agg(
        *to_aliased_columns(level="max(bureau_bal_is_dpd + bureau_bal_is_dpd_over120)")
    )
    payments = instalments.add_row_features(tables["installments_payments"])
    # A severely late row has both flags set, so their sum is its level.
    level_specs = {
        "bureau_level": (
            bureau.add_row_features(tables["bureau"]),
            "bureau_is_dpd + bureau_is_dpd_over120",
        ),
        "bureau_bal_level": (
            bureau.join_applicant_id(per_loan, tables["bureau"]),
            "level",
        ),
        "pos_level": (
            pos.add_row_features(tables["pos_cash_balance"]),
            "pos_is_dpd + pos_is_dpd_over_120",
        ),
        "ins_level": (payments, "ins_is_dpd + ins_is_dpd_over_120"),
        "card_level": (
            cards.add_row_features(tables["credit_card_balance"]),
            "card_is_dpd + card_is_dpd_over_120",
        ),
    }
    max_level_dfs = [
        df.groupBy(APPLICANT_KEY).agg(*to_aliased_columns({name: f"max({expr})"}))
        for name, (df, expr) in level_specs.items()
    ]
    overall_exprs = {
        "worst_level": f"greatest({', '.join(level_specs)})",
        "n_late_sources": " + ".join(flag(f"{name} > 0") for name in level_specs),
    }
    return with_expressions(
        star_join(applicants, max_level_dfs, APPLICANT_KEY), overall_exprs
    )


def build_watch_list(pos_balances: DataFrame, card_balances: DataFrame) -> DataFrame:
    """Summarize arrears severity and recency for applicants with a past-due loan or card month. Supports streaming."""
    monthly_balances = union_tables(
        balances.selectExpr(
            APPLICANT_KEY,
            "int(months_balance) AS months_balance",
            "sk_dpd",
            f"{is_recent} AS is_recent",
        )
        for balances, is_recent in (
            (pos_balances, pos.IS_RECENT),
            (card_balances, cards.IS_RECENT),
        )
    )
    return (
        with_expressions(monthly_balances, build_dpd_flags(""))
        .groupBy(APPLICANT_KEY)
        .agg(
            *to_aliased_columns(
                n_months="count(*)",
                n_late="sum(is_dpd)",
                n_over_120="sum(is_dpd_over_120)",
                max_dpd="max(sk_dpd)",
                last_late_month="max(if(is_dpd = 1, months_balance, NULL))",
                n_recent_late="count_if(is_dpd = 1 AND is_recent)",
            )
        )
        .where("n_late > 0")
    )
