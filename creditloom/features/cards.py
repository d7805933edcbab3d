"""Features of the monthly balances of previous credit cards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.features.lateness import build_dpd_flags
from creditloom.functions.arithmetic import ratio
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.columns import pack_columns, with_expressions
from creditloom.operators.rollup import ALL_ROWS, Rollup
from creditloom.sources.schemas import APPLICANT_KEY

IS_RECENT = "months_balance >= -3"
DPD_FLAGS = build_dpd_flags("card_")
UTILIZATION_EXPRESSIONS = {
    "balance_limit_ratio": ratio("amt_balance", "amt_credit_limit_actual"),
    "drawing_limit_ratio": ratio("amt_drawings_current", "amt_credit_limit_actual"),
}

# Per-applicant aggregations for each column.
AGGREGATIONS = {
    APPLICANT_KEY: ("count",),
    "amt_balance": ("max",),
    "amt_credit_limit_actual": ("max",),
    "amt_drawings_atm_current": ("max", "sum"),
    "amt_drawings_current": ("max", "sum"),
    "amt_drawings_pos_current": ("max", "sum"),
    "amt_inst_min_regularity": ("max", "mean"),
    "amt_payment_total_current": ("max", "sum"),
    "amt_total_receivable": ("max", "mean"),
    "cnt_drawings_atm_current": ("max", "sum"),
    "cnt_drawings_current": ("max", "mean", "sum"),
    "cnt_drawings_pos_current": ("mean",),
    "sk_dpd": ("mean", "max", "sum"),
    **dict.fromkeys(UTILIZATION_EXPRESSIONS, ("min", "max")),
    **dict.fromkeys(DPD_FLAGS, ("mean", "sum")),
}
ROLLUP = Rollup(AGGREGATIONS, {"card_": ALL_ROWS, "card_m3": IS_RECENT})


def add_row_features(balances: DataFrame) -> DataFrame:
    """Add credit utilization ratios and DPD flags to each monthly card balance."""
    return with_expressions(
        nans_to_nulls(balances), UTILIZATION_EXPRESSIONS | DPD_FLAGS
    )


def profile(balances: DataFrame) -> DataFrame:
    """Compute 34 per-applicant aggregates over the full history, and the same over the last three months."""
    return ROLLUP.apply(add_row_features(balances), APPLICANT_KEY)


def compact_view(features: DataFrame) -> DataFrame:
    """Pack a profile's 34 aggregates for the last three months into the map column ``m3_features``."""
    return pack_columns(features, {"m3_features": ROLLUP.names("card_m3")})
