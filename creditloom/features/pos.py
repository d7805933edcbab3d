"""Features of the monthly balances of previous point-of-sale (POS) and cash loans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.features.lateness import build_dpd_flags
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.columns import with_expressions
from creditloom.operators.rollup import ALL_ROWS, Rollup
from creditloom.sources.schemas import APPLICANT_KEY

IS_RECENT = "months_balance > -20"
DPD_FLAGS = build_dpd_flags("pos_")

# Per-applicant aggregations for each column.
AGGREGATIONS = {
    APPLICANT_KEY: ("count",),
    "months_balance": ("min", "mean", "max"),
    "sk_dpd": ("min", "max", "mean", "sum"),
    "cnt_instalment": ("min", "max", "mean", "sum"),
    "cnt_instalment_future": ("min", "max", "mean", "sum"),
    **dict.fromkeys(DPD_FLAGS, ("mean", "sum")),
}
ROLLUP = Rollup(AGGREGATIONS, {"pos_": ALL_ROWS, "pos_m20": IS_RECENT})


def add_row_features(balances: DataFrame) -> DataFrame:
    """Add DPD flags to each monthly loan balance."""
    return with_expressions(nans_to_nulls(balances), DPD_FLAGS)


def profile(balances: DataFrame) -> DataFrame:
    """Compute 22 per-applicant aggregates over the full history, and the same over ``months_balance > -20``."""
    return ROLLUP.apply(add_row_features(balances), APPLICANT_KEY)
