"""Features of payments on previous loans. Unpaid instalments have no payment date, so are neither late nor recent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.features.lateness import build_dpd_flags
from creditloom.features.previous import APPROVED, STATUS_COLUMN
from creditloom.functions.arithmetic import difference, ratio, smoothed_ratio
from creditloom.functions.missing import nan_to_null
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.columns import to_aliased_columns, with_expressions
from creditloom.operators.rollup import ALL_ROWS, Rollup
from creditloom.sources.schemas import APPLICANT_KEY, PREVIOUS_LOAN_KEY

IS_RECENT = "days_entry_payment >= -365"
LOOK_BACK_DAYS = (30, 90, 180, 365, 730)

DAYS_LATE = difference("days_entry_payment", "days_instalment")
FEATURE_EXPRESSIONS = {
    "amt_diff": difference("amt_instalment", "amt_payment"),
    "amt_ratio": smoothed_ratio("amt_payment", "amt_instalment"),
    "sk_dpd": DAYS_LATE,
}
DPD_FLAGS = build_dpd_flags("ins_")

# Per-applicant aggregations for each column.
AGGREGATIONS = {
    APPLICANT_KEY: ("count",),
    "num_instalment_version": ("nunique",),
    "days_entry_payment": ("mean", "max", "sum"),
    "days_instalment": ("mean", "max", "sum"),
    "amt_instalment": ("mean", "max", "sum"),
    "amt_payment": ("mean", "max", "sum"),
    "amt_diff": ("mean", "min", "max", "sum"),
    "amt_ratio": ("mean", "max"),
    "sk_dpd": ("mean", "min", "max"),
    **dict.fromkeys(DPD_FLAGS, ("mean", "sum")),
}
ROLLUP = Rollup(AGGREGATIONS, {"ins_": ALL_ROWS, "ins_d365": IS_RECENT})

_WINDOW_AGGREGATIONS = {
    PREVIOUS_LOAN_KEY: ("count", "nunique"),
    "ins_is_dpd": ("sum",),
    "ins_is_dpd_over_120": ("sum",),
    "sk_dpd": ("max",),
    "amt_payment": ("sum",),
    "amt_diff": ("sum",),
}


def add_row_features(payments: DataFrame) -> DataFrame:
    """Add the shortfall, payment ratio, days past due (negative if early) and DPD flags to each payment."""
    return with_expressions(
        with_expressions(nans_to_nulls(payments), FEATURE_EXPRESSIONS), DPD_FLAGS
    )


def profile(payments: DataFrame) -> DataFrame:
    """Compute 29 per-applicant aggregates over the full history, and the same over the last year."""
    return ROLLUP.apply(add_row_features(payments), APPLICANT_KEY)


def aggregate_recency_windows(
    payments: DataFrame, look_back_days: Sequence[int] = LOOK_BACK_DAYS
) -> DataFrame:
    """Aggregate payments per applicant and look-back window, omitting windows with no payments."""
    scopes = {f"d{days}_": f"days_entry_payment >= {-days}" for days in look_back_days}
    recent_payments = add_row_features(
        payments.where(f"days_entry_payment >= {-max(look_back_days)}")
    )
    rollup = Rollup(_WINDOW_AGGREGATIONS, scopes)
    return rollup.by_scope(
        recent_payments, APPLICANT_KEY, "window_days", look_back_days
    ).selectExpr(
        APPLICANT_KEY,
        "window_days",
        "sk_id_prev_count AS n_payments",
        "sk_id_prev_nunique AS n_loans",
        "ins_is_dpd_sum AS n_late",
        "ins_is_dpd_over_120_sum AS n_over_120",
        "ins_is_dpd_sum / sk_id_prev_count AS late_share",
        "sk_dpd_max AS max_days_late",
        "amt_payment_sum AS amt_paid",
        "amt_diff_sum AS amt_shortfall",
    )


def summarize_repayments(
    previous_applications: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize amounts paid and late payments per approved previous loan. Metrics are NULL if it has no payments.

    Instalment numbers are nearly unique within a loan, so ``count(DISTINCT)`` would shuffle the whole table.
    They are counted with a bitmap of 64-bit words instead, which is still exact and leaves about one row per loan.
    """
    per_bitmap_word = (
        add_row_features(payments)
        .groupBy(
            PREVIOUS_LOAN_KEY,
            *to_aliased_columns(word="shiftright(num_instalment_number, 6)"),
        )
        .agg(
            *to_aliased_columns(
                n_payments="count(*)",
                instalment_bits="bit_or(shiftleft(1L, num_instalment_number & 63))",
                n_late="sum(ins_is_dpd)",
                max_days_late="max(sk_dpd)",
                amt_paid="sum(double(amt_payment))",
            )
        )
    )
    per_loan = per_bitmap_word.groupBy(PREVIOUS_LOAN_KEY).agg(
        *to_aliased_columns(
            n_payments="sum(n_payments)",
            n_instalments="coalesce(sum(bit_count(instalment_bits)), 0)",
            n_late="sum(n_late)",
            max_days_late="max(max_days_late)",
            amt_paid=nan_to_null("coalesce(sum(amt_paid), 0)"),
        )
    )
    approved_loans = previous_applications.where(
        f"{STATUS_COLUMN} = '{APPROVED}'"
    ).select(
        PREVIOUS_LOAN_KEY,
        APPLICANT_KEY,
        *to_aliased_columns(amt_credit=nan_to_null("double(amt_credit)")),
    )
    summary = approved_loans.join(per_loan, PREVIOUS_LOAN_KEY, "left")
    return with_expressions(
        summary, {"paid_credit_ratio": ratio("amt_paid", "amt_credit")}
    )
