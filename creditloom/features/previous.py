"""Features derived from an applicant's previous applications to this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import difference, implied_interest_rate, ratio
from creditloom.functions.flags import code_flag
from creditloom.functions.missing import sentinel_to_null
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.columns import to_aliased_columns, with_expressions
from creditloom.operators.rollup import (
    ALL_ROWS,
    Rollup,
    aggregate_by_spec,
    pivot_counts,
)
from creditloom.sources.schemas import APPLICANT_KEY

STATUS_COLUMN = "name_contract_status"
APPROVED, REFUSED = "Approved", "Refused"

# Sentinel day offset for a missing date, and the columns that use it.
MISSING_DATE_SENTINEL = 365243
DATE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Per-application feature names and their SQL expressions.
FEATURE_EXPRESSIONS = {
    "prev_credit_diff": difference("amt_application", "amt_credit"),
    "prev_goods_diff": difference("amt_application", "amt_goods_price"),
    "prev_credit_appl_ratio": ratio("amt_credit", "amt_application"),
    "prev_goods_appl_ratio": ratio("amt_goods_price", "amt_application"),
    "prev_days_last_due_diff": difference("days_last_due_1st_version", "days_last_due"),
    "prev_interests_rate": implied_interest_rate(
        "amt_annuity", "cnt_payment", "amt_credit"
    ),
}

# Aggregate functions applied to each column, grouped by applicant.
AGGREGATIONS = {
    APPLICANT_KEY: ("count",),
    "amt_credit": ("mean", "max", "sum"),
    "amt_annuity": ("mean", "max", "sum"),
    "amt_application": ("mean", "max", "sum"),
    "amt_down_payment": ("mean", "max", "sum"),
    "amt_goods_price": ("mean", "max", "sum"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
    "prev_credit_diff": ("mean", "max", "sum"),
    "prev_credit_appl_ratio": ("mean", "max"),
    "prev_goods_diff": ("mean", "max", "sum"),
    "prev_goods_appl_ratio": ("mean", "max"),
    "prev_days_last_due_diff": ("mean", "max", "sum"),
    "prev_interests_rate": ("mean", "max"),
}

_STATUS_AGGREGATIONS = {
    APPLICANT_KEY: ("count",),
    "amt_application": ("sum",),
    "amt_credit": ("sum", "max"),
    "amt_annuity": ("mean",),
    "days_decision": ("max",),
}


def add_row_features(previous: DataFrame) -> DataFrame:
    """Replace NaNs and sentinel dates with NULL, then add differences, ratios and the implied interest rate."""
    date_exprs = {
        name: sentinel_to_null(name, MISSING_DATE_SENTINEL) for name in DATE_COLUMNS
    }
    return with_expressions(
        with_expressions(nans_to_nulls(previous), date_exprs), FEATURE_EXPRESSIONS
    )


def aggregate_amounts(previous: DataFrame) -> DataFrame:
    """Compute the 39 amount and timing aggregates per applicant."""
    return aggregate_by_spec(
        add_row_features(previous), APPLICANT_KEY, "prev_", AGGREGATIONS
    )


def count_by_status(previous: DataFrame) -> DataFrame:
    """Count approved and refused applications per applicant, omitting applicants who have neither."""
    return pivot_counts(
        previous,
        APPLICANT_KEY,
        STATUS_COLUMN,
        {"prev_approved_count": APPROVED, "prev_refused_count": REFUSED},
    )


def profile(previous: DataFrame) -> DataFrame:
    """Compute the 39 aggregates and the refusal and approval ratios in a single pass."""
    status_flags = {
        "approved": code_flag(STATUS_COLUMN, [APPROVED]),
        "refused": code_flag(STATUS_COLUMN, [REFUSED]),
    }
    features = with_expressions(add_row_features(previous), status_flags)
    aggregated = aggregate_by_spec(
        features,
        APPLICANT_KEY,
        "prev_",
        AGGREGATIONS | dict.fromkeys(status_flags, ("sum",)),
    )
    return _status_counts_to_ratios(aggregated)


def compute_status_ratios(previous: DataFrame) -> DataFrame:
    """Compute each applicant's application count, latest decision day, and approval and refusal ratios.

    Also supports streaming DataFrames.
    """
    aggregated = previous.groupBy(APPLICANT_KEY).agg(
        *to_aliased_columns(
            prev_sk_id_curr_count="count(*)",
            last_decision="max(days_decision)",
            prev_approved_sum=f"sum({code_flag(STATUS_COLUMN, [APPROVED])})",
            prev_refused_sum=f"sum({code_flag(STATUS_COLUMN, [REFUSED])})",
        )
    )
    return _status_counts_to_ratios(aggregated).select(
        APPLICANT_KEY,
        "prev_sk_id_curr_count",
        "last_decision",
        "prev_approved_ratio",
        "prev_refused_ratio",
    )


def aggregate_amounts_by_status(previous: DataFrame) -> DataFrame:
    """Aggregate amounts per applicant and status (approved or refused), omitting empty groups."""
    scopes = {"all_": ALL_ROWS} | {
        f"{status}_": f"{STATUS_COLUMN} = '{status}'" for status in (APPROVED, REFUSED)
    }
    aggregated = Rollup(_STATUS_AGGREGATIONS, scopes).apply(previous, APPLICANT_KEY)
    status_structs = ", ".join(f"""struct(
            '{status}' AS {STATUS_COLUMN},
            {status}_sk_id_curr_count AS n_rows,
            {status}_sk_id_curr_count / all_sk_id_curr_count AS share,
            {status}_amt_application_sum AS amt_application_sum,
            {status}_amt_credit_sum AS amt_credit_sum,
            {status}_amt_credit_max AS amt_credit_max,
            {status}_amt_annuity_mean AS amt_annuity_mean,
            {status}_days_decision_max AS last_decision
        )""" for status in (APPROVED, REFUSED))
    return aggregated.selectExpr(
        APPLICANT_KEY, f"inline(array({status_structs}))"
    ).where("n_rows > 0")


def _status_counts_to_ratios(aggregated: DataFrame) -> DataFrame:
    """Convert status counts to ratios of all applications; NULL rather than 0 if none was approved or refused."""
    has_decision = "prev_approved_sum + prev_refused_sum > 0"
    ratio_exprs = {
        f"prev_{status}_ratio": f"if({has_decision}, prev_{status}_sum / prev_sk_id_curr_count, NULL)"
        for status in ("refused", "approved")
    }
    return with_expressions(aggregated, ratio_exprs).drop(
        "prev_approved_sum", "prev_refused_sum"
    )
