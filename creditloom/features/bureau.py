"""Features of an applicant's loans with other lenders, as reported by the credit bureau."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creditloom.features.lateness import SEVERE_DPD_DAYS
from creditloom.functions.arithmetic import difference, ratio
from creditloom.functions.flags import code_flag, threshold_flag
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.columns import (
    to_aliased_columns,
    pack_columns,
    with_expressions,
)
from creditloom.operators.joins import fits_broadcast
from creditloom.operators.rollup import (
    ALL_ROWS,
    Rollup,
    aggregate_by_spec,
    pivot_counts,
)
from creditloom.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY

IS_ACTIVE = "credit_active = 'Active'"

# Monthly status codes: on time, five days-past-due (DPD) buckets (the last is over 120 days), closed and unknown.
STATUS_CODES = ("0", "1", "2", "3", "4", "5", "C", "X")
DPD_STATUS_CODES = ("1", "2", "3", "4", "5")
SEVERE_DPD_STATUS_CODES = ("5",)

# SQL expressions for the per-loan features. Unlike in the lender's own histories, exactly 120 DPD is not severe.
FEATURE_EXPRESSIONS = {
    "bureau_enddate_fact_diff": difference("days_credit_enddate", "days_enddate_fact"),
    "bureau_credit_fact_diff": difference("days_credit", "days_enddate_fact"),
    "bureau_credit_enddate_diff": difference("days_credit", "days_credit_enddate"),
    "bureau_credit_debt_ratio": ratio("amt_credit_sum_debt", "amt_credit_sum"),
    "bureau_credit_debt_diff": difference("amt_credit_sum_debt", "amt_credit_sum"),
    "bureau_is_dpd": threshold_flag("credit_day_overdue", above=0),
    "bureau_is_dpd_over120": threshold_flag(
        "credit_day_overdue", above=SEVERE_DPD_DAYS
    ),
}

# Per-applicant aggregations for each loan column.
AGGREGATIONS = {
    BUREAU_LOAN_KEY: ("count",),
    "days_credit": ("min", "max", "mean"),
    "credit_day_overdue": ("min", "max", "mean"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_enddate_fact": ("min", "max", "mean"),
    "amt_credit_max_overdue": ("max", "mean"),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("max", "mean", "sum"),
    "amt_annuity": ("max", "mean", "sum"),
    "bureau_enddate_fact_diff": ("min", "max", "mean"),
    "bureau_credit_fact_diff": ("min", "max", "mean"),
    "bureau_credit_enddate_diff": ("min", "max", "mean"),
    "bureau_credit_debt_ratio": ("min", "max", "mean"),
    "bureau_credit_debt_diff": ("min", "max", "mean"),
    "bureau_is_dpd": ("mean", "sum"),
    "bureau_is_dpd_over120": ("mean", "sum"),
}
LOAN_ROLLUP = Rollup(AGGREGATIONS, {"bureau_": ALL_ROWS, "bureau_act_": IS_ACTIVE})

# Overdue active loans as a fraction of all the applicant's loans, active or not.
ACTIVE_RATIO_EXPRESSIONS = {
    "bureau_act_is_dpd_ratio": ratio(
        "bureau_act_bureau_is_dpd_sum", "bureau_sk_id_bureau_count"
    ),
    "bureau_act_is_dpd_over120_ratio": ratio(
        "bureau_act_bureau_is_dpd_over120_sum", "bureau_sk_id_bureau_count"
    ),
}

MONTHLY_FLAGS = {
    "bureau_bal_is_dpd": code_flag("status", DPD_STATUS_CODES),
    "bureau_bal_is_dpd_over120": code_flag("status", SEVERE_DPD_STATUS_CODES),
}
MONTHLY_ROLLUP = Rollup(
    {
        BUREAU_LOAN_KEY: ("count",),
        "months_balance": ("min", "max", "mean"),
        **dict.fromkeys(MONTHLY_FLAGS, ("mean", "sum")),
    },
    {"bureau_bal_": ALL_ROWS},
)


def add_row_features(loans: DataFrame) -> DataFrame:
    """Add date differences, the debt-to-credit ratio and difference, and DPD flags to each loan."""
    return with_expressions(nans_to_nulls(loans), FEATURE_EXPRESSIONS)


def aggregate_all_loans(loans: DataFrame) -> DataFrame:
    """Compute the 46 per-applicant aggregates over all loans."""
    return aggregate_by_spec(
        add_row_features(loans), APPLICANT_KEY, "bureau_", AGGREGATIONS
    )


def aggregate_active_loans(loans: DataFrame) -> DataFrame:
    """Compute the 46 per-applicant aggregates over active loans, omitting applicants who have none."""
    return aggregate_by_spec(
        add_row_features(loans.where(IS_ACTIVE)),
        APPLICANT_KEY,
        "bureau_act_",
        AGGREGATIONS,
    )


def exposure(loans: DataFrame) -> DataFrame:
    """Return the loan counts, credit amount and outstanding debt of active loans, omitting applicants who have none."""
    return aggregate_active_loans(loans).selectExpr(
        APPLICANT_KEY,
        "bureau_act_sk_id_bureau_count AS n_active",
        "bureau_act_bureau_is_dpd_sum AS n_overdue",
        "bureau_act_amt_credit_sum_sum AS amt_credit",
        "bureau_act_amt_credit_sum_debt_sum AS amt_debt",
    )


def join_applicant_id(per_loan: DataFrame, loans: DataFrame) -> DataFrame:
    """Join the applicant ID onto per-loan rows, dropping rows with no matching loan or applicant.

    Callers aggregate monthly rows per loan first, which keeps this join one-to-one and avoids skew.
    """
    return per_loan.join(
        loans.select(BUREAU_LOAN_KEY, APPLICANT_KEY).where(
            f"{APPLICANT_KEY} IS NOT NULL"
        ),
        BUREAU_LOAN_KEY,
    )


def prefilter_monthly_balances(
    loans: DataFrame, monthly_balances: DataFrame
) -> DataFrame:
    """Filter monthly balances to ``loans`` during the scan if the loan IDs are small enough to broadcast.

    Otherwise return them unfiltered, since it is cheaper to aggregate all months per loan first.
    """
    loan_ids = loans.select(BUREAU_LOAN_KEY)
    return (
        monthly_balances.join(broadcast(loan_ids), BUREAU_LOAN_KEY, "left_semi")
        if fits_broadcast(loan_ids)
        else monthly_balances
    )


def aggregate_months_by_loan(monthly_balances: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates of the monthly balances per loan. Supports streaming."""
    return MONTHLY_ROLLUP.partials(
        with_expressions(monthly_balances, MONTHLY_FLAGS), BUREAU_LOAN_KEY
    )


def merge_month_totals(totals: DataFrame) -> DataFrame:
    """Merge per-loan partial aggregates by applicant ID into the eight monthly features, weighting months equally."""
    merged = MONTHLY_ROLLUP.merge(totals, APPLICANT_KEY)
    return merged.withColumnRenamed(
        "bureau_bal_sk_id_bureau_count", "bureau_bal_sk_id_curr_count"
    )


def aggregate_monthly_status(
    loans: DataFrame, monthly_balances: DataFrame
) -> DataFrame:
    """Compute the count, time range and past-due frequency of each applicant's loan-months."""
    return merge_month_totals(
        join_applicant_id(aggregate_months_by_loan(monthly_balances), loans)
    )


def pivot_status_counts(loans: DataFrame, monthly_balances: DataFrame) -> DataFrame:
    """Count each applicant's loan-months, in total and per status code."""
    code_by_column = {f"n_status_{code.lower()}": code for code in STATUS_CODES}
    count_columns = [*code_by_column, "n_status_other"]
    per_loan = pivot_counts(
        monthly_balances,
        BUREAU_LOAN_KEY,
        "status",
        code_by_column,
        other="n_status_other",
    )
    sum_exprs = {"n_months": f"sum({' + '.join(count_columns)})"} | {
        name: f"sum({name})" for name in count_columns
    }
    return (
        join_applicant_id(per_loan, loans)
        .groupBy(APPLICANT_KEY)
        .agg(*to_aliased_columns(sum_exprs))
    )


def build_profile(
    loans: DataFrame, monthly_balances: DataFrame, *, active_shares: bool = True
) -> DataFrame:
    """Build the 102 bureau features: all loans, active loans, two optional active overdue ratios and monthly status."""
    loan_features = LOAN_ROLLUP.apply(add_row_features(loans), APPLICANT_KEY)
    if active_shares:
        loan_features = with_expressions(loan_features, ACTIVE_RATIO_EXPRESSIONS)
    return loan_features.join(
        aggregate_monthly_status(loans, monthly_balances), APPLICANT_KEY, "left"
    )


def to_compact_view(features: DataFrame) -> DataFrame:
    """Pack a profile's 46 active-loan aggregates into the map column ``active_features``."""
    return pack_columns(features, {"active_features": LOAN_ROLLUP.names("bureau_act_")})
