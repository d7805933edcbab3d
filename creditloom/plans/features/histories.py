"""Jobs that build features from individual history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import arrears, bureau, cards, instalments, pos, previous
from creditloom.operators.rollup import Measures, aggregate_by_spec
from creditloom.sources.schemas import APPLICANT_KEY, PREVIOUS_LOAN_KEY
from creditloom.sources.tables import LoanTables

PER_CARD_MEASURES = {
    "months_balance": ("count", "nunique", "min", "max"),
    "amt_credit_limit_actual": ("nunique", "min", "max"),
    "amt_balance": ("mean", "max"),
    "amt_drawings_atm_current": ("count", "mean", "sum"),
    "amt_payment_current": ("count", "max", "sum"),
    "sk_dpd": ("max", "sum"),
}


def previous_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear sentinel dates in previous applications and add amount differences, ratios and implied interest rate."""
    return previous.add_row_features(
        LoanTables(spark, data_dir)["previous_application"]
    )


def previous_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved and refused previous applications for each applicant with at least one such decision."""
    return previous.count_by_status(LoanTables(spark, data_dir)["previous_application"])


def previous_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 39 status-independent aggregates of requested amounts, granted amounts and timing per applicant."""
    return previous.aggregate_amounts(
        LoanTables(spark, data_dir)["previous_application"]
    )


def previous_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 41 previous-application features per applicant: amounts, timing, and refusal and approval rates."""
    return previous.profile(LoanTables(spark, data_dir)["previous_application"])


def previous_amounts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved and refused amounts separately, with one row per applicant and status."""
    return previous.aggregate_amounts_by_status(
        LoanTables(spark, data_dir)["previous_application"]
    )


def bureau_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date differences, debt ratio and difference, and overdue flags to each bureau loan."""
    return bureau.add_row_features(LoanTables(spark, data_dir)["bureau"])


def bureau_all_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 46 aggregates of dates, amounts, debt and arrears over each applicant's loans with other lenders."""
    return bureau.aggregate_all_loans(LoanTables(spark, data_dir)["bureau"])


def bureau_active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 46 bureau aggregates over active loans only, giving each applicant's current external exposure."""
    return bureau.aggregate_active_loans(LoanTables(spark, data_dir)["bureau"])


def bureau_monthly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau delinquency per applicant. Monthly records with no matching loan are dropped."""
    tables = LoanTables(spark, data_dir)
    return bureau.aggregate_monthly_status(tables["bureau"], tables["bureau_balance"])


def bureau_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each applicant's bureau loan-month counts by status code, with an extra count for missing or bad codes."""
    tables = LoanTables(spark, data_dir)
    return bureau.pivot_status_counts(tables["bureau"], tables["bureau_balance"])


def bureau_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 102 bureau features per applicant, with the 46 active-loan features in the ``active_features`` map."""
    tables = LoanTables(spark, data_dir)
    return bureau.to_compact_view(
        bureau.build_profile(tables["bureau"], tables["bureau_balance"])
    )


def pos_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate terms and arrears of each applicant's point-of-sale and cash loans, for all time and recent months."""
    return pos.profile(LoanTables(spark, data_dir)["pos_cash_balance"])


def instalment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's underpayments and payment delays, for all time and for the last year."""
    return instalments.profile(LoanTables(spark, data_dir)["installments_payments"])


def instalment_recency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment behaviour over the last 30, 90, 180, 365 and 730 days, to show whether it is deteriorating."""
    return instalments.aggregate_recency_windows(
        LoanTables(spark, data_dir)["installments_payments"]
    )


def loan_repayment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual payments and payment delays for each approved previous loan."""
    tables = LoanTables(spark, data_dir)
    return instalments.summarize_repayments(
        tables["previous_application"], tables["installments_payments"]
    )


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card utilization, drawings and arrears per applicant, with the last three months in ``m3_features``."""
    return cards.compact_view(
        cards.profile(LoanTables(spark, data_dir)["credit_card_balance"])
    )


def card_aggregates_by_spec(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "credit_card_balance",
    key: str = PREVIOUS_LOAN_KEY,
    prefix: str = "loan_",
    measures: Measures = PER_CARD_MEASURES,
) -> DataFrame:
    """Group ``table`` by ``key`` and compute the aggregates in ``measures``. Defaults to a per-card summary."""
    return aggregate_by_spec(LoanTables(spark, data_dir)[table], key, prefix, measures)


def delinquency_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's worst arrears level in each of the five payment history tables, one column per table."""
    tables = LoanTables(spark, data_dir)
    return arrears.add_arrears_levels(
        tables["applications"].select(APPLICANT_KEY), tables
    )
