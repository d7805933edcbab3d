"""Exact ranking metrics for external scores and individual features on the labelled applications.

A higher external score means a safer applicant, so the score is negated to rank by risk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import EXT_SOURCE_COLUMNS
from creditloom.features.matrix import get_feature_names
from creditloom.functions.missing import is_finite
from creditloom.operators.column_stats import add_missing_column_rows
from creditloom.operators.columns import melt
from creditloom.operators.metrics import class_counts, roc_auc, roc_points, score_bands
from creditloom.sources.schemas import APPLICANT_KEY, TARGET
from creditloom.sources.tables import LoanTables

MAIN_SCORE = "ext_source_2"
SEGMENT_COLUMNS = (
    "contract_kind",
    "sales_channel",
    "income_kind",
    "education_level",
    "occupation",
    "branch_code",
)

# Clip probabilities this far from 0 and 1 so that one confident wrong prediction cannot make the log loss infinite.
_MIN_PROBABILITY = 1e-15


def external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC and log loss of each external score, treating ``1 - score`` as the probability of default."""
    melted_df = melt(
        LoanTables(spark, data_dir)["application_train"], EXT_SOURCE_COLUMNS, [TARGET]
    )
    default_prob = (
        f"greatest({_MIN_PROBABILITY}, least(1 - {_MIN_PROBABILITY}, 1 + value))"
    )
    loss_exprs = {
        "loss": f"-n_bad * ln({default_prob}) - n_good * ln(1 - {default_prob})"
    }
    auc_df = roc_auc(
        class_counts(melted_df, ["column_name"], "-value", TARGET),
        ["column_name"],
        loss_exprs,
    )
    return add_missing_column_rows(
        auc_df, EXT_SOURCE_COLUMNS, zero=["n_bad", "n_good"]
    ).selectExpr(
        "column_name AS score_name",
        "n_bad",
        "n_good",
        "auc",
        "try_divide(loss, n_bad + n_good) AS log_loss",
    )


def auc_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    score: str = MAIN_SCORE,
    segments: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute a score's AUC per customer segment and branch, to find where it ranks risk poorly."""
    labelled_df = LoanTables(spark, data_dir)["application_train"]
    melted_df = melt(
        labelled_df, segments, [score, TARGET], value="category", data_type="string"
    ).dropna(subset="category")
    group_cols = ["column_name", "category"]
    return roc_auc(class_counts(melted_df, group_cols, f"-{score}", TARGET), group_cols)


def roc_curve(
    spark: SparkSession, data_dir: str, *, score: str = MAIN_SCORE
) -> DataFrame:
    """Compute a score's ROC curve: the bad and good loans that would be rejected at each threshold."""
    return roc_points(
        class_counts(
            LoanTables(spark, data_dir)["application_train"], [], score, TARGET
        )
    )


def score_decile_table(
    spark: SparkSession, data_dir: str, *, score: str = MAIN_SCORE
) -> DataFrame:
    """Compute the default rate and cumulative defaults captured for each score decile, riskiest first."""
    bands_df = score_bands(
        LoanTables(spark, data_dir)["application_train"], APPLICANT_KEY, score, TARGET
    )
    return bands_df.withColumnRenamed("band", "decile")


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric application column's mean for bad and for good loans, and its AUC as a risk score."""
    labelled_df = LoanTables(spark, data_dir)["application_train"]
    feature_cols = get_feature_names(labelled_df)
    counts_df = class_counts(
        melt(labelled_df, feature_cols, [TARGET]).where(is_finite("value")),
        ["column_name"],
        "value",
        TARGET,
    )
    auc_df = roc_auc(
        counts_df,
        ["column_name"],
        {"sum_bad": "n_bad * value", "sum_good": "n_good * value"},
    )
    return add_missing_column_rows(
        auc_df, feature_cols, zero=["n_bad", "n_good"]
    ).selectExpr(
        "column_name",
        "n_bad",
        "n_good",
        "try_divide(sum_bad, n_bad) AS mean_bad",
        "try_divide(sum_good, n_good) AS mean_good",
        "auc",
    )
