"""Approximate profiles, with stated error bounds, for tables too large or wide to profile exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import applications, instalments, matrix
from creditloom.operators import sketches
from creditloom.operators.columns import (
    melt,
    numeric_columns,
    union_with_label,
    with_expressions,
)
from creditloom.operators.distributions import Distribution
from creditloom.operators.joins import skew_aware_join
from creditloom.plans.profiling.charts import COMPARISON_CAP
from creditloom.sources.schemas import APPLICANT_KEY, SOURCE_TABLES, TARGET
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
TABLES_WITH_AMOUNTS = (
    "previous_application",
    "bureau",
    "installments_payments",
    "credit_card_balance",
)


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of each amount column in the history tables, with a rank error of at most 0.01%."""
    tables = LoanTables(spark, data_dir)
    estimates = {}
    for name in TABLES_WITH_AMOUNTS:
        amount_columns = [
            column
            for column in numeric_columns(tables[name])
            if column.startswith("amt_")
        ]
        estimates[name] = sketches.quantiles(tables[name], amount_columns, PERCENTILES)
    return union_with_label(estimates, "table_name")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's distinct count to about 1%, to find keys, constants and high-cardinality text."""
    tables = LoanTables(spark, data_dir)
    return union_with_label(
        {name: sketches.distinct_counts(tables[name]) for name in SOURCE_TABLES},
        "table_name",
    )


def approx_payment_box_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of past payment amounts and days late per target class, with approximate quartiles."""
    tables = LoanTables(spark, data_dir)
    payments = with_expressions(
        tables["installments_payments"], {"days_late": instalments.DAYS_LATE}
    )
    measures = payments.select(APPLICANT_KEY, "amt_payment", "days_late")
    labelled_df = skew_aware_join(
        measures,
        tables["application_train"].select(APPLICANT_KEY, TARGET),
        [APPLICANT_KEY],
    )
    labelled_df = materialize(labelled_df.drop(APPLICANT_KEY), "labelled_payments")
    long_df = melt(
        labelled_df, ["amt_payment", "days_late"], [TARGET]
    ).withColumnRenamed("column_name", "measure")
    box_stats = Distribution.sketched(long_df, ["measure", TARGET]).box()
    return box_stats.selectExpr(
        "* EXCEPT (n_low, n_high)", "n_low + n_high AS n_outliers"
    )


def approx_payment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the kernel density of payments below 500,000, with an error well under 1% of the peak density."""
    payments = LoanTables(spark, data_dir)["installments_payments"].where(
        f"amt_payment < {COMPARISON_CAP}"
    )
    distribution = Distribution.moments(
        melt(payments, ["amt_payment"]), ["column_name"]
    )
    return distribution.coarsened().kernel_density().drop("column_name")


def approx_matrix_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the univariate AUC of each numeric feature in the full feature table, to within 0.005.

    Missing values are ignored, so each feature block is joined only to the labels and the wide table is never built.
    """
    tables = LoanTables(spark, data_dir)
    labels = tables["application_train"].select(APPLICANT_KEY, TARGET)
    application_df = applications.add_features(tables["applications"]).where(
        f"{TARGET} IS NOT NULL"
    )
    history_dfs = [
        block.join(labels, APPLICANT_KEY)
        for block in matrix.build_history_features(tables, "all_history").values()
    ]
    return sketches.column_aucs(
        [df.drop(APPLICANT_KEY) for df in (application_df, *history_dfs)], TARGET
    )
