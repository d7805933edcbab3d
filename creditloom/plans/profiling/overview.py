"""Overview profiles of the tables: shapes, columns, labels and coverage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import applications, bureau, matrix
from creditloom.functions.sql import literal_list, quoted
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.column_stats import (
    add_missing_column_rows,
    count_nulls,
    summarize_numeric_columns,
    shape,
    value_counts,
)
from creditloom.operators.columns import (
    melt,
    to_aliased_columns,
    numeric_columns,
    create_small_df,
    union_with_label,
    with_expressions,
)
from creditloom.operators.correlations import pairwise_correlations
from creditloom.operators.joins import star_join
from creditloom.operators.metrics import compare_distributions
from creditloom.operators.ordering import head_rows
from creditloom.sources.schemas import (
    APPLICANT_KEY,
    BUREAU_LOAN_KEY,
    HISTORY_TABLES,
    SOURCE_TABLES,
    TARGET,
)
from creditloom.sources.tables import LoanTables

# An applicant's features use about 4 KB in the joins, plus 80 bytes for each distinct value a task sees.
_MAX_APPLICANTS_PER_TASK = 15_000
# Sorting a value uses twice the memory of counting it, and slices are hash-partitioned, so some tasks get several.
_SLICES_PER_TASK = 3


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns of the sources, history blocks and full feature table, to show no applicant is dropped."""
    tables = LoanTables(spark, data_dir)
    history_blocks = matrix.build_history_features(tables, "all_history")
    dfs_by_name = {
        name: tables[name] for name in (*SOURCE_TABLES, "applications")
    } | history_blocks
    dfs_by_name["matrix_full"] = star_join(
        applications.add_features(tables["applications"]),
        history_blocks.values(),
        APPLICANT_KEY,
    )
    return union_with_label(
        {name: shape(df) for name, df in dfs_by_name.items()}, "table_name"
    )


def preview_applications(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the first labelled applications by applicant key, which matches the order of the source file."""
    train_df = LoanTables(spark, data_dir)["application_train"]
    return matrix.to_compact_view(
        nans_to_nulls(head_rows(train_df, [APPLICANT_KEY], count)), train_df
    )


def application_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null and null counts of each application column."""
    return count_nulls(LoanTables(spark, data_dir)["applications"])


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per label to show the class balance. Test applications have a NULL label."""
    return value_counts(LoanTables(spark, data_dir)["applications"], TARGET)


def matrix_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the missing values, infinities and range of each numeric feature, as a check before training."""
    tables = LoanTables(spark, data_dir)
    features = matrix.build_feature_table(tables["applications"], tables, "all_history")
    return summarize_numeric_columns(features, matrix.get_feature_names(features))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift per application column, as null rates and the Kolmogorov-Smirnov distance."""
    return _compute_drift(LoanTables(spark, data_dir)["applications"])


def matrix_train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift for each numeric feature in the full feature table.

    Derived features are compared in single precision, so that summation order cannot make equal values differ.
    """
    tables = LoanTables(spark, data_dir)
    rows, n_slices = tables["applications"], None
    # Spark sizes tasks by input bytes, which does not account for each row being unpivoted into hundreds of rows.
    min_tasks = math.ceil(rows.count() / _MAX_APPLICANTS_PER_TASK)
    if min_tasks > 1:
        n_tasks = max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        rows = rows.repartition(n_tasks, APPLICANT_KEY)
        n_slices = max(n_tasks, min_tasks * _SLICES_PER_TASK)
    features = matrix.build_feature_table(rows, tables, "all_history")
    derived_columns = numeric_columns(features, exclude=tables["applications"].columns)
    return _compute_drift(
        with_expressions(
            features, {name: f"float({name})" for name in derived_columns}
        ),
        n_slices,
    )


def matrix_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations, over rows where both values are finite, to find redundant features."""
    tables = LoanTables(spark, data_dir)
    features = matrix.build_feature_table(tables["applications"], tables, "all_history")
    return pairwise_correlations(features, matrix.get_feature_names(features))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and test applicants that appear in each history table, and the rows they have there."""
    tables = LoanTables(spark, data_dir)
    applicants = tables["applications"].selectExpr(
        APPLICANT_KEY, f"if({TARGET} IS NULL, 'test', 'train') AS split"
    )
    row_counts = star_join(
        applicants,
        [_rows_per_applicant(tables, name) for name in HISTORY_TABLES],
        APPLICANT_KEY,
    )
    coverage_df = (
        melt(row_counts, HISTORY_TABLES, ["split"], data_type="bigint")
        .groupBy("split", *to_aliased_columns(source_table="column_name"))
        .agg(
            *to_aliased_columns(
                n_applicants="count(*)",
                n_with_history="count(value)",
                coverage="count(value) / count(*)",
                n_rows="sum(value)",
                max_rows="max(value)",
            )
        )
    )
    pairs = [(split, name) for split in ("train", "test") for name in HISTORY_TABLES]
    all_pairs_df = create_small_df(spark, pairs, "split string, source_table string")
    joined_df = all_pairs_df.join(coverage_df, ["split", "source_table"], "left")
    return joined_df.fillna(0, ["n_applicants", "n_with_history", "n_rows", "max_rows"])


def _compute_drift(rows: DataFrame, n_slices: int | None = None) -> DataFrame:
    columns = matrix.get_feature_names(rows)
    # Each distinct value is hashed and sorted along with its column, so use indices instead of names until the end.
    column_indices = [str(index) for index in range(len(columns))]
    indexed_df = rows.select(TARGET, *map(quoted, columns)).toDF(
        TARGET, *column_indices
    )
    long_df = with_expressions(
        melt(indexed_df, column_indices, [TARGET]), {"feature": "int(column_name)"}
    )
    ks_stats = compare_distributions(
        long_df, ["feature"], in_first=f"{TARGET} IS NOT NULL", n_slices=n_slices
    )
    ks_stats = with_expressions(
        ks_stats, {"feature": f"string(array({literal_list(columns)})[feature])"}
    )
    drift = ks_stats.toDF(
        "column_name",
        "n_train",
        "n_test",
        "null_share_train",
        "null_share_test",
        "max_gap",
    )
    return add_missing_column_rows(drift, columns, zero=["n_train", "n_test"])


def _rows_per_applicant(tables: LoanTables, table_name: str) -> DataFrame:
    if table_name != "bureau_balance":
        return (
            tables[table_name]
            .groupBy(APPLICANT_KEY)
            .agg(*to_aliased_columns({table_name: "count(*)"}))
        )
    months_per_loan = (
        tables[table_name]
        .groupBy(BUREAU_LOAN_KEY)
        .agg(*to_aliased_columns(n_months="count(*)"))
    )
    return (
        bureau.join_applicant_id(months_per_loan, tables["bureau"])
        .groupBy(APPLICANT_KEY)
        .agg(*to_aliased_columns({table_name: "sum(n_months)"}))
    )
