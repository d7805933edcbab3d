"""Applicant feature tables. They are written with a flat schema and returned with column groups packed into maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import applications, matrix
from creditloom.sources import files
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import resolve_output_folder, materialize_parquet


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean and spread of the external scores and 11 affordability ratios to labelled and new applications."""
    applications_df = LoanTables(spark, data_dir)["applications"]
    return matrix.to_compact_view(
        applications.add_features(applications_df), applications_df
    )


def matrix_previous(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``features``: applications plus 54 columns derived from current and previous applications."""
    return _build_matrix(
        spark,
        data_dir,
        "previous",
        resolve_output_folder(spark, output_dir, "matrix_previous"),
    )


def matrix_previous_bureau(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``features``: applications plus 154 columns, adding bureau loans and balances to ``matrix_previous``."""
    return _build_matrix(
        spark,
        data_dir,
        "bureau",
        resolve_output_folder(spark, output_dir, "matrix_previous_bureau"),
    )


def matrix_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``features``: applications plus 326 columns, using all six history tables."""
    return _build_matrix(
        spark,
        data_dir,
        "all_history",
        resolve_output_folder(spark, output_dir, "matrix_full"),
    )


def _build_matrix(
    spark: SparkSession, data_dir: str, feature_set: str, folder: str
) -> DataFrame:
    tables = LoanTables(spark, data_dir)
    applications_df = tables["applications"]
    features_df = materialize_parquet(
        matrix.build_feature_table(applications_df, tables, feature_set),
        files.join_path(folder, "features"),
    )
    matrix.check_row_count(features_df, applications_df)
    return matrix.to_compact_view(features_df, applications_df)
