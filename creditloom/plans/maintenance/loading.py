"""Jobs that convert the eight CSV sources to typed Parquet tables, which are much faster for other jobs to read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import map_concurrently
from creditloom.operators.column_stats import summarize_columns
from creditloom.operators.columns import union_with_label
from creditloom.sources import files
from creditloom.sources.schemas import DECLARED_TYPES, HISTORY_TABLES
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import resolve_output_folder, materialize_parquet

LOADED_TABLES = ("applications", *HISTORY_TABLES)


def load_csv_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    infer: Sequence[str] = (),
) -> DataFrame:
    """Write the CSV sources in ``data_dir`` as seven typed Parquet tables, and return per-column statistics.

    The two application files are unioned into one table. The load fails if a value does not match its declared type.
    Types are inferred for undeclared columns and for those listed in ``infer``. The output directory can be used as
    the ``data_dir`` of any other job.
    """
    declared_types = {
        table_name: {
            column: data_type
            for column, data_type in column_types.items()
            if column not in infer
        }
        for table_name, column_types in DECLARED_TYPES.items()
    }
    tables = LoanTables(spark, data_dir, declared_types)
    folder = resolve_output_folder(spark, output_dir, "load_csv_sources")

    def load_table(name: str) -> tuple[str, DataFrame]:
        path = files.join_path(folder, f"{name}.parquet")
        return name, summarize_columns(
            tables[name], during=lambda df: materialize_parquet(df, path)
        )

    return union_with_label(
        dict(map_concurrently(spark, load_table, LOADED_TABLES)), "table_name"
    )


def load_csv_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the two application sources as one table with an inferred schema, and return per-column statistics.

    Each column is inferred as bigint, double or string from all its values in both sources, so the load is lossless.
    """
    applications_df = LoanTables(spark, data_dir, declared={})["applications"]
    folder = resolve_output_folder(spark, output_dir, "load_csv_applications")
    return summarize_columns(
        materialize_parquet(
            applications_df, files.join_path(folder, "applications.parquet")
        )
    )
