"""Jobs that validate and ingest raw CSV deliveries of new and corrected previous applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import run_concurrently
from creditloom.features import previous
from creditloom.operators.columns import to_aliased_columns
from creditloom.operators.incremental import previous_value_column, upsert_newer
from creditloom.sources import deliveries, files
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import (
    APPLICANT_KEY,
    PREVIOUS_APPLICATION,
    PREVIOUS_LOAN_KEY,
)
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import resolve_output_folder


def validate_previous_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate each delivered file against the schema, reporting the first invalid line of any that fail."""
    return deliveries.validate(
        LoanTables(spark, data_dir)["previous_csv_files"], PREVIOUS_APPLICATION
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each delivered column, and report its counts of missing, integer, decimal and text values."""
    return deliveries.infer_types(LoanTables(spark, data_dir)["previous_csv_files"])


def ingest_previous_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered files into a typed table and quarantine invalid lines. Reruns load only new files."""
    folder = resolve_output_folder(spark, output_dir, "ingest_previous_csv")
    return _ingest(LoanTables(spark, data_dir), folder).typed_rows()


def quarantined_previous_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered files and return the quarantined lines with rejection reasons, to report to the senders."""
    folder = resolve_output_folder(spark, output_dir, "quarantined_previous_lines")
    return _ingest(LoanTables(spark, data_dir), folder).quarantine()


def previous_profile_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid lines into the ``history`` table of previous applications, and rebuild the applicant features.

    The last line delivered for an application replaces its whole row. ``n_from_files`` counts an applicant's rows that
    came from a file.
    """
    folder = resolve_output_folder(spark, output_dir, "previous_profile_from_files")
    merged_df = build_merged_history(LoanTables(spark, data_dir), folder).read()
    file_row_counts_df = merged_df.groupBy(APPLICANT_KEY).agg(
        *to_aliased_columns(n_from_files="count(file_id)")
    )
    return previous.profile(merged_df).join(file_row_counts_df, APPLICANT_KEY)


def build_merged_history(tables: LoanTables, folder: str) -> KeyedTable:
    """Upsert all valid delivered lines into the previous-application ``history`` table in ``folder`` and return it."""
    history_table, store = run_concurrently(
        tables.spark,
        lambda: _get_or_create_history_table(tables, folder),
        lambda: _ingest(tables, folder),
    )
    updates_df = store.typed_rows(since=history_table.position())
    upsert_newer(
        history_table,
        updates_df,
        newest_by=["file_id", "line_no"],
        remember=[APPLICANT_KEY],
        position=store.version(),
    )
    return history_table


def _get_or_create_history_table(tables: LoanTables, folder: str) -> KeyedTable:
    history_table = KeyedTable(
        tables.spark, files.join_path(folder, "history"), PREVIOUS_LOAN_KEY
    )
    if not history_table.version():
        lineage_cols = to_aliased_columns(
            {previous_value_column(APPLICANT_KEY): "bigint(NULL)"},
            file_id="bigint(NULL)",
            line_no="int(NULL)",
        )
        history_table.create(
            tables["previous_application"].select(*PREVIOUS_APPLICATION, *lineage_cols)
        )
    return history_table


def _ingest(tables: LoanTables, folder: str) -> deliveries.DeliveryStore:
    store = deliveries.DeliveryStore(
        tables.spark, files.join_path(folder, "deliveries"), PREVIOUS_APPLICATION
    )
    store.load(tables["previous_csv_files"])
    return store
