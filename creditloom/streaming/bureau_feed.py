"""Streaming jobs over credit bureau reports and monthly balance records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import bureau
from creditloom.functions.flags import flag
from creditloom.operators.columns import to_aliased_columns
from creditloom.operators.distinct import deduplicate_stream
from creditloom.operators.incremental import refresh_summary
from creditloom.plans.maintenance.bureau_reports import (
    upsert_reports,
    get_or_create_loans_table,
)
from creditloom.sources import files
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY
from creditloom.sources.tables import FILES_PER_BATCH, LoanTables
from creditloom.sources.workspace import materialize, resolve_output_folder
from creditloom.streaming.runner import (
    process_available_batches,
    upsert_running_aggregate,
)

# Derive the date from whole days since the epoch, so it is in UTC regardless of the session time zone.
_UTC_DATE = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"


def stream_bureau_monthly_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each applicant's monthly bureau features as balance records arrive.

    Records are aggregated per loan in streaming state, so only one row per changed loan is joined to its applicant.
    The first run stores a loan-to-applicant lookup from the bureau table, and each batch reads only the lookup
    partitions it needs.
    """
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_bureau_monthly_status")
    loan_totals = KeyedTable(
        spark, files.join_path(folder, "loan_totals"), BUREAU_LOAN_KEY
    )
    applicant_features = KeyedTable(
        spark, files.join_path(folder, "current"), APPLICANT_KEY
    )
    applicant_lookup = KeyedTable(
        spark, files.join_path(folder, "loan_owners"), BUREAU_LOAN_KEY
    )
    if not applicant_lookup.version():
        applicant_lookup.upsert(tables["bureau"].select(BUREAU_LOAN_KEY, APPLICANT_KEY))

    def process_batch(changed_loans: DataFrame, _: int) -> None:
        changed_loans = materialize(changed_loans, "changed_loans")
        loan_totals.upsert(
            bureau.join_applicant_id(
                changed_loans, applicant_lookup.read(near=changed_loans)
            )
        )
        refresh_summary(applicant_features, loan_totals, bureau.merge_month_totals)

    process_available_batches(
        bureau.aggregate_months_by_loan(
            tables.stream("bureau_balance", max_files_per_batch)
        ),
        folder,
        process_batch,
    )
    return applicant_features.read()


def stream_bureau_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming reports into the ``loans`` table and update each applicant's active external debt.

    A loan that is closed or reassigned no longer counts towards the original applicant's exposure.
    """
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_bureau_exposure")
    loans = get_or_create_loans_table(tables, folder)
    exposure = KeyedTable(spark, files.join_path(folder, "current"), APPLICANT_KEY)

    def process_batch(reports: DataFrame, _: int) -> None:
        upsert_reports(loans, reports)
        refresh_summary(exposure, loans, bureau.exposure)

    process_available_batches(
        tables.stream("bureau_updates", max_files_per_batch), folder, process_batch
    )
    return exposure.read()


def stream_bureau_feed_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count total, active and overdue reports per UTC day, deduplicating messages however late they arrive."""
    reports = LoanTables(spark, data_dir).stream("bureau_updates", max_files_per_batch)
    flags = {
        "n_active": flag(bureau.IS_ACTIVE),
        "n_overdue": bureau.FEATURE_EXPRESSIONS["bureau_is_dpd"],
        "n_over_120": bureau.FEATURE_EXPRESSIONS["bureau_is_dpd_over120"],
    }
    unique_reports = deduplicate_stream(
        reports.select("update_id", *to_aliased_columns(flags, sent_date=_UTC_DATE))
    )
    count_exprs = {"n_reports": "count(*)"} | {name: f"sum({name})" for name in flags}
    daily_counts = unique_reports.groupBy("sent_date").agg(
        *to_aliased_columns(count_exprs, overdue_share="avg(n_overdue)")
    )
    return upsert_running_aggregate(
        daily_counts,
        "sent_date",
        resolve_output_folder(spark, output_dir, "stream_bureau_feed_daily"),
    )
