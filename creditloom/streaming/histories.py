"""Streaming per-applicant aggregates over the lender's internal history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import arrears, instalments, previous
from creditloom.sources.schemas import APPLICANT_KEY
from creditloom.sources.tables import FILES_PER_BATCH, LoanTables
from creditloom.sources.workspace import resolve_output_folder
from creditloom.streaming.runner import upsert_running_aggregate


def stream_instalment_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each applicant's 58 instalment features as payments arrive."""
    payments = LoanTables(spark, data_dir).stream(
        "installments_payments", max_files_per_batch
    )
    folder = resolve_output_folder(spark, output_dir, "stream_instalment_profile")
    return upsert_running_aggregate(
        instalments.profile(payments), APPLICANT_KEY, folder
    )


def stream_previous_status_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each applicant's approval and refusal rates as decisions arrive."""
    decisions = LoanTables(spark, data_dir).stream(
        "previous_application", max_files_per_batch
    )
    folder = resolve_output_folder(spark, output_dir, "stream_previous_status_shares")
    return upsert_running_aggregate(
        previous.compute_status_ratios(decisions), APPLICANT_KEY, folder
    )


def stream_balance_arrears(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a watch list of applicants in arrears from the monthly loan and credit card balance streams."""
    tables = LoanTables(spark, data_dir)
    balance_streams = (
        tables.stream(name, max_files_per_batch)
        for name in ("pos_cash_balance", "credit_card_balance")
    )
    folder = resolve_output_folder(spark, output_dir, "stream_balance_arrears")
    return upsert_running_aggregate(
        arrears.build_watch_list(*balance_streams), APPLICANT_KEY, folder
    )
