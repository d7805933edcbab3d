"""Jobs that upsert credit bureau reports into a stored copy of the bureau loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import bureau
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.columns import to_aliased_columns
from creditloom.operators.incremental import (
    previous_value_column,
    repartition_by_group_range,
    refresh_summary,
    upsert_newer,
)
from creditloom.sources import files
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import APPLICANT_KEY, BUREAU, BUREAU_LOAN_KEY
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import materialize, resolve_output_folder


def get_or_create_loans_table(tables: LoanTables, folder: str) -> KeyedTable:
    """Return the ``loans`` table in ``folder``, initializing it from the bureau table if it does not exist."""
    loans_table = KeyedTable(
        tables.spark, files.join_path(folder, "loans"), BUREAU_LOAN_KEY
    )
    if not loans_table.version():
        lineage_cols = to_aliased_columns(
            {
                "update_id": "bigint(NULL)",
                previous_value_column(APPLICANT_KEY): "bigint(NULL)",
            }
        )
        loans_table.create(
            nans_to_nulls(tables["bureau"]).select(*BUREAU, *lineage_cols)
        )
    return loans_table


def upsert_reports(loans_table: KeyedTable, reports_df: DataFrame) -> None:
    """Upsert the latest report for each loan, by ``days_credit_update``.

    Ties are broken by the highest ``update_id``, and any report wins a tie with a row from the initial load.
    """
    upsert_newer(
        loans_table,
        nans_to_nulls(reports_df),
        newest_by=["days_credit_update", "update_id"],
        remember=[APPLICANT_KEY],
    )


def upsert_bureau_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert bureau reports into the ``loans`` table, ignoring stale and duplicate reports, and return the result."""
    tables = LoanTables(spark, data_dir)
    loans_table = get_or_create_loans_table(
        tables, resolve_output_folder(spark, output_dir, "upsert_bureau_updates")
    )
    upsert_reports(loans_table, tables["bureau_updates"])
    return loans_table.read().drop(previous_value_column(APPLICANT_KEY))


def refresh_bureau_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply bureau reports to the ``profile`` table, recomputing only the applicants whose loan rows changed.

    The first run builds the profile from the bureau table. ``refreshed`` flags the rows recomputed since then.
    """
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "refresh_bureau_profile")
    loans_table = get_or_create_loans_table(tables, folder)
    profile_table = KeyedTable(spark, files.join_path(folder, "profile"), APPLICANT_KEY)
    balances_df = tables["bureau_balance"]

    def build_initial_profile(loans_df: DataFrame) -> DataFrame:
        return bureau.build_profile(loans_df, balances_df).selectExpr(
            "*", "false AS refreshed"
        )

    def recompute_profile(affected_loans_df: DataFrame) -> DataFrame:
        affected_loans_df = materialize(affected_loans_df, "touched_loans")
        affected_balances_df = bureau.prefilter_monthly_balances(
            affected_loans_df, balances_df
        )
        repartitioned_df = repartition_by_group_range(
            affected_loans_df, [APPLICANT_KEY, BUREAU_LOAN_KEY]
        )
        return bureau.build_profile(repartitioned_df, affected_balances_df).selectExpr(
            "*", "true AS refreshed"
        )

    if not profile_table.version():
        refresh_summary(profile_table, loans_table, build_initial_profile)
    upsert_reports(loans_table, tables["bureau_updates"])
    refresh_summary(profile_table, loans_table, recompute_profile)
    return bureau.to_compact_view(profile_table.read())
