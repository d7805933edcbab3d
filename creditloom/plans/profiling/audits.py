"""Data quality audits for history table issues that silently affect features: orphan rows, duplicates and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.audits import audit_referential_integrity, audit_duplicates
from creditloom.operators.columns import union_with_label, union_tables
from creditloom.operators.joins import find_hot_keys
from creditloom.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY, PREVIOUS_LOAN_KEY
from creditloom.sources.tables import LoanTables

_LOAN_HISTORIES = ("pos_cash_balance", "installments_payments", "credit_card_balance")
_APPLICANT_HISTORIES = ("previous_application", "bureau", *_LOAN_HISTORIES)

# (child table, join key, parent table) for each foreign key relationship.
FOREIGN_KEYS = (
    *((name, APPLICANT_KEY, "applications") for name in _APPLICANT_HISTORIES),
    *((name, PREVIOUS_LOAN_KEY, "previous_application") for name in _LOAN_HISTORIES),
    ("bureau_balance", BUREAU_LOAN_KEY, "bureau"),
)

# The columns expected to uniquely identify a row in each history table.
GRAINS = {
    "bureau_balance": (BUREAU_LOAN_KEY, "months_balance"),
    "pos_cash_balance": (PREVIOUS_LOAN_KEY, "months_balance"),
    "installments_payments": (
        PREVIOUS_LOAN_KEY,
        "num_instalment_version",
        "num_instalment_number",
    ),
    "credit_card_balance": (PREVIOUS_LOAN_KEY, "months_balance"),
}


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows and key skew for each of the nine foreign keys, to show which history the features omit."""
    tables = LoanTables(spark, data_dir)
    audit_dfs = {
        (child, key): audit_referential_integrity(tables[child], tables[parent], key)
        for child, key, parent in FOREIGN_KEYS
    }
    return union_tables(
        audit_df.selectExpr(f"'{child}' AS child_table", f"'{key}' AS key_column", "*")
        for (child, key), audit_df in audit_dfs.items()
    )


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and conflicting rows in the monthly and payment tables, which inflate counts and sums."""
    tables = LoanTables(spark, data_dir)
    return union_with_label(
        {name: audit_duplicates(tables[name], grain) for name, grain in GRAINS.items()},
        "table_name",
    )


def heavy_applicants(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find applicants with a large enough share of a history table's rows to skew its statistics. Counts are exact."""
    tables = LoanTables(spark, data_dir)
    hot_key_dfs = {
        name: find_hot_keys(tables[name], [APPLICANT_KEY], min_share)
        for name in _APPLICANT_HISTORIES
    }
    return union_with_label(hot_key_dfs, "table_name").withColumnRenamed(
        "n_rows", "est_rows"
    )
