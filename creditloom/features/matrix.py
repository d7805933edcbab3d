"""The applicant feature table: applications joined with their aggregated credit history."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creditloom.concurrency import run_concurrently
from creditloom.features import applications, bureau, cards, instalments, pos, previous
from creditloom.operators.columns import numeric_columns, pack_columns
from creditloom.operators.joins import fits_broadcast, star_join
from creditloom.sources.schemas import APPLICANT_KEY, APPLICATION_MEASURES, TARGET
from creditloom.sources.tables import LoanTables

# Maps each history feature group to its column prefix.
FEATURE_GROUP_PREFIXES = {
    "previous_profile": "prev_",
    "bureau_profile": "bureau_",
    "pos_profile": "pos_",
    "instalment_profile": "ins_",
    "card_profile": "card_",
}

# The feature groups in each feature set. 'applications' has only the raw columns; the others also add the application
# features. Only 'all_history' includes the bureau group's two active overdue ratios.
FEATURE_SETS = {
    "applications": (),
    "previous": ("previous_profile",),
    "bureau": ("previous_profile", "bureau_profile"),
    "all_history": tuple(FEATURE_GROUP_PREFIXES),
}


def build_history_features(
    tables: LoanTables, feature_set: str, batch: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build a feature set's per-applicant DataFrames concurrently, keyed by group. Only required tables are read.

    If the applicant IDs in ``batch`` are small enough to broadcast, history is filtered to them during the scan.
    """
    applicant_ids = (
        batch.select(APPLICANT_KEY)
        if batch is not None and FEATURE_SETS[feature_set]
        else None
    )
    should_prefilter = applicant_ids is not None and fits_broadcast(applicant_ids)

    def read_history(name: str) -> DataFrame:
        return (
            tables[name].join(broadcast(applicant_ids), APPLICANT_KEY, "left_semi")
            if should_prefilter
            else tables[name]
        )

    def build_bureau_features() -> DataFrame:
        loans = read_history("bureau")
        monthly_balances = tables["bureau_balance"]
        monthly_balances = (
            bureau.prefilter_monthly_balances(loans, monthly_balances)
            if should_prefilter
            else monthly_balances
        )
        return bureau.build_profile(
            loans, monthly_balances, active_shares=feature_set == "all_history"
        )

    builders = {
        "previous_profile": lambda: previous.profile(
            read_history("previous_application")
        ),
        "bureau_profile": build_bureau_features,
        "pos_profile": lambda: pos.profile(read_history("pos_cash_balance")),
        "instalment_profile": lambda: instalments.profile(
            read_history("installments_payments")
        ),
        "card_profile": lambda: cards.profile(read_history("credit_card_balance")),
    }
    groups = FEATURE_SETS[feature_set]
    return dict(
        zip(
            groups,
            run_concurrently(tables.spark, *(builders[group] for group in groups)),
            strict=True,
        )
    )


def build_feature_table(
    applications_df: DataFrame, tables: LoanTables, feature_set: str
) -> DataFrame:
    """Add the application features and join a feature set's history features, leaving their NULLs unfilled."""
    return star_join(
        applications.add_features(applications_df),
        build_history_features(tables, feature_set).values(),
        APPLICANT_KEY,
    )


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns except the applicant ID and the target."""
    return numeric_columns(df, exclude=(APPLICANT_KEY, TARGET))


def filter_feature_names(
    names: Sequence[str], raw_columns: Collection[str], feature_set: str
) -> list[str]:
    """Filter the 'all_history' feature names to those that belong to ``feature_set``."""
    groups = FEATURE_SETS[feature_set]
    application_columns = {
        *raw_columns,
        *(applications.FEATURE_EXPRESSIONS if groups else ()),
    }
    prefixes = tuple(FEATURE_GROUP_PREFIXES[group] for group in groups)
    excluded = () if feature_set == "all_history" else bureau.ACTIVE_RATIO_EXPRESSIONS
    return [
        name
        for name in names
        if name in application_columns
        or (name.startswith(prefixes) and name not in excluded)
    ]


def check_row_count(features: DataFrame, applications_df: DataFrame) -> None:
    """Raise ``ValueError`` if a stored feature table's row count differs from that of its source applications."""
    actual, expected = run_concurrently(
        applications_df.sparkSession, features.count, applications_df.count
    )
    if actual != expected:
        raise ValueError(
            f"attaching history turned {expected} applications into {actual} rows"
        )


def to_compact_view(features: DataFrame, applications_df: DataFrame) -> DataFrame:
    """Pack a wide applicant feature table into map columns for readability.

    Numeric columns of ``applications_df`` that no feature expression uses are packed into ``other_numbers``.
    Each history feature group is packed into its own map column, such as ``prev_features``.
    """
    columns_by_map = {
        "other_numbers": numeric_columns(
            applications_df, exclude=(APPLICANT_KEY, TARGET, *APPLICATION_MEASURES)
        )
    }
    application_columns = set(applications_df.columns)
    for prefix in FEATURE_GROUP_PREFIXES.values():
        if group_columns := [
            name
            for name in features.columns
            if name.startswith(prefix) and name not in application_columns
        ]:
            columns_by_map[f"{prefix}features"] = group_columns
    return pack_columns(features, columns_by_map)
