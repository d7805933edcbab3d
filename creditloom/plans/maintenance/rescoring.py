"""Incrementally refresh stored features and scores when the history tables change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import run_concurrently
from creditloom.features import matrix
from creditloom.modelling.scorer import Scorer
from creditloom.operators.columns import union_tables
from creditloom.operators.incremental import get_changed_groups, read_group_rows
from creditloom.operators.joins import star_join
from creditloom.plans.maintenance.bureau_reports import (
    upsert_reports,
    get_or_create_loans_table,
)
from creditloom.plans.maintenance.previous_files import build_merged_history
from creditloom.plans.training.holdout import score_with_bureau
from creditloom.plans.training.inputs import has_finished
from creditloom.sources import files
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import APPLICANT_KEY
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import checkpoint, materialize, resolve_output_folder


def rescore_after_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rounds: int | None = None,
) -> DataFrame:
    """Apply bureau reports and corrected previous applications, and rescore only the affected new applicants.

    The first run trains a model with ``score_with_bureau`` in ``training``, and writes the new applicants' features
    and scores to ``scored``. Later runs reuse the model, category encodings and fill value. ``score_before`` is the
    initial score, and ``refreshed`` flags the applicants whose history rows have changed since then. Rerunning with
    the same feeds is idempotent.
    """
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "rescore_after_updates")
    training_dir = files.join_path(folder, "training")
    if not has_finished(spark, training_dir):
        score_with_bureau(spark, data_dir, training_dir, rounds=rounds)
    scorer = Scorer.load(spark, files.join_path(training_dir, "scorer"))

    scored_table = KeyedTable(spark, files.join_path(folder, "scored"), APPLICANT_KEY)
    loans_table = get_or_create_loans_table(tables, folder)
    previous_table, *_ = run_concurrently(
        spark,
        lambda: build_merged_history(tables, folder),
        lambda: upsert_reports(loans_table, tables["bureau_updates"]),
        lambda: _store_initial_scores(scored_table, scorer, tables, training_dir),
    )
    _refresh_scores(
        scored_table,
        scorer,
        tables,
        {"bureau": loans_table, "previous_application": previous_table},
    )
    compact_df = matrix.to_compact_view(scored_table.read(), tables["application_test"])
    return compact_df.select(
        APPLICANT_KEY,
        "refreshed",
        "prev_features",
        "bureau_features",
        "score_before",
        "score",
    )


def _store_initial_scores(
    scored_table: KeyedTable, scorer: Scorer, tables: LoanTables, training_dir: str
) -> None:
    if not scored_table.version():
        scores_df = tables.spark.read.parquet(files.join_path(training_dir, "scores"))
        scores_df = scores_df.selectExpr(
            APPLICANT_KEY, "score AS score_before", "score", "false AS refreshed"
        )
        features_df = scorer.preparation.apply(
            tables["application_test"], tables, is_batch=True
        )
        scored_table.upsert(
            star_join(features_df, [scores_df], APPLICANT_KEY), position={}
        )


def _refresh_scores(
    scored_table: KeyedTable,
    scorer: Scorer,
    tables: LoanTables,
    history_tables: dict[str, KeyedTable],
) -> None:
    """Recompute features and scores for the applicants whose history changed.

    ``scored_table`` records the last processed version of each history table, so the next run catches up after an
    interrupted one.
    """
    processed_versions = scored_table.position()
    changed_key_dfs = [
        get_changed_groups(table, APPLICANT_KEY, processed_versions.get(name, 0))
        for name, table in history_tables.items()
    ]
    if all(df is None for df in changed_key_dfs):
        return
    changed_keys_df = union_tables(df for df in changed_key_dfs if df is not None)
    affected_df = materialize(
        tables["application_test"].join(changed_keys_df, APPLICANT_KEY, "left_semi"),
        "touched_applications",
    )
    affected_keys_df = affected_df.select(APPLICANT_KEY)
    affected_histories = {
        name: materialize(read_group_rows(table, affected_keys_df), name)
        for name, table in history_tables.items()
    }
    features_df = checkpoint(
        scorer.preparation.apply(
            affected_df, tables.replacing(affected_histories), is_batch=True
        )
    )

    initial_scores_df = (
        scored_table.read(near=affected_keys_df)
        .join(affected_keys_df, APPLICANT_KEY, "left_semi")
        .select(APPLICANT_KEY, "score_before")
    )
    new_scores_df = scorer.score_features(features_df).selectExpr(
        APPLICANT_KEY, "score", "true AS refreshed"
    )
    current_versions = {name: table.version() for name, table in history_tables.items()}
    scored_table.upsert(
        star_join(features_df, [initial_scores_df, new_scores_df], APPLICANT_KEY),
        position=current_versions,
    )
