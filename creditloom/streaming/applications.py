"""Streaming features and scores for new applications. Results do not depend on how rows are split into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import map_concurrently
from creditloom.features import applications, matrix
from creditloom.modelling.scorer import Scorer
from creditloom.modelling.settings import LIGHT
from creditloom.operators.joins import star_join
from creditloom.plans.training.saved_models import train_scorer
from creditloom.sources import files
from creditloom.sources.journal import Journal
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import APPLICANT_KEY
from creditloom.sources.tables import FILES_PER_BATCH, LoanTables
from creditloom.sources.workspace import resolve_output_folder
from creditloom.streaming.runner import append_idempotently


def stream_application_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich each new application with all its history features and append it to ``features``.

    The first run aggregates the history tables and computes, from the labelled applications, the imputation value for
    the standard deviation of the external scores. Each batch reads only the feature table partitions that contain its
    applicants.
    """
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_application_features")
    history_path = Journal(spark, files.join_path(folder, "history")).once(
        "blocks", lambda path: _store_history(tables, path)
    )
    manifest = files.read_json(spark, files.join_path(history_path, "contents.json"))
    feature_tables = [
        KeyedTable(spark, files.join_path(history_path, name), APPLICANT_KEY)
        for name in manifest["blocks"]
    ]

    def enrich_batch(batch: DataFrame) -> DataFrame:
        # A left join cannot broadcast its left side, so first semi-join each feature table to the batch's IDs,
        # which can be broadcast.
        ids = batch.select(APPLICANT_KEY)
        feature_dfs = (
            table.read(near=ids).join(ids, APPLICANT_KEY, "left_semi")
            for table in feature_tables
        )
        return star_join(
            applications.add_features_with_fill(batch, manifest["spread_fill"]),
            feature_dfs,
            APPLICANT_KEY,
        )

    application_stream = tables.stream("application_test", max_files_per_batch)
    return matrix.to_compact_view(
        append_idempotently(application_stream, enrich_batch, folder, "features"),
        application_stream,
    )


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rounds: int | None = None,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each new application and append the result to ``scores``.

    The model is trained on the raw application columns and saved on the first run. ``batch_score`` is the same model's
    score in batch mode, returned as a consistency check.
    """
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_score_applications")

    def train_and_save(path: str) -> None:
        train_scorer(tables, "applications", LIGHT.limited_to(rounds)).save(spark, path)

    scorer = Scorer.load(
        spark,
        Journal(spark, files.join_path(folder, "model")).once("scorer", train_and_save),
    )
    application_stream = tables.stream("application_test", max_files_per_batch)
    scores = append_idempotently(
        application_stream, lambda batch: scorer.score(batch, tables), folder, "scores"
    )
    batch_scores = scorer.score(tables["application_test"], tables).withColumnRenamed(
        "score", "batch_score"
    )
    return scores.join(batch_scores, APPLICANT_KEY, "left")


def _store_history(tables: LoanTables, folder: str) -> None:
    feature_dfs = matrix.build_history_features(tables, "all_history")
    feature_tables = {
        name: KeyedTable(tables.spark, files.join_path(folder, name), APPLICANT_KEY)
        for name in feature_dfs
    }
    map_concurrently(
        tables.spark,
        lambda name: feature_tables[name].upsert(feature_dfs[name]),
        feature_dfs,
    )
    manifest = {
        "blocks": list(feature_dfs),
        "spread_fill": applications.compute_mean_ext_source_std(
            tables["application_train"]
        ),
    }
    files.write_json(tables.spark, files.join_path(folder, "contents.json"), manifest)
