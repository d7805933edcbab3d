"""Shared helpers for the training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import run_concurrently
from creditloom.features import matrix
from creditloom.features.preparation import FeaturePreprocessor
from creditloom.modelling.examples import FeatureDataset
from creditloom.operators.splits import build_holdout_expr
from creditloom.sources import files
from creditloom.sources.csv_files import write_score_file
from creditloom.sources.schemas import APPLICANT_KEY, TARGET
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import materialize_parquet

IS_VALIDATION = "split = 'valid'"
IS_NEW = f"{TARGET} IS NULL"
SCORE_OUTPUTS = ("scores", "test_scores.csv")


def build_examples(
    applications_df: DataFrame, tables: LoanTables, preprocessor: FeaturePreprocessor
) -> FeatureDataset:
    """Build checkpointed feature vectors for the applications, and check that no rows were dropped or duplicated."""
    dataset = FeatureDataset.of(
        preprocessor.apply(applications_df, tables)
    ).checkpointed(applications_df.count())
    matrix.check_row_count(dataset.rows, applications_df)
    return dataset


def holdout_examples(
    applications_df: DataFrame, tables: LoanTables, feature_set: str
) -> tuple[FeatureDataset, FeaturePreprocessor]:
    """Build a dataset with a ``split`` column: labelled rows go 70/30 to 'train'/'valid' at random, others to 'test'."""
    preprocessor, holdout_expr = run_concurrently(
        tables.spark,
        lambda: FeaturePreprocessor.learn(applications_df, feature_set),
        lambda: build_holdout_expr(
            applications_df.where(f"NOT {IS_NEW}"), APPLICANT_KEY
        ),
    )
    dataset = build_examples(applications_df, tables, preprocessor)
    return (
        dataset.with_column("split", f"if({IS_NEW}, 'test', {holdout_expr})"),
        preprocessor,
    )


def publish_scores(scores: DataFrame, folder: str, single_file: bool) -> DataFrame:
    """Store all ``scores``, and those of the new applications once more in the folder ``test_scores.csv``."""
    materialized_scores = materialize_parquet(scores, files.join_path(folder, "scores"))
    test_scores = (
        materialized_scores.where(IS_NEW)
        if TARGET in materialized_scores.columns
        else materialized_scores
    )
    write_score_file(
        test_scores, files.join_path(folder, "test_scores.csv"), single_file=single_file
    )
    return materialized_scores


def has_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a scoring job has written all its outputs to ``folder``. The score file is written last."""
    return files.exists(spark, files.join_path(folder, SCORE_OUTPUTS[-1]))
