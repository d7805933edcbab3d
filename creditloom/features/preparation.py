"""Preprocessing that turns raw applications into an all-numeric feature set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import run_concurrently
from creditloom.features import applications, matrix
from creditloom.operators.cleaning import fill_constant
from creditloom.operators.columns import text_columns
from creditloom.operators.encoding import build_dictionary, encode_text
from creditloom.operators.joins import star_join
from creditloom.sources import files
from creditloom.sources.schemas import APPLICANT_KEY, TARGET
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import materialize

# Sentinel for missing numeric values, used when the raw application columns are the only features.
NUMERIC_FILL_VALUE = -999


def build_category_dictionary(applications_df: DataFrame) -> DataFrame:
    """Build label encodings for string columns. Labelled rows come first, so unlabelled rows never shift the codes."""
    return build_dictionary(applications_df, APPLICANT_KEY, last=f"{TARGET} IS NULL")


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted state for a feature set: the string columns, their encodings and the external score std fill value.

    Once fitted, each row is transformed independently, so new applications get features consistent with training.
    """

    feature_set: str
    text_columns: Sequence[str]
    dictionary: DataFrame
    spread_fill: float | None

    @classmethod
    def learn(cls, applications_df: DataFrame, feature_set: str) -> FeaturePreprocessor:
        """Fit the preprocessor on labelled applications, optionally together with unlabelled ones."""
        if feature_set not in matrix.FEATURE_SETS:
            raise ValueError(
                f"unknown feature set {feature_set!r}; choose from {list(matrix.FEATURE_SETS)}"
            )
        dictionary, std_fill_value = run_concurrently(
            applications_df.sparkSession,
            lambda: materialize(
                build_category_dictionary(applications_df), "dictionary"
            ),
            lambda: applications.compute_mean_ext_source_std(applications_df),
        )
        return cls(
            feature_set, text_columns(applications_df), dictionary, std_fill_value
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeaturePreprocessor:
        """Load a preprocessor written by ``save``."""
        metadata = files.read_json(spark, files.join_path(folder, "preparation.json"))
        return cls(
            dictionary=spark.read.parquet(files.join_path(folder, "dictionary")),
            **metadata,
        )

    def save(self, folder: str) -> None:
        """Write ``dictionary`` and ``preparation.json`` to ``folder``."""
        self.dictionary.write.parquet(files.join_path(folder, "dictionary"))
        metadata = {
            "feature_set": self.feature_set,
            "text_columns": self.text_columns,
            "spread_fill": self.spread_fill,
        }
        files.write_json(
            self.dictionary.sparkSession,
            files.join_path(folder, "preparation.json"),
            metadata,
        )

    def apply(
        self, applications_df: DataFrame, tables: LoanTables, *, is_batch: bool = False
    ) -> DataFrame:
        """Transform applications into features. Only the history tables are read from ``tables``.

        Strings are encoded before the joins widen the rows. The sentinel fill applies only to the set without history.
        Set ``is_batch`` when the input is a small subset of all applicants, so that most history can be skipped.
        """
        encoded, history_features = run_concurrently(
            tables.spark,
            lambda: encode_text(
                applications_df,
                self.dictionary,
                APPLICANT_KEY,
                columns=self.text_columns,
            ),
            lambda: matrix.build_history_features(
                tables, self.feature_set, applications_df if is_batch else None
            ),
        )
        if not history_features:
            return fill_constant(encoded, NUMERIC_FILL_VALUE, exclude=[TARGET])
        return star_join(
            applications.add_features_with_fill(encoded, self.spread_fill),
            history_features.values(),
            APPLICANT_KEY,
        )
