"""Assemble numeric applicant columns into MLlib feature vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import quoted
from creditloom.operators.columns import numeric_columns, with_expressions
from creditloom.sources import files
from creditloom.sources.schemas import APPLICANT_KEY, TARGET
from creditloom.sources.workspace import checkpoint

# MLlib requires finite values. Infinities are clamped, and missing values map to a sentinel below the clamped range
# so that a single split can isolate them.
MAX_FEATURE_VALUE = 1e30
MISSING_SENTINEL = -1e31

_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 200_000
# Feature values are doubles, so this is 256 MB.
_MOST_VALUES_PER_TASK = 32_000_000

# Training caches four bytes per feature value, so this is 600 MB.
_MAX_CACHED_VALUES_PER_CORE = 150_000_000


@dataclass(frozen=True)
class FeatureDataset:
    """Rows with the applicant key, an optional target and a ``features`` vector whose entries are listed in ``names``."""

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, feature_names: Sequence[str] | None = None
    ) -> FeatureDataset:
        """Assemble the given columns into a vector. Defaults to all numeric columns except the applicant key and target."""
        feature_names = (
            numeric_columns(df, exclude=(APPLICANT_KEY, TARGET))
            if feature_names is None
            else list(feature_names)
        )
        casts_sql = ", ".join(f"double({quoted(name)})" for name in feature_names)
        sanitize_lambda = f"x -> if(x IS NULL OR isnan(x), {MISSING_SENTINEL}, greatest(-{MAX_FEATURE_VALUE}, least({MAX_FEATURE_VALUE}, x)))"
        passthrough_columns = [
            name for name in (APPLICANT_KEY, TARGET) if name in df.columns
        ]
        arrays_df = df.selectExpr(
            *passthrough_columns,
            f"transform(array({casts_sql}), {sanitize_lambda}) AS features",
        )
        return cls(
            arrays_df.withColumn("features", array_to_vector("features")), feature_names
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureDataset:
        """Load a dataset written by ``save``."""
        feature_names = files.read_json(spark, files.join_path(path, "examples.json"))
        return cls(spark.read.parquet(files.join_path(path, "examples")), feature_names)

    def save(self, path: str) -> None:
        """Save the rows as Parquet under ``examples``, with the feature names in a JSON sidecar file."""
        self.rows.write.parquet(files.join_path(path, "examples"))
        files.write_json(
            self.rows.sparkSession,
            files.join_path(path, "examples.json"),
            list(self.names),
        )

    def checkpointed(self, n_rows: int) -> FeatureDataset:
        """Repartition evenly and checkpoint, so that neither later fits nor executor loss recompute the lineage.

        Each partition sends a histogram of every feature for every tree node, so partitions should not be too small.
        Each is also scanned in full for every level of every tree, so wide rows get more partitions, rounded up to a
        multiple of the core count.
        """
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        partitions_by_size = math.ceil(n_rows * len(self.names) / _MOST_VALUES_PER_TASK)
        if partitions_by_size > n_cores:
            partitions_by_size = math.ceil(partitions_by_size / n_cores) * n_cores
        n_partitions = max(
            1,
            min(n_cores, n_rows // _MIN_ROWS_PER_TASK),
            n_rows // _MAX_ROWS_PER_TASK,
            partitions_by_size,
        )
        return replace(
            self, rows=checkpoint(self.rows.repartition(n_partitions, APPLICANT_KEY))
        )

    def fits_at_once(self, n_rows: int) -> int:
        """Return how many fits on ``n_rows`` rows can run concurrently without evicting each other's cached data."""
        cache_capacity = (
            self.rows.sparkSession.sparkContext.defaultParallelism
            * _MAX_CACHED_VALUES_PER_CORE
        )
        return max(1, cache_capacity // max(1, n_rows * len(self.names)))

    def where(self, condition: str) -> FeatureDataset:
        """Filter the rows by a SQL condition."""
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, expression: str) -> FeatureDataset:
        """Add a column from a SQL expression, such as the split or fold assignment."""
        return replace(self, rows=with_expressions(self.rows, {name: expression}))

    def restricted_to(self, feature_names: Sequence[str]) -> FeatureDataset:
        """Slice the feature vector down to the given features."""
        if list(feature_names) == list(self.names):
            return self
        slicer = VectorSlicer(
            inputCol="_all",
            outputCol="features",
            indices=[self.names.index(name) for name in feature_names],
        )
        return FeatureDataset(
            slicer.transform(self.rows.withColumnRenamed("features", "_all")).drop(
                "_all"
            ),
            list(feature_names),
        )
