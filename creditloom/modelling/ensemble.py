"""A fitted gradient-boosted tree ensemble and its feature names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from creditloom.functions.sql import literal
from creditloom.modelling.examples import FeatureDataset
from creditloom.modelling.settings import TreeSettings
from creditloom.operators.columns import to_aliased_columns, create_small_df
from creditloom.sources import files
from creditloom.sources.schemas import APPLICANT_KEY, TARGET
from creditloom.sources.workspace import checkpoint, new_scratch_path, get_shared_folder


@dataclass(frozen=True)
class Ensemble:
    """An MLlib model wrapper that supports truncation and staged prediction. ``offset`` is added to the log-odds."""

    model: GBTClassificationModel
    names: Sequence[str]
    offset: float = 0.0

    @classmethod
    def fit(cls, dataset: FeatureDataset, settings: TreeSettings) -> Ensemble:
        """Fit the maximum number of trees in ``settings``, without early stopping."""
        # MLlib truncates its lineage every ten trees, but only if the SparkContext has a checkpoint directory.
        get_shared_folder(dataset.rows.sparkSession)
        return cls(settings.estimator(TARGET).fit(dataset.rows), dataset.names)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        """Load an ensemble written by ``save``."""
        model = GBTClassificationModel.load(files.join_path(path, "trees"))
        return cls(
            model, **files.read_json(spark, files.join_path(path, "features.json"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model in MLlib's native format, with the feature names and offset in a JSON sidecar file."""
        self.model.write().save(files.join_path(path, "trees"))
        metadata = {"names": list(self.names), "offset": self.offset}
        files.write_json(spark, files.join_path(path, "features.json"), metadata)

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble."""
        return self.model.getNumTrees

    def first(self, n_trees: int) -> Ensemble:
        """Return the ensemble truncated to its first ``n_trees`` trees."""
        return (
            self
            if n_trees >= self.n_trees
            else replace(self, model=self._part(slice(n_trees)))
        )

    def centred_on(self, dataset: FeatureDataset) -> Ensemble:
        """Return a copy with the offset calibrated so that the mean score of a labelled dataset equals its default rate.

        Rankings are unchanged. MLlib initialises boosting with a regression tree on the labels instead of the base
        rate, so a small ensemble overpredicts a rare outcome. The offset is found by bisection on a histogram of the
        log-odds, which has at most 6,001 bins.
        """
        grouped = self.log_odds(dataset).groupBy(
            *to_aliased_columns(bin="round(greatest(-30, least(30, _log_odds)), 2)")
        )
        histogram_df = grouped.agg(
            *to_aliased_columns(
                log_odds="avg(_log_odds)", n_rows="count(*)", n_bad=f"sum({TARGET})"
            )
        )
        _, log_odds, n_rows, n_bad = np.array(histogram_df.collect(), dtype=float).T
        low, high = -30.0, 30.0
        while high - low > 1e-9:
            mid = (low + high) / 2
            expected_bad = np.sum(n_rows / (1 + np.exp(-(log_odds + mid))))
            low, high = (mid, high) if expected_bad < n_bad.sum() else (low, mid)
        return replace(self, offset=low)

    def score(
        self, dataset: FeatureDataset, output_column: str = "score"
    ) -> FeatureDataset:
        """Add a column with the predicted probability of the positive class."""
        probability_expr = (
            f"1 / (1 + exp(-(_log_odds + {literal(self.offset)}))) AS {output_column}"
        )
        return replace(
            dataset,
            rows=self.log_odds(dataset).selectExpr(
                *dataset.rows.columns, probability_expr
            ),
        )

    def margins_by_size(
        self, dataset: FeatureDataset, n_trees: int, batch_size: int
    ) -> Iterator[tuple[range, DataFrame]]:
        """Yield batches of ensemble sizes up to ``n_trees``, with each row's ``target`` and ``margin`` at each size.

        The margin ranks rows in the same order as the probability. Each batch evaluates only its own trees and resumes
        from the margin checkpointed by the previous batch, so each tree is traversed once per row.
        """
        df = dataset.rows.selectExpr(TARGET, "features", "0D AS margin")
        cumsum_lambda = (
            "(totals, step) -> array_append(totals, element_at(totals, -1) + step)"
        )
        for start in range(0, n_trees, batch_size):
            tree_slice = slice(start, min(start + batch_size, n_trees))
            leaves_df = self._part(tree_slice).setLeafCol("leaves").transform(df)
            leaf_values_expr = f"from_json({literal(str(self._leaf_steps[tree_slice]))}, 'array<array<double>>')"
            increments_expr = (
                f"zip_with({leaf_values_expr}, leaves, (tree, leaf) -> tree[int(leaf)])"
            )
            margins_expr = f"slice(aggregate({increments_expr}, array(margin), {cumsum_lambda}), 2, {batch_size}) AS margins"
            batch_df = leaves_df.withColumn(
                "leaves", vector_to_array("leaves")
            ).selectExpr(TARGET, "features", margins_expr)
            if tree_slice.stop < n_trees:
                batch_df = checkpoint(batch_df)
            staged_df = batch_df.selectExpr(
                TARGET, "posexplode_outer(margins) AS (position, margin)"
            )
            yield range(start + 1, tree_slice.stop + 1), staged_df.selectExpr(
                "*", f"position + {start + 1} AS n_trees"
            )
            df = batch_df.selectExpr(
                TARGET, "features", "element_at(margins, -1) AS margin"
            )

    def log_odds(self, dataset: FeatureDataset) -> DataFrame:
        """Return the rows with a ``_log_odds`` column for the positive class, excluding the offset."""
        if list(dataset.names) != list(self.names):
            raise ValueError(
                "the examples do not have the features that the model was fitted on"
            )
        # MLlib's margin is half the log-odds.
        return self.model.transform(dataset.rows).withColumn(
            "_log_odds", 2 * vector_to_array("rawPrediction")[1]
        )

    def split_counts(self) -> Counter[str]:
        """Count the splits on each feature. Unused features are omitted."""
        return Counter(
            self.names[node.feature] for node in self._nodes if node.feature >= 0
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank the used features by split count, with each feature's share of total splits and total gain."""
        counts = self.split_counts()
        gains = dict(
            zip(
                self.names,
                self.model.featureImportances.toArray().tolist(),
                strict=True,
            )
        )
        ranked = sorted(counts, key=lambda name: (-counts[name], name))
        total = counts.total()
        return create_small_df(
            spark,
            [
                (name, counts[name], counts[name] / total, rank, gains[name])
                for rank, name in enumerate(ranked, 1)
            ],
            "feature string, n_splits bigint, split_share double, rank_no int, gain_share double",
        )

    def _part(self, tree_slice: slice) -> GBTClassificationModel:
        """Build a model from a slice of the trees. PySpark has no API for this, so the JVM model is rebuilt."""
        java_model = self.model._java_obj
        sliced_model = SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[tree_slice],
            java_model.treeWeights()[tree_slice],
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        return GBTClassificationModel(sliced_model)

    @cached_property
    def _nodes(self) -> list[Row]:
        """All nodes sorted by tree and node ID, read from MLlib's saved model data. Leaves have feature index -1."""
        spark = SparkSession.active()
        path = new_scratch_path(spark, "trees")
        self.model.write().save(path)
        nodes_df = spark.read.parquet(files.join_path(path, "data")).select(
            "treeID", "nodeData.*"
        )
        return sorted(
            nodes_df.selectExpr(
                "treeID AS tree", "id", "split.featureIndex AS feature", "prediction"
            ).collect()
        )

    @cached_property
    def _leaf_steps(self) -> list[list[float]]:
        """Each leaf's contribution to the margin, per tree. MLlib numbers both nodes and leaves from left to right."""
        weights = self.model.treeWeights
        leaf_values: list[list[float]] = [[] for _ in weights]
        for node in self._nodes:
            if node.feature < 0:
                leaf_values[node.tree].append(weights[node.tree] * node.prediction)
        return leaf_values


def score_and_average(models: Sequence[Ensemble], dataset: FeatureDataset) -> DataFrame:
    """Return each applicant's ``score_<i>`` per model, mean ``score`` and ``spread`` (max - min), without a shuffle."""
    score_columns = [f"score_{i}" for i in range(len(models))]
    for name, model in zip(score_columns, models, strict=True):
        dataset = model.score(dataset, name)
    scores_expr = f"array({', '.join(score_columns)})"
    return dataset.rows.selectExpr(
        APPLICANT_KEY,
        *score_columns,
        f"({' + '.join(score_columns)}) / {len(score_columns)} AS score",
        f"array_max({scores_expr}) - array_min({scores_expr}) AS spread",
    )
