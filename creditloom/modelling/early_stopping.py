"""Early stopping: select the number of trees in an ensemble by exact validation AUC."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from creditloom.modelling.ensemble import Ensemble
from creditloom.modelling.examples import FeatureDataset
from creditloom.modelling.settings import TreeSettings
from creditloom.operators.columns import create_small_df
from creditloom.operators.metrics import class_counts, roc_auc
from creditloom.sources.schemas import TARGET

# Number of ensemble sizes evaluated per Spark job. Limits how many times each row is replicated in a shuffle.
SIZES_PER_JOB = 100

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A fitted ensemble and its validation AUC per iteration, up to the early stop or the iteration limit."""

    grown: Ensemble
    labelled: FeatureDataset
    held_out: str
    round_limit: int
    valid_curve: Sequence[float | None]

    @property
    def training(self) -> FeatureDataset:
        """The training split."""
        return self.labelled.where(f"NOT ({self.held_out})")

    @property
    def best_round(self) -> int:
        """The smallest number of trees that achieves the highest validation AUC."""
        return running_best_iterations(self.valid_curve)[-1]

    @property
    def valid_auc(self) -> float | None:
        """The validation AUC at the best iteration."""
        return self.valid_curve[self.best_round - 1]

    @cached_property
    def train_curve(self) -> Sequence[float | None]:
        """The training AUC for the same iterations as the validation curve."""
        return list(iter_staged_auc(self.grown, self.training, len(self.valid_curve)))

    @property
    def train_auc(self) -> float | None:
        """The training AUC at the best iteration."""
        return self.train_curve[self.best_round - 1]

    def figures(self, labels_df: DataFrame | None = None) -> dict[str, Any]:
        """Return the split sizes, learning curves and best-iteration metrics as plain Python values.

        ``labels_df`` holds the labelled rows without their features, which makes them much cheaper to count.
        """
        split_counts_df = (
            self.labelled.rows if labels_df is None else labels_df
        ).selectExpr(
            f"count_if(NOT ({self.held_out})) AS n_train",
            f"count_if({self.held_out}) AS n_valid",
            f"count_if(({self.held_out}) AND {TARGET} = 1) AS n_valid_bad",
        )
        metric_names = (
            "round_limit",
            "best_round",
            "train_auc",
            "valid_auc",
            "train_curve",
            "valid_curve",
        )
        return split_counts_df.first().asDict() | {
            name: getattr(self, name) for name in metric_names
        }

    @cached_property
    def best(self) -> Ensemble:
        """The ensemble truncated at the best iteration, with its offset calibrated on the training split."""
        return self.grown.first(self.best_round).centred_on(self.training)


def fit_with_early_stopping(
    examples: FeatureDataset, held_out: str, settings: TreeSettings
) -> EarlyStoppingResult:
    """Fit an ensemble with early stopping, validating on the labelled rows that match the ``held_out`` predicate.

    The remaining labelled rows are used for training. MLlib can neither monitor AUC nor resume training, so a long fit
    first runs with a quarter of its trees and is rerun in full only if early stopping has not triggered by then.
    """
    labelled = examples.where(f"{TARGET} IS NOT NULL")
    training = labelled.where(f"NOT ({held_out})")
    validation = labelled.where(held_out)
    trial_rounds = settings.rounds // 4
    for n_trees in (
        [trial_rounds, settings.rounds]
        if trial_rounds > 2 * settings.patience
        else [settings.rounds]
    ):
        ensemble = Ensemble.fit(training, settings.limited_to(n_trees))
        curve = truncate_at_early_stop(
            iter_staged_auc(ensemble, validation), settings.patience
        )
        result = EarlyStoppingResult(
            ensemble, labelled, held_out, settings.rounds, curve
        )
        if len(result.valid_curve) - result.best_round >= settings.patience:
            break
    else:
        log.info(
            "the limit of %d trees came before patience ran out; more trees may do better",
            settings.rounds,
        )
    log.info(
        "kept %d of %d trees, held-out AUC %s",
        result.best_round,
        ensemble.n_trees,
        result.valid_auc,
    )
    return result


def iter_staged_auc(
    ensemble: Ensemble, examples: FeatureDataset, n_trees: int | None = None
) -> Iterator[float | None]:
    """Yield the exact AUC after each iteration, or None if a class is absent. Batches are computed lazily."""
    for iterations, margins_df in ensemble.margins_by_size(
        examples, n_trees or ensemble.n_trees, SIZES_PER_JOB
    ):
        counts_df = class_counts(margins_df, ["n_trees"], "margin", TARGET)
        auc_by_iteration = {
            row.n_trees: row.auc for row in roc_auc(counts_df, ["n_trees"]).collect()
        }
        yield from map(auc_by_iteration.get, iterations)


def compute_ensemble_auc(ensemble: Ensemble, examples: FeatureDataset) -> float | None:
    """Compute the exact AUC of the full ensemble."""
    return (
        roc_auc(class_counts(ensemble.log_odds(examples), [], "_log_odds", TARGET), [])
        .first()
        .auc
    )


def build_learning_curves(
    spark: SparkSession, fits: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Build one row per fold and iteration from each fit's ``figures``. ``fold`` is the index into ``fits``."""
    rows = [
        (
            fold,
            iteration,
            fit["n_train"],
            fit["n_valid"],
            fit["round_limit"],
            *aucs,
            iteration == fit["best_round"],
        )
        for fold, fit in enumerate(fits)
        for iteration, aucs in enumerate(
            zip(fit["train_curve"], fit["valid_curve"], strict=True), 1
        )
    ]
    base_schema = (
        "fold int, round_no int, n_train bigint, n_valid bigint, round_limit int"
    )
    return create_small_df(
        spark,
        rows,
        f"{base_schema}, train_auc double, valid_auc double, is_best boolean",
    )


def truncate_at_early_stop(
    aucs: Iterable[float | None], patience: int
) -> list[float | None]:
    """Return the AUC curve, truncated once ``patience`` iterations have passed without improvement."""
    curve = []
    for auc, best_iteration in _iter_with_best_iteration(aucs):
        curve.append(auc)
        if len(curve) - best_iteration >= patience:
            break
    return curve


def running_best_iterations(aucs: Iterable[float | None]) -> list[int]:
    """Return the best iteration so far (1-based) at each point of the curve. Ties go to the earliest."""
    return [best_iteration for _, best_iteration in _iter_with_best_iteration(aucs)]


def _iter_with_best_iteration(
    aucs: Iterable[float | None],
) -> Iterator[tuple[float | None, int]]:
    best_iteration, best_auc = 1, -1.0
    for iteration, auc in enumerate(aucs, 1):
        if auc is not None and auc > best_auc:
            best_iteration, best_auc = iteration, auc
        yield auc, best_iteration
