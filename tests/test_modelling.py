"""Tests for model training, truncation, early stopping and reloading on synthetic data with a known signal."""

from __future__ import annotations

import threading
import time
from dataclasses import replace

import numpy as np
import pytest

from creditloom.modelling import early_stopping
from creditloom.modelling.early_stopping import (
    iter_staged_auc,
    running_best_iterations,
    fit_with_early_stopping,
    truncate_at_early_stop,
)
from creditloom.modelling.ensemble import Ensemble, score_and_average
from creditloom.modelling.examples import FeatureDataset
from creditloom.modelling.settings import PRESETS, TreeSettings
from creditloom.operators.columns import create_small_df
from tests.support import INF, NAN, collect_by_key, pairwise_auc, collect_tuples

FAST_TREE_SETTINGS = TreeSettings(
    rounds=5,
    learning_rate=0.3,
    patience=2,
    max_leaves=4,
    max_depth=12,
    min_rows_per_leaf=5,
)
HOLDOUT_CONDITION = "sk_id_curr % 3 = 0"


@pytest.fixture(scope="module")
def examples(spark):
    """Return a dataset where default risk increases with ``signal`` and is higher when ``gappy`` is null or NaN."""
    rng = np.random.default_rng(0)
    rows = []
    for key in range(603):
        signal = rng.normal()
        nullable_value = [None, NAN, INF, -INF, 0.0, 1.0][rng.integers(6)]
        risk = (
            1.5 * signal
            + 2 * (nullable_value is None or np.isnan(nullable_value))
            + rng.normal()
        )
        rows.append((key, int(risk > 1.5), signal, nullable_value, rng.normal(), 1))
    schema = "sk_id_curr bigint, target bigint, signal double, gappy double, noise double, constant int"
    return FeatureDataset.of(create_small_df(spark, rows, schema)).checkpointed(
        len(rows)
    )


@pytest.fixture(scope="module")
def model(examples):
    return Ensemble.fit(examples.where(f"NOT {HOLDOUT_CONDITION}"), FAST_TREE_SETTINGS)


def collect_scores(model, examples):
    return collect_tuples(
        model.score(examples).rows.orderBy("sk_id_curr").select("target", "score")
    )


def compute_auc(model, examples):
    return pairwise_auc(*zip(*collect_scores(model, examples), strict=True))


def test_missing_and_infinite_values_map_to_distinct_finite_sentinels(table):
    schema = "sk_id_curr int, a int, b double, c double, d int, e float, t string"
    df = table(schema, [(1, None, NAN, -INF, 3, INF, "")])
    assert FeatureDataset.of(df).rows.first().features.toArray().tolist() == [
        -1e31,
        -1e31,
        -1e30,
        3,
        1e30,
    ]


@pytest.mark.parametrize("settings", PRESETS.values())
def test_presets_respect_max_leaves(spark, settings):
    estimator = settings.estimator("target")
    assert settings.max_leaves / 2 < 2 ** estimator.getMaxDepth() <= settings.max_leaves
    assert (estimator.getMaxIter(), settings.limited_to(None)) == (
        settings.rounds,
        settings,
    )


def test_model_learns_from_signal_and_missing_values(spark, model, examples):
    assert compute_auc(model, examples.where(HOLDOUT_CONDITION)) > 0.85
    importance = collect_by_key(model.importance(spark), "feature")
    assert importance["signal"]["rank_no"] == 1
    assert "gappy" in importance and "constant" not in importance
    assert (
        sum(row["n_splits"] for row in importance.values())
        == (model.model.totalNumNodes - model.n_trees) / 2
    )


def test_reloaded_truncated_model_matches_fit_with_fewer_rounds(
    spark, model, examples, tmp_path
):
    expected_model = Ensemble.fit(
        examples.where(f"NOT {HOLDOUT_CONDITION}"), FAST_TREE_SETTINGS.limited_to(3)
    )
    model.first(3).save(spark, str(tmp_path))
    loaded_model = Ensemble.load(spark, str(tmp_path))
    assert (loaded_model.n_trees, loaded_model.names) == (3, examples.names)
    np.testing.assert_allclose(
        collect_scores(loaded_model, examples), collect_scores(expected_model, examples)
    )


def test_calibration_matches_default_rate_and_preserves_ranking(
    spark, model, examples, tmp_path
):
    single_tree_model = model.first(1)
    single_tree_model.centred_on(examples).save(spark, str(tmp_path))
    calibrated_model = Ensemble.load(spark, str(tmp_path))
    default_rate, mean_score = np.mean(
        collect_scores(calibrated_model, examples), axis=0
    )
    assert mean_score == pytest.approx(default_rate, abs=1e-5)
    assert compute_auc(calibrated_model, examples) == compute_auc(
        single_tree_model, examples
    )


def test_score_without_offset_matches_mllib_probability(model, examples):
    expected = [
        row.probability[1]
        for row in model.model.transform(examples.rows).orderBy("sk_id_curr").collect()
    ]
    assert [score for _, score in collect_scores(model, examples)] == pytest.approx(
        expected
    )


def test_staged_auc_matches_auc_of_each_truncated_model(model, examples, monkeypatch):
    monkeypatch.setattr(early_stopping, "SIZES_PER_JOB", 2)
    holdout = examples.where(HOLDOUT_CONDITION)
    expected = [compute_auc(model.first(n_trees), holdout) for n_trees in range(1, 6)]
    original_part, scored_trees = Ensemble._part, []
    monkeypatch.setattr(
        Ensemble,
        "_part",
        lambda self, trees: scored_trees.extend(range(5)[trees])
        or original_part(self, trees),
    )
    assert list(iter_staged_auc(model, holdout)) == pytest.approx(expected, rel=1e-12)
    assert scored_trees == [0, 1, 2, 3, 4]


def test_early_stopping_stops_consuming_aucs_once_patience_is_exhausted():
    aucs = iter([0.6, 0.7, 0.69, 0.7, 0.9])
    assert running_best_iterations(truncate_at_early_stop(aucs, patience=2)) == [
        1,
        2,
        2,
        2,
    ]
    assert list(aucs) == [0.9]


def test_early_stopping_avoids_training_all_rounds(examples):
    settings = replace(FAST_TREE_SETTINGS, rounds=24, patience=1)
    result = fit_with_early_stopping(
        examples.restricted_to(["noise", "constant"]), HOLDOUT_CONDITION, settings
    )
    assert result.grown.n_trees == 6
    assert len(result.valid_curve) == result.best_round + 1 == result.best.n_trees + 1
    assert result.valid_auc == max(result.valid_curve)
    assert result.train_auc == pytest.approx(compute_auc(result.best, result.training))


def test_single_class_holdout_has_no_auc_and_keeps_one_tree(examples):
    result = fit_with_early_stopping(
        examples,
        f"{HOLDOUT_CONDITION} AND target = 0",
        FAST_TREE_SETTINGS.limited_to(2),
    )
    assert (result.best_round, result.valid_auc) == (1, None)


def test_scoring_rejects_mismatched_features(model, examples):
    with pytest.raises(ValueError, match="features"):
        model.score(examples.restricted_to(examples.names[::-1]))


def test_averages_scores_across_models(model, examples):
    models = [model.first(1), model]
    scores_a, scores_b = (
        np.array(collect_scores(member, examples))[:, 1] for member in models
    )
    actual = np.array(
        collect_tuples(score_and_average(models, examples), "sk_id_curr")
    )[:, 1:]
    np.testing.assert_allclose(
        actual,
        np.column_stack(
            [scores_a, scores_b, (scores_a + scores_b) / 2, abs(scores_a - scores_b)]
        ),
    )


@pytest.mark.parametrize(("rows_per_core", "width"), [(100, 20), (400, 20), (100, 80)])
def test_values_per_partition_stay_bounded_as_rows_or_columns_grow(
    spark, monkeypatch, rows_per_core, width
):
    monkeypatch.setattr("creditloom.modelling.examples._MOST_VALUES_PER_TASK", 2_000)
    n_rows = rows_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows).selectExpr(
        "id AS sk_id_curr", *(f"id + {i} AS x{i}" for i in range(width))
    )
    checkpointed_df = FeatureDataset.of(df).checkpointed(n_rows).rows
    assert n_rows * width / checkpointed_df.rdd.getNumPartitions() == 2_000
    assert collect_tuples(checkpointed_df.select("sk_id_curr"), "sk_id_curr") == [
        (key,) for key in range(n_rows)
    ]
