"""End-to-end tests for the training jobs, using the sample tables and a few boosting rounds each."""

from __future__ import annotations

import csv
import math
import shutil
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from creditloom.modelling.settings import LIGHT
from creditloom.plans.maintenance.rescoring import rescore_after_updates
from creditloom.plans.training import experiments
from tests.support import collect_by_key, pairwise_auc, query_duckdb, collect_tuples

ROUNDS = 3
MIN_AUC = 0.6


@pytest.fixture(scope="module")
def targets(small_data):
    sql = "SELECT sk_id_curr, target FROM application_train UNION ALL SELECT sk_id_curr, NULL FROM application_test"
    return dict(zip(*query_duckdb(small_data, sql).to_pydict().values(), strict=True))


@pytest.fixture(scope="module")
def split_sizes(targets):
    n_labelled = sum(target is not None for target in targets.values())
    return n_labelled - math.ceil(3 * n_labelled / 10), math.ceil(3 * n_labelled / 10)


def compute_auc(rows):
    rows = list(rows)
    return pairwise_auc([row["target"] for row in rows], [row["score"] for row in rows])


def read_score_file(output_dir: Path) -> dict[int, float]:
    id_score_pairs = []
    for part_file in (output_dir / "test_scores.csv").glob("*.csv"):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == ["SK_ID_CURR", "TARGET"]
        id_score_pairs += [(int(key), float(score)) for key, score in rows]
    assert len(id_score_pairs) == len(dict(id_score_pairs))
    return dict(id_score_pairs)


@pytest.fixture(scope="module")
def runs(tmp_path_factory):
    """Return a shared output directory for the scoring jobs, so later tests can avoid retraining."""
    return tmp_path_factory.mktemp("runs")


def fail_on_fit(*_):
    raise RuntimeError("simulated crash in a fit")


@pytest.mark.parametrize(
    "job",
    [
        experiments.compare_feature_sets,
        experiments.compare_tree_settings,
        experiments.prune_features,
    ],
)
def test_experiments_exceed_auc_threshold_with_10k_labelled_rows(
    spark, medium_data, job
):
    assert (
        min(row.valid_auc for row in job(spark, medium_data, rounds=2).collect()) > 0.75
    )


def test_early_stopping_ends_training_before_round_limit(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(
        experiments, "LIGHT", replace(LIGHT, rounds=40, patience=3, learning_rate=1.0)
    )
    last_row = (
        experiments.early_stopping_curve(spark, small_data)
        .orderBy("round_no")
        .collect()[-1]
    )
    assert last_row.best_round + 3 == last_row.round_no < last_row.round_limit == 40


def test_feature_importance_is_ranked_by_split_count(spark, small_data):
    rows = (
        experiments.feature_importance(spark, small_data, rounds=ROUNDS)
        .orderBy("rank_no")
        .collect()
    )
    assert rows == sorted(rows, key=lambda row: (-row.n_splits, row.feature))
    assert sum(row.split_share for row in rows) == pytest.approx(1)
    assert any(row.feature.startswith("ext_source") for row in rows[:3])


def test_feature_sets_are_compared_on_same_train_validation_split(
    spark, small_data, split_sizes
):
    rows = (
        experiments.compare_feature_sets(spark, small_data, rounds=ROUNDS)
        .orderBy("n_features")
        .collect()
    )
    assert [row.feature_set for row in rows] == [
        "applications",
        "previous",
        "bureau",
        "all_history",
    ]
    assert [row.n_features for row in rows] == [120, 174, 274, 446]
    assert all(
        (row.n_train, row.n_valid) == split_sizes and row.valid_auc > MIN_AUC
        for row in rows
    )


def test_selects_preset_with_highest_validation_auc(spark, small_data, split_sizes):
    presets = collect_by_key(
        experiments.compare_tree_settings(spark, small_data, rounds=2), "preset"
    )
    assert {
        name: (row["n_train"], row["n_valid"]) for name, row in presets.items()
    } == dict.fromkeys(("light", "tuned", "slow"), split_sizes)
    (chosen_preset,) = (row for row in presets.values() if row["chosen"])
    assert (
        chosen_preset["valid_auc"]
        == max(row["valid_auc"] for row in presets.values())
        > MIN_AUC
    )


def test_pruning_reports_each_feature_once_as_kept_or_dropped(
    spark, small_data, tmp_path
):
    passes = (
        experiments.prune_features(spark, small_data, str(tmp_path), rounds=ROUNDS)
        .orderBy("pass_no")
        .collect()
    )
    assert all(
        after.n_features == before.n_features - len(before.dropped)
        for before, after in pairwise(passes)
    )
    assert all(
        row.valid_auc > MIN_AUC and row.dropped == sorted(row.dropped) for row in passes
    )
    assert passes[-1].dropped == [] or len(passes) == experiments.MAX_PRUNING_PASSES
    kept_features = [
        row.feature
        for row in spark.read.parquet(str(tmp_path / "kept_features")).collect()
    ]
    all_features = kept_features + [name for row in passes for name in row.dropped]
    assert len(all_features) == len(set(all_features)) == passes[0].n_features == 446
