"""Experiments on early stopping, feature selection and hyperparameters, all evaluated on the same 30% holdout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import map_concurrently, run_concurrently
from creditloom.features import matrix
from creditloom.modelling.early_stopping import (
    running_best_iterations,
    compute_ensemble_auc,
    fit_with_early_stopping,
)
from creditloom.modelling.ensemble import Ensemble
from creditloom.modelling.examples import FeatureDataset
from creditloom.modelling.scorer import Scorer
from creditloom.modelling.settings import LIGHT, LIGHT_WITH_HISTORY, PRESETS, TUNED
from creditloom.operators.columns import create_small_df
from creditloom.plans.training.inputs import IS_VALIDATION, holdout_examples
from creditloom.sources import files
from creditloom.sources.tables import LoanTables
from creditloom.sources.workspace import (
    resolve_output_folder,
    require_outputs_absent,
    materialize_parquet,
)

MAX_PRUNING_PASSES = 5


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rounds: int | None = None,
) -> DataFrame:
    """Return train and validation AUC per round until early stopping, and save the best round's ``scorer``."""
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "early_stopping_curve")
    require_outputs_absent(spark, folder, "scorer")
    settings = LIGHT.limited_to(rounds)
    dataset, preprocessor = holdout_examples(
        tables["application_train"], tables, "applications"
    )
    result = fit_with_early_stopping(dataset, IS_VALIDATION, settings)
    train_curve, _ = run_concurrently(
        spark,
        lambda: result.train_curve,
        lambda: Scorer(preprocessor, [result.best]).save(
            spark, files.join_path(folder, "scorer")
        ),
    )
    points = zip(
        train_curve,
        result.valid_curve,
        running_best_iterations(result.valid_curve),
        strict=True,
    )
    return create_small_df(
        spark,
        [
            (round_no, *point, settings.rounds, round_no == result.best_round)
            for round_no, point in enumerate(points, 1)
        ],
        "round_no int, train_auc double, valid_auc double, best_round int, round_limit int, is_best boolean",
    )


def feature_importance(
    spark: SparkSession, data_dir: str, *, rounds: int | None = None
) -> DataFrame:
    """Rank the raw application columns by their split count in the early-stopped model."""
    tables = LoanTables(spark, data_dir)
    dataset, _ = holdout_examples(tables["application_train"], tables, "applications")
    result = fit_with_early_stopping(dataset, IS_VALIDATION, LIGHT.limited_to(rounds))
    return result.best.importance(spark).drop("gain_share")


def compare_feature_sets(
    spark: SparkSession, data_dir: str, *, rounds: int | None = None
) -> DataFrame:
    """Measure the lift from each added history by fitting the same model on four nested subsets of one feature table."""
    tables = LoanTables(spark, data_dir)
    dataset, _ = holdout_examples(tables["applications"], tables, "all_history")
    split_sizes = _split_sizes(dataset)

    def evaluate(feature_set: str) -> tuple:
        feature_names = matrix.filter_feature_names(
            dataset.names, tables["applications"].columns, feature_set
        )
        result = fit_with_early_stopping(
            dataset.restricted_to(feature_names),
            IS_VALIDATION,
            LIGHT_WITH_HISTORY.limited_to(rounds),
        )
        return (
            feature_set,
            len(feature_names),
            *split_sizes,
            result.best_round,
            result.train_auc,
            result.valid_auc,
        )

    return create_small_df(
        spark,
        map_concurrently(
            spark, evaluate, matrix.FEATURE_SETS, dataset.fits_at_once(sum(split_sizes))
        ),
        "feature_set string, n_features int, n_train bigint, n_valid bigint, "
        "best_round int, train_auc double, valid_auc double",
    )


def compare_tree_settings(
    spark: SparkSession, data_dir: str, *, rounds: int | None = None
) -> DataFrame:
    """Compare the three presets by validation AUC on raw columns. ``rounds`` caps 'tuned'; the others scale with it."""
    tables = LoanTables(spark, data_dir)
    dataset, _ = holdout_examples(tables["application_train"], tables, "applications")
    split_sizes = _split_sizes(dataset)
    tuned_rounds = TUNED.limited_to(rounds).rounds
    scaled_presets = [
        preset.limited_to(max(1, preset.rounds * tuned_rounds // TUNED.rounds))
        for preset in PRESETS.values()
    ]
    parallelism = dataset.fits_at_once(sum(split_sizes))
    results = map_concurrently(
        spark,
        partial(fit_with_early_stopping, dataset, IS_VALIDATION),
        scaled_presets,
        parallelism,
    )

    results_by_preset = dict(zip(PRESETS, results, strict=True))
    best_preset = min(
        results_by_preset,
        key=lambda name: (-(results_by_preset[name].valid_auc or 0), name),
    )
    return create_small_df(
        spark,
        [
            (
                name,
                *split_sizes,
                result.best_round,
                result.valid_auc,
                name == best_preset,
            )
            for name, result in results_by_preset.items()
        ],
        "preset string, n_train bigint, n_valid bigint, best_round int, valid_auc double, chosen boolean",
    )


def prune_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rounds: int | None = None,
) -> DataFrame:
    """Prune the full feature set by repeatedly refitting without the features no tree uses. Writes ``kept_features``."""
    tables = LoanTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "prune_features")
    require_outputs_absent(spark, folder, "kept_features")
    dataset, _ = holdout_examples(tables["applications"], tables, "all_history")
    selected_features, pass_results = list(dataset.names), []
    for pass_no in range(1, MAX_PRUNING_PASSES + 1):
        pruned_dataset = dataset.restricted_to(selected_features)
        model = Ensemble.fit(
            pruned_dataset.where("split = 'train'"), LIGHT.limited_to(rounds)
        )
        split_counts = model.split_counts()
        unused_features = sorted(set(selected_features) - set(split_counts))
        pass_results.append(
            (
                pass_no,
                len(selected_features),
                unused_features,
                compute_ensemble_auc(model, pruned_dataset.where(IS_VALIDATION)),
            )
        )
        selected_features = [name for name in selected_features if name in split_counts]
        if not unused_features or not selected_features:
            break

    materialize_parquet(
        create_small_df(
            spark, [(name,) for name in selected_features], "feature string"
        ),
        files.join_path(folder, "kept_features"),
    )
    return create_small_df(
        spark,
        pass_results,
        "pass_no int, n_features int, dropped array<string>, valid_auc double",
    )


def _split_sizes(dataset: FeatureDataset) -> tuple[int, int]:
    return tuple(
        dataset.rows.selectExpr(
            "count_if(split = 'train')", f"count_if({IS_VALIDATION})"
        ).first()
    )
