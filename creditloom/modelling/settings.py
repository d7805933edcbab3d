"""Hyperparameters and presets for gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassifier

from creditloom.operators.splits import SEED


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Early stopping triggers after ``patience`` trees without a better validation AUC."""

    rounds: int
    learning_rate: float
    patience: int
    max_leaves: int
    max_depth: int
    min_rows_per_leaf: int = 20
    feature_share: float = 1.0
    max_bins: int = 255
    seed: int = SEED

    def limited_to(self, rounds: int | None) -> TreeSettings:
        """Return these settings with the maximum number of trees overridden. None keeps the current limit."""
        if rounds is not None and rounds < 1:
            raise ValueError(f"at least one tree is needed, not {rounds}")
        return self if rounds is None else replace(self, rounds=rounds)

    def estimator(self, label_column: str) -> GBTClassifier:
        """Build the MLlib estimator. MLlib grows trees level-wise, so ``max_leaves`` is enforced as a depth limit."""
        return GBTClassifier(
            labelCol=label_column,
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=min(self.max_depth, self.max_leaves.bit_length() - 1),
            minInstancesPerNode=self.min_rows_per_leaf,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            maxBins=self.max_bins,
            seed=self.seed,
        )


LIGHT = TreeSettings(
    rounds=1000, learning_rate=0.02, patience=50, max_leaves=32, max_depth=12
)
TUNED = TreeSettings(
    rounds=2000,
    learning_rate=0.02,
    patience=200,
    max_leaves=58,
    max_depth=11,
    min_rows_per_leaf=165,
    feature_share=0.613,
    max_bins=407,
)
SLOW = replace(TUNED, rounds=4000, learning_rate=0.01)
PRESETS = {"light": LIGHT, "tuned": TUNED, "slow": SLOW}

# The light preset uses a higher early-stopping patience when history features are included.
LIGHT_WITH_HISTORY = replace(LIGHT, patience=100)
