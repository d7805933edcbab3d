"""Dataset splits: labelled/unlabelled, and random holdout and k-fold splits with exact sizes."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from creditloom.functions.flags import flag
from creditloom.functions.sql import literal, quoted

SEED = 2020
N_FOLDS = 5

# Bucket rows by the top 12 bits of the key hash (``draw``). Hashes are uniform, so the 4,096 buckets are balanced.
_BUCKET = "shiftright(draw, 52)"


def split_labelled_unlabelled(
    df: DataFrame, label_col: str, missing_value: float | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled and unlabelled rows, dropping the label column from the unlabelled ones.

    A row is unlabelled if its label equals ``missing_value`` (NULL by default).
    """
    is_unlabelled = f"{quoted(label_col)} <=> {literal(missing_value)}"
    return df.where(f"NOT ({is_unlabelled})"), df.where(is_unlabelled).drop(label_col)


def build_holdout_expr(
    df: DataFrame, key: str, valid_share: float = 0.3, seed: int = SEED
) -> str:
    """Build a SQL expression that marks a random ``ceil(valid_share * n)`` of n rows 'valid' and the rest 'train'."""
    if not 0 <= valid_share <= 1:
        raise ValueError(f"valid_share must be between 0 and 1, not {valid_share}")
    split_expr = _build_split_expr(
        df, key, seed, lambda n: [math.ceil(Fraction(str(valid_share)) * n)]
    )
    return f"if({split_expr} = 0, 'valid', 'train')"


def build_fold_expr(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> str:
    """Build a SQL expression that assigns each of the n rows a random zero-based fold.

    The first ``n % n_folds`` folds get one extra row.
    """
    if n_folds < 2:
        raise ValueError(f"there must be at least two folds, not {n_folds}")
    return _build_split_expr(
        df,
        key,
        seed,
        lambda n: [
            fold * (n // n_folds) + min(fold, n % n_folds) for fold in range(1, n_folds)
        ],
    )


def _build_split_expr(
    df: DataFrame, key: str, seed: int, get_boundaries: Callable[[int], Sequence[int]]
) -> str:
    """Build a SQL expression for the split index, ordering rows by a hash of their unique key.

    ``get_boundaries`` maps the row count to the positions at which a new split starts.

    No global sort is needed. Bucket counts locate the bucket containing each boundary, only those buckets are ranked,
    and the boundary hashes are inlined as literals. The expression therefore depends only on the seed and the set of
    keys, and can be applied to any table with that key without a join.
    """
    hash_expr = f"xxhash64({seed}, {quoted(key)})"
    hashes_df = df.selectExpr(f"{hash_expr} AS draw").selectExpr(
        "draw", f"{_BUCKET} AS bucket"
    )
    counts = hashes_df.groupBy("bucket").count().toArrow().sort_by("bucket")
    buckets = counts["bucket"].to_numpy()
    offsets = np.concatenate([[0], np.cumsum(counts["count"].to_numpy())])

    n_rows = int(offsets[-1])
    boundaries = [boundary for boundary in get_boundaries(n_rows) if boundary < n_rows]
    if not boundaries:
        return "0"
    indices = np.searchsorted(offsets, boundaries, side="right") - 1
    positions = [
        (int(buckets[i]), int(boundary - offsets[i]))
        for i, boundary in zip(indices, boundaries, strict=True)
    ]
    boundary_rows = (
        hashes_df.where(
            f"bucket IN ({', '.join(str(bucket) for bucket, _ in positions)})"
        )
        .selectExpr(
            "bucket",
            "row_number() OVER (PARTITION BY bucket ORDER BY draw) - 1 AS place",
            "draw",
        )
        .where(
            " OR ".join(
                f"(bucket = {bucket} AND place = {rank})" for bucket, rank in positions
            )
        )
        .collect()
    )
    boundary_hashes = {(row.bucket, row.place): row.draw for row in boundary_rows}
    return (
        "("
        + " + ".join(
            flag(f"{hash_expr} >= {boundary_hashes[position]}L")
            for position in positions
        )
        + ")"
    )
