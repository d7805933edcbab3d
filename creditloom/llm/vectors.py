"""Helpers for validating, converting and normalizing embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: str | Column) -> Column:
    """Return whether the vector is non-NULL and has no NULL, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def to_matrix(
    vectors: pa.Array, dimension: int, dtype: DTypeLike = np.float64
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding any that are shorter than ``dimension``."""
    matrix = np.zeros((len(vectors), dimension), dtype)
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. All-zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
