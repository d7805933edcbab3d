"""Single-pass pairwise Pearson correlations for wide DataFrames with missing values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.sql import literal_list, quoted
from creditloom.operators.columns import to_aliased_columns

# A variance below this fraction of the mean square is floating-point error, so the column is treated as constant.
ZERO_VARIANCE_TOLERANCE = 1e-11

_SUM_COLUMNS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` for each pair ``column_a`` < ``column_b``, over rows where both are finite.

    The correlation is NULL if either column is constant over those rows. Each task computes partial sums for all pairs
    with four matrix products, so its shuffle output depends on the column count rather than the row count.
    """
    names = sorted(columns)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros((4, len(names), len(names)))
        for batch in batches:
            values = (
                batch["cells"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(batch.num_rows, len(names))
            )
            finite_mask = np.isfinite(values)
            values = np.where(finite_mask, values, 0)
            indicator = finite_mask.astype(float)
            counts += indicator.T @ indicator
            sums += values.T @ indicator
            squares += np.square(values).T @ indicator
            products += values.T @ values
        a, b = np.triu_indices(len(names), 1)
        pair_sums = [
            counts[a, b],
            sums[a, b],
            sums[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.record_batch([a, b, *pair_sums], ["a", "b", *_SUM_COLUMNS])

    arrays_df = df.selectExpr(
        f"array({', '.join(f'double({quoted(name)})' for name in names)}) AS cells"
    )
    # An all-NULL row does not affect the sums, and ensures that every pair is returned even when the input is empty.
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"array_repeat(double(NULL), {len(names)})"
    )
    schema = ", ".join(["a long, b long", *(f"{name} double" for name in _SUM_COLUMNS)])
    partial_sums_df = arrays_df.union(null_row_df).mapInArrow(
        compute_partial_sums, schema
    )
    totals_df = partial_sums_df.groupBy("a", "b").agg(
        *to_aliased_columns({name: f"sum({name})" for name in _SUM_COLUMNS})
    )

    sum_sq_dev = {
        side: f"(squares_{side} - try_divide(sum_{side} * sum_{side}, n))"
        for side in "ab"
    }
    has_variance = " AND ".join(
        f"{sum_sq_dev[side]} > {ZERO_VARIANCE_TOLERANCE} * squares_{side}"
        for side in "ab"
    )
    corr_expr = f"try_divide(products - try_divide(sum_a * sum_b, n), sqrt({sum_sq_dev['a']}) * sqrt({sum_sq_dev['b']}))"
    return totals_df.selectExpr(
        *(
            f"array({literal_list(names)})[int({side})] AS column_{side}"
            for side in "ab"
        ),
        "bigint(n) AS n_rows",
        f"if({has_variance} AND NOT isnan({corr_expr}), greatest(-1, least(1, {corr_expr})), NULL) AS correlation",
    )
