"""Approximate statistics from mergeable sketches: one pass over the data, and only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from creditloom.functions.missing import is_finite, nan_to_null
from creditloom.functions.sql import literal_list, quoted
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.column_stats import (
    add_missing_column_rows,
    compute_column_stats,
)
from creditloom.operators.columns import (
    melt,
    to_aliased_columns,
    numeric_columns,
    union_tables,
    with_expressions,
)
from creditloom.operators.metrics import roc_auc

# Spark keeps up to 128 sketches per task in a hash map, then falls back to sort-based aggregation of its whole input.
# With two classes per column, this many columns stay below the threshold.
_COLUMNS_PER_SCAN = 60


def distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return the non-null count ``n_filled`` and the HyperLogLog estimate ``n_distinct`` for each column.

    The relative standard error is ``1.04 / sqrt(2**precision)``.
    """

    def build_stat_exprs(column: str, _: DataType) -> dict[str, str]:
        estimate = f"hll_sketch_estimate(hll_sketch_agg({column}, {precision}))"
        return {
            "n_filled": f"count({column})",
            "n_distinct": f"least(count({column}), {estimate})",
        }

    # Hash each value first, because the sketch supports few data types and ignores empty strings.
    hash_exprs = {
        name: f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in df.columns
    }
    return compute_column_stats(
        with_expressions(nans_to_nulls(df), hash_exprs), build_stat_exprs
    ).drop("column_no", "data_type")


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an approximate quantile ``estimate`` for each column and ``percent``.

    Only the column's ``n`` finite values are used. The relative rank error is at most ``1 / accuracy``.
    """
    sketches_df = _sketch_columns(
        df, columns, [], is_finite("value"), [pct / 100 for pct in percents], accuracy
    )
    result_df = sketches_df.selectExpr(
        "column_name", "n", "posexplode(points) AS (position, estimate)"
    )
    return result_df.selectExpr(
        "column_name",
        f"array({literal_list(percents)})[position] AS percent",
        "n",
        "estimate",
    )


def column_aucs(
    dfs: Sequence[DataFrame], label_col: str, max_error: float = 0.005
) -> DataFrame:
    """Estimate the ``auc`` of each numeric column to within ``max_error``, with exact ``n_bad`` and ``n_good`` counts.

    Each class is approximated by k evenly spaced quantiles. Their CDF is within 1/(2k) of the class's true CDF, plus
    the rank error of the sketch. The AUC error is bounded by the sum of these errors over both classes.
    """
    k = round(2 / max_error)
    probabilities = [(index + 0.5) / k for index in range(k)]
    column_lists = [numeric_columns(df, exclude=[label_col]) for df in dfs]
    sketches_df = union_tables(
        _sketch_columns(
            df,
            names,
            [label_col],
            f"{nan_to_null('value')} IS NOT NULL",
            probabilities,
            accuracy=4 * k,
        )
        for df, names in zip(dfs, column_lists, strict=True)
    )
    # The weights are integers that sum to k times the class size, so dividing by k recovers the exact size.
    weights = {
        name: f"sum(if({quoted(label_col)} = {label}, n, 0))"
        for name, label in (("n_bad", 1), ("n_good", 0))
    }
    counts_df = (
        sketches_df.selectExpr("*", "explode(points) AS value")
        .groupBy("column_name", "value")
        .agg(*to_aliased_columns(weights))
    )
    auc_df = roc_auc(counts_df, ["column_name"]).selectExpr(
        "column_name", f"n_bad DIV {k} AS n_bad", f"n_good DIV {k} AS n_good", "auc"
    )
    return add_missing_column_rows(
        auc_df, [name for names in column_lists for name in names], zero=list(weights)
    )


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    condition: str,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return the count ``n`` and quantiles ``points`` of the values matching ``condition``, per column and group.

    Columns are processed in batches, and each scan reads only the columns it needs.
    """
    sketch_expr = f"percentile_approx(value, array({', '.join(f'{prob}D' for prob in probabilities)}), {accuracy})"
    return union_tables(
        melt(df, columns[start : start + _COLUMNS_PER_SCAN], group_cols)
        .where(condition)
        .groupBy("column_name", *group_cols)
        .agg(*to_aliased_columns(n="count(*)", points=sketch_expr))
        for start in range(0, max(len(columns), 1), _COLUMNS_PER_SCAN)
    )
