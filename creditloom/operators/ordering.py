"""Running totals and ranks over groups of any size.

A plain window would sort each whole group in one task. Here the rows are range-partitioned into ordered slices;
each slice is summed independently and then offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from creditloom.operators.columns import to_aliased_columns
from creditloom.sources.workspace import materialize


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str | Column],
    sum_exprs: Mapping[str, str],
    n_slices: int | None = None,
) -> DataFrame:
    """Add the columns ``<name>_so_far`` and ``<name>_total`` for each named SQL expression in ``sum_exprs``.

    The first is the group's cumulative sum including the current row; the second is the group total. ``order_by``
    must be unique within a group, so aggregate tied rows first. The expressions must not evaluate to NULL.

    ``n_slices`` sets the number of range partitions and sort tasks. Without it, Spark sizes those tasks by compressed
    bytes, which greatly underestimates the memory needed to sort narrow rows.
    """
    return running_totals_from_slices(
        materialize_range_slices(df, groups, order_by, n_slices),
        order_by,
        sum_exprs,
        n_slices,
    )


def materialize_range_slices(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str | Column],
    n_slices: int | None = None,
) -> DataFrame:
    """Range-partition the rows, adding the ordered partition ID ``_slice`` and the null-safe group key ``_group``.

    Range bounds are sampled, so the result is materialized to give all readers and retried tasks the same slices.
    """
    slice_cols = {
        "_group": struct(*groups) if groups else lit(0),
        "_slice": spark_partition_id(),
    }
    keys = [*groups, *order_by]
    partitioned = (
        df.repartitionByRange(n_slices, *keys)
        if n_slices
        else df.repartitionByRange(*keys)
    )
    return materialize(partitioned.withColumns(slice_cols), "slices")


def running_totals_from_slices(
    slices: DataFrame,
    order_by: Sequence[str | Column],
    sum_exprs: Mapping[str, str],
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute ``running_totals`` from the output of ``materialize_range_slices``, for callers that reuse it."""
    slice_totals = slices.groupBy("_group", "_slice").agg(
        *to_aliased_columns({name: f"sum({expr})" for name, expr in sum_exprs.items()})
    )
    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = slice_totals.selectExpr(
        "_group",
        "_slice",
        *(
            f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS {name}_so_far"
            for name in sum_exprs
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in sum_exprs
        ),
    )
    slice_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_cols = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(F.expr(expr)).over(slice_window)
        for name, expr in sum_exprs.items()
    }
    partitioned = slices.repartition(n_tasks, "_group", "_slice") if n_tasks else slices
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(cumulative_cols)
        .drop("_group", "_slice")
    )


def add_row_numbers(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a one-based ``row_no`` within each group, and the group's row count as ``group_size``."""
    numbered = running_totals(df, groups, order_by, {"_rows": "1"})
    return numbered.withColumnsRenamed(
        {"_rows_so_far": "row_no", "_rows_total": "group_size"}
    )


def head_rows(
    df: DataFrame, order_by: Sequence[str | Column], count: int = 5
) -> DataFrame:
    """Return the first ``count`` rows in the given order, with a zero-based ``row_no`` as the first column."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        (row_number().over(Window.orderBy(*order_by)) - 1).alias("row_no"), "*"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``newest_by`` values; NULL counts as the oldest.

    Spark runs this as a window group limit, which keeps one row per key and task before the shuffle.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(
        *map(desc_nulls_last, newest_by)
    )
    return (
        df.withColumn("_age", row_number().over(latest_first_window))
        .where("_age = 1")
        .drop("_age")
    )
