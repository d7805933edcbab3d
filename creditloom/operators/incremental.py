"""Incremental updates to stored tables. All operations are idempotent."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from creditloom.operators.columns import with_expressions
from creditloom.operators.joins import skew_aware_join
from creditloom.operators.ordering import latest_per_key
from creditloom.sources import files
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.workspace import materialize

# A task holds aggregation buffers for all its groups, which can be fifty times the size of its input rows in Parquet.
ROWS_PER_SUMMARY_TASK = 250_000

# At this many groups per partition, over 99% of partitions contain at least one, so pruning no longer helps.
_MIN_GROUPS_PER_PARTITION_READ = 5


def previous_value_column(column: str) -> str:
    """Return the name of the column that stores the value ``column`` had before an upsert replaced the row."""
    return f"former_{column}"


def upsert_newer(
    table: KeyedTable,
    updates: DataFrame,
    newest_by: Sequence[str],
    remember: Sequence[str] = (),
    position: int = 0,
) -> None:
    """Upsert the latest update for each key if the key is new or the update is newer than the stored row.

    Rows are compared by the ``newest_by`` columns in order, with NULL as the oldest, so arrival order does not matter.
    For each column in ``remember``, the replaced value is written to the table's matching ``previous_value_column``.
    """
    stored = table.read(near=updates)
    recency_expr = f"struct({', '.join(newest_by)})"
    existing = stored.selectExpr(
        table.key,
        f"{recency_expr} AS _stored_age",
        *(f"{name} AS {previous_value_column(name)}" for name in remember),
    )
    # Filtering the stored side first lets Spark broadcast a small batch's keys instead of shuffling the table.
    existing = existing.join(
        updates.select(table.key).distinct(), table.key, "left_semi"
    )
    latest = with_expressions(
        latest_per_key(updates, [table.key], newest_by), {"_age": recency_expr}
    )
    upserts = latest.join(existing, table.key, "left").where(
        "_stored_age IS NULL OR _age > _stored_age"
    )
    upserts = materialize(upserts.select(*stored.columns), "winners")
    if not upserts.isEmpty():
        table.upsert(upserts, position=position)


def refresh_summary(
    summary: KeyedTable,
    source: KeyedTable,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally refresh a per-group summary of ``source``, recomputing only the groups whose rows have changed.

    A group is a value of the summary's key. If ``source`` tracks that column's previous value, a row's previous group
    is recomputed too. A group for which ``aggregate_fn`` no longer returns a row is deleted. The summary records the
    source version it reflects, so if a run stops between writing the two tables, the next run catches up.
    """
    version = source.version()
    if not summary.version():
        summary.upsert(
            aggregate_fn(
                repartition_by_group_range(source.read(), [summary.key, *source.keys])
            ),
            position=version,
        )
        return
    groups = get_changed_groups(source, summary.key, summary.position())
    if groups is not None:
        changed_groups = materialize(groups, "touched")
        summary.upsert(
            aggregate_fn(read_group_rows(source, changed_groups)),
            replacing=changed_groups,
            position=version,
        )


def repartition_by_group_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition stored rows to bound the task size of a wide aggregation.

    ``order_by`` is the group column followed by the row key. This co-locates a group's rows in one task for partial
    aggregation, while a very large group is split across several tasks.
    """
    n_tasks = math.ceil(df.count() / ROWS_PER_SUMMARY_TASK)
    if n_tasks <= 1:
        return df
    return df.repartitionByRange(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *order_by
    )


def get_changed_groups(
    table: KeyedTable, column: str, version: int, along: Sequence[str] = ()
) -> DataFrame | None:
    """Return the distinct new and previous values of ``column`` in rows changed since ``version``.

    Returns None if nothing has been written since that version.
    """
    changes = table.changes_since(version)
    if changes is None:
        return None
    group_cols = [
        name
        for name in (column, previous_value_column(column))
        if name in changes.columns
    ]
    return (
        changes.selectExpr(
            f"explode(array({', '.join(group_cols)})) AS {column}", *along
        )
        .dropna()
        .distinct()
    )


def read_group_rows(table: KeyedTable, groups: DataFrame) -> DataFrame:
    """Read the current rows matching ``groups``, a single column of distinct values, using partition pruning.

    A table partitioned by another column keeps a secondary copy for this lookup, which is refreshed first.
    If there are enough groups to scan nearly all of that copy, the table itself is scanned instead.
    """
    (column,) = groups.columns
    if table.key != column and table.n_partitions > 1:
        full_scan_threshold = _MIN_GROUPS_PER_PARTITION_READ * table.n_partitions
        if groups.limit(full_scan_threshold).count() == full_scan_threshold:
            return skew_aware_join(table.read(), groups, [column])
        table = _get_copy_partitioned_by(table, column)
    return skew_aware_join(table.read(near=groups), groups, [column])


def _get_copy_partitioned_by(table: KeyedTable, column: str) -> KeyedTable:
    copy = KeyedTable(
        table.spark,
        files.join_path(table.folder, f"by_{column}"),
        [column, *table.keys],
    )
    has_group = f"{column} IS NOT NULL"
    if not copy.version():
        copy.create(table.read().where(has_group), position=table.version())
    elif (
        changed_keys := get_changed_groups(
            table, column, copy.position(), along=table.keys
        )
    ) is not None:
        changed_rows = (
            table.read(near=changed_keys)
            .where(has_group)
            .join(changed_keys, table.keys, "left_semi")
        )
        copy.upsert(changed_rows, replacing=changed_keys, position=table.version())
    return copy
