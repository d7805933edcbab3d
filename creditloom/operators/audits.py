"""Referential integrity and duplicate checks. Hot keys and heavily duplicated rows are pre-aggregated map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sql import literal_list, quoted
from creditloom.operators.cleaning import nans_to_nulls
from creditloom.operators.columns import to_aliased_columns
from creditloom.operators.joins import HOT_KEY_SHARE

# Chosen so that the average bucket's share of the rows is half the hot-key threshold.
_N_BUCKETS = round(2 / HOT_KEY_SHARE)
# Buckets with fewer rows cannot overload a task, regardless of their share of the table.
_FEWEST_HOT_ROWS = 10_000


def audit_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row with the child's row and key counts, orphan row and key counts, and maximum rows per key."""
    key_counts_df = child_df.groupBy(key).agg(*to_aliased_columns(size="count(*)"))
    parent_keys_df = parent_df.groupBy(key).agg(*to_aliased_columns(known="true"))
    return key_counts_df.join(parent_keys_df, key, "left").selectExpr(
        "coalesce(sum(size), 0) AS n_rows",
        "count(*) AS n_keys",
        "coalesce(sum(size) FILTER (WHERE known IS NULL), 0) AS n_orphan_rows",
        "count_if(known IS NULL) AS n_orphan_keys",
        "coalesce(max(size), 0) AS max_rows_per_key",
    )


def audit_duplicates(table: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return one row with the counts of rows, distinct rows, distinct ``grain`` keys and keys with conflicting rows.

    Most keys have too few rows to benefit from partial aggregation, so they are shuffled once, by key. A hot key would
    skew that shuffle, so the key columns are scanned first to find the rows that need partial aggregation instead.
    """
    rows = nans_to_nulls(table)
    keys = [quoted(name) for name in grain]
    is_hot = _in_hot_bucket(rows, keys)
    counts_df = _count_by_sorting(rows.where(f"NOT ({is_hot})"), keys)
    counts_df = counts_df.unionByName(
        _count_with_partial_aggregation(rows.where(is_hot), keys)
    )
    return counts_df.agg(
        *to_aliased_columns(
            {name: f"coalesce(sum({name}), 0)" for name in counts_df.columns}
        )
    )


def _in_hot_bucket(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL predicate that matches hot keys and any other keys in the same hash buckets.

    Rows are counted per bucket because counting per key would shuffle every distinct key.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_N_BUCKETS})"
    bucket_sizes = dict(
        rows.groupBy(*to_aliased_columns(bucket=bucket_expr)).count().collect()
    )
    threshold = max(_FEWEST_HOT_ROWS, HOT_KEY_SHARE * sum(bucket_sizes.values()))
    hot_buckets = sorted(
        bucket_id for bucket_id, size in bucket_sizes.items() if size >= threshold
    )
    return f"{bucket_expr} IN ({literal_list(hot_buckets)})" if hot_buckets else "false"


def _count_by_sorting(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each row's contribution to the audit counts. Duplicate rows share a rank within their key's window."""
    non_key_columns = [name for name in map(quoted, rows.columns) if name not in keys]
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(non_key_columns or keys)})"
    ranks = to_aliased_columns(
        place=f"row_number() {window}",
        first_copy=f"rank() {window}",
        variant=f"dense_rank() {window}",
    )
    return rows.select(*ranks).selectExpr(
        "1 AS n_rows",
        "int(place = first_copy) AS n_distinct_rows",
        "int(place = 1) AS n_grain_keys",
        "int(place = first_copy AND variant = 2) AS n_conflicting_keys",
    )


def _count_with_partial_aggregation(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's contribution to the audit counts. Takes two shuffles, but no task gets all rows of a key."""
    distinct_df = rows.groupBy(*map(quoted, rows.columns)).agg(
        *to_aliased_columns(_copies="count(*)")
    )
    key_counts_df = distinct_df.groupBy(*keys).agg(
        *to_aliased_columns(_copies="sum(_copies)", _variants="count(*)")
    )
    return key_counts_df.selectExpr(
        "_copies AS n_rows",
        "_variants AS n_distinct_rows",
        "1 AS n_grain_keys",
        "int(_variants > 1) AS n_conflicting_keys",
    )
