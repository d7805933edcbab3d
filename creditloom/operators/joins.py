"""Join helpers that handle key skew and lookup tables too large to broadcast."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import BinaryType, StringType

from creditloom.functions.sql import quoted
from creditloom.operators.columns import columns_of_type, create_small_df
from creditloom.sources.workspace import materialize

# A key is hot if it accounts for at least this fraction of the rows, so there are at most 2,000 hot keys.
HOT_KEY_SHARE = 0.0005

# Maximum number of rows of per-group statistics to collect to the driver and broadcast.
MAX_SUMMARY_ROWS = 20_000


def star_join(base_df: DataFrame, blocks: Iterable[DataFrame], key: str) -> DataFrame:
    """Left-join ``blocks``, each with one row per key, onto ``base_df``.

    Blocks aggregated on ``key`` are already partitioned by it, so only ``base_df`` is shuffled, and only once.
    Each table is packed into one struct, which the joins copy as contiguous bytes instead of field by field.
    """
    packed_dfs = []
    for index, df in enumerate([base_df, *blocks]):
        fields = ", ".join(quoted(name) for name in df.columns if name != key)
        packed_dfs.append(
            df.selectExpr(quoted(key), f"struct({fields}) AS _table_{index}")
        )
    joined = functools.reduce(
        lambda left, right: left.join(right, key, "left"), packed_dfs
    )
    return joined.selectExpr(
        quoted(key), *(f"_table_{index}.*" for index in range(len(packed_dfs)))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on identically named keys, with NULL matching NULL."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize per-group statistics as a local DataFrame (see ``isLocal``) if small, otherwise to storage."""
    rows = summary.limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        return materialize(summary, "summary")
    return create_small_df(summary.sparkSession, rows, summary.schema)


def find_hot_keys(rows: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows, with ``n_rows`` and ``n_table_rows``.

    The result has at most ``1 / min_share`` rows, regardless of table size.
    """
    total = rows.agg(count("*")).scalar()
    counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .withColumn("n_table_rows", total)
    )
    return counts.where(col("n_rows") / col("n_table_rows") >= min_share)


def skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left many-to-one join for ``rows`` that cannot be pre-aggregated and may be heavily skewed.

    ``table`` is broadcast if its measured size is within the session's threshold. Otherwise only its hot-key rows are
    broadcast, so the skewed rows are not shuffled, and the evenly distributed remainder uses a shuffle join.
    Both inputs are read more than once and should be plain scans.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    hot_keys = broadcast(
        materialize(find_hot_keys(rows, keys, HOT_KEY_SHARE).select(*keys), "hot_keys")
    )
    broadcast_joined = rows.join(hot_keys, keys, "left_semi").join(
        broadcast(table.join(hot_keys, keys, "left_semi")), keys, how
    )
    shuffle_joined = rows.join(hot_keys, keys, "left_anti").join(table, keys, how)
    return broadcast_joined.unionByName(shuffle_joined)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's size, measured by a scan, is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return threshold >= 0 and size_in_bytes(table) <= threshold


def size_in_bytes(table: DataFrame) -> int:
    """Scan a table of numeric, string and binary columns to measure the in-memory size of its rows."""
    lengths = [
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name in columns_of_type(table, StringType, BinaryType)
    ]
    row_size = " + ".join([f"{8 * (len(table.columns) + 1)}L", *lengths])
    return table.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
