from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from creditloom.operators import joins, ordering
from tests.support import (
    assert_same_table,
    get_executed_plan,
    session_settings,
    collect_tuples,
)


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of them duplicates of one hot key. Some keys have no match in the lookup tables."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 42, id) AS key"
    )


def test_star_join_preserves_base_rows_and_does_not_fill_nulls(table):
    base_df = table("id int, a int", [(1, 10), (2, None)])
    feature_dfs = [
        table("id int, b int", [(1, 5), (9, 6)]),
        table("id int, c int, d string", [(2, 0, "x")]),
    ]
    joined_df = joins.star_join(base_df, feature_dfs, "id")
    assert joined_df.columns == ["id", "a", "b", "c", "d"]
    assert collect_tuples(joined_df, "id") == [
        (1, 10, 5, None, None),
        (2, None, None, 0, "x"),
    ]


def test_skew_aware_join_broadcasts_small_lookup_table(spark, skewed):
    joined_df = joins.skew_aware_join(skewed, spark.range(100).toDF("key"), ["key"])
    assert "Exchange hashpartitioning" not in get_executed_plan(joined_df)


def test_skew_aware_join_avoids_partition_skew_with_large_lookup_table(
    spark, skewed, as_if_large
):
    labels_df = spark.range(29_000).selectExpr("id AS key", "id % 2 AS label")
    actual_df = joins.skew_aware_join(skewed, labels_df, ["key"])
    baseline_df = skewed.join(labels_df, "key")
    assert_same_table(actual_df.toArrow(), baseline_df.toArrow())
    assert max(count_rows_per_partition(baseline_df)) > 10_000
    assert max(count_rows_per_partition(actual_df)) < 3_000


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10485760b", 10 << 20), ("2MB", 2 << 20), ("1k", 1024)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert joins.get_broadcast_threshold(spark) == limit


def test_size_in_bytes_uses_utf8_length_of_strings(table):
    assert (
        joins.size_in_bytes(table("t string", [("é" * 500,), (None,)])) == 1000 + 2 * 16
    )


def test_only_small_summaries_are_materialized_on_the_driver(spark):
    assert joins.materialize_summary(spark.range(5)).isLocal()
    large_df = joins.materialize_summary(spark.range(joins.MAX_SUMMARY_ROWS + 5))
    assert not large_df.isLocal()
    assert large_df.count() == joins.MAX_SUMMARY_ROWS + 5


def test_hot_key_threshold_is_inclusive(spark):
    df = spark.range(1000).selectExpr(
        "CASE WHEN id < 5 THEN -1 WHEN id < 9 THEN -2 ELSE id END AS key"
    )
    assert collect_tuples(joins.find_hot_keys(df, ["key"], 0.005)) == [(-1, 5, 1000)]


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_running_totals_across_partitions_match_window_function(
    spark, as_if_large, groups
):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, NULL, id % 7) AS g", "xxhash64(id) AS v", "id % 5 AS amount"
    )
    actual_df = ordering.running_totals(df, groups, [desc("v")], {"sum": "amount"})
    partition_by = "PARTITION BY g" if groups else ""
    expected_df = df.selectExpr(
        "*",
        f"sum(amount) OVER ({partition_by} ORDER BY v DESC) AS sum_so_far",
        f"sum(amount) OVER ({partition_by}) AS sum_total",
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())
    assert len(count_rows_per_partition(actual_df.where("g IS NULL"))) > 1


def test_head_rows_respects_sort_order(table):
    df = table("id int", [(9,), (2,), (5,)])
    assert collect_tuples(ordering.head_rows(df, ["id"], 2), "row_no") == [
        (0, 2),
        (1, 5),
    ]
    assert ordering.head_rows(df, ["id"], 30).count() == 3


def test_latest_per_key_keeps_entire_row_and_deduplicates_before_shuffle(table):
    df = table(
        "id int, day int, seq int, x string",
        [(1, 5, None, "a"), (1, 5, 1, None), (1, 4, 9, "c")] * 2,
    )
    latest_df = ordering.latest_per_key(df, ["id"], ["day", "seq"])
    assert "Partial" in get_executed_plan(latest_df)
    assert collect_tuples(latest_df) == [(1, 5, 1, None)]
