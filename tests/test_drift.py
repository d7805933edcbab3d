"""Tests for drift between labelled and new applications, covering edge-case rows and per-task data volume."""

from __future__ import annotations

import math
import re

import pytest
from creditloom.operators.ordering import running_totals
from creditloom.plans.profiling import overview
from tests.support import INF, NAN, assert_same_table, get_executed_plan, collect_tuples


def test_drift_materializes_and_sorts_values_without_column_name_strings(
    spark, tiny_data
):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        get_executed_plan(overview.train_test_drift(spark, tiny_data)),
    )
    assert schemas and not any("string" in schema for schema in schemas)


def test_fixed_partition_count_preserves_running_totals_without_extra_shuffle(
    spark, as_if_large
):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, NULL, id % 7) AS g", "xxhash64(id) AS v", "id % 5 AS amount"
    )
    default_df, fixed_df = (
        running_totals(df, ["g"], ["v"], {"sum": "amount"}, n_partitions)
        for n_partitions in (None, 20)
    )
    assert get_executed_plan(fixed_df).count("Exchange") == get_executed_plan(
        default_df
    ).count("Exchange")
    assert fixed_df.rdd.getNumPartitions() == 20
    assert_same_table(fixed_df.toArrow(), default_df.toArrow())


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], [("1", 0, 0, None, None, None), ("it's.odd", 0, 0, None, None, None)]),
        (
            [(1, 0, -0.0, 7), (1, 0, -0.0, 7), (None, 1, NAN, 7), (2, 1, None, None)]
            + [(3, None, 0.0, None), (None, None, INF, None)],
            [("1", 3, 0, 0.25, 1.0, None), ("it's.odd", 2, 2, 0.5, 0.0, 0.5)],
        ),
    ],
)
def test_drift_handles_special_column_names_null_ids_and_duplicate_rows(
    spark, table, tmp_path, rows, expected
):
    applications = table(
        "sk_id_curr bigint, target bigint, `it's.odd` double, `1` int", rows
    )
    applications.write.parquet(str(tmp_path / "applications.parquet"))
    assert (
        collect_tuples(overview.train_test_drift(spark, str(tmp_path)), "column_name")
        == expected
    )
