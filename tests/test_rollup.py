from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from creditloom.operators.rollup import (
    ALL_ROWS,
    Rollup,
    aggregate_by_spec,
    pivot_counts,
)
from tests.support import INF, NAN, assert_same_table, get_executed_plan, collect_tuples

MERGEABLE_FUNCTIONS = ["count", "min", "max", "sum", "mean"]
ALL_FUNCTIONS = [*MERGEABLE_FUNCTIONS, "nunique"]
SCOPES = {"all_": ALL_ROWS, "recent_": "month >= -1 OR month IS NULL"}

histories = st.lists(
    st.tuples(
        st.none() | st.integers(0, 5),
        st.none() | st.integers(-3, 0),
        st.sampled_from([None, NAN, INF, -INF, 0.0, -0.0, 1.0, -2.5, 1000.0]),
    ),
    min_size=12,
    max_size=40,
)


@settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(histories)
def test_single_pass_rollup_matches_pandas_filter_groupby_join(table, rows):
    pdf = pd.DataFrame(rows, columns=["id", "month", "x"], dtype=float)
    all_aggs = pdf.groupby("id")["x"].agg(ALL_FUNCTIONS).add_prefix("all_x_")
    recent_aggs = (
        pdf[~(pdf.month < -1)]
        .groupby("id")["x"]
        .agg(ALL_FUNCTIONS)
        .add_prefix("recent_x_")
    )
    expected_pdf = all_aggs.join(recent_aggs).reset_index()

    actual_df = Rollup({"x": ALL_FUNCTIONS}, SCOPES).apply(
        table("id int, month int, x float", rows), "id"
    )
    assert actual_df.columns == list(expected_pdf.columns)
    np.testing.assert_allclose(
        np.array(collect_tuples(actual_df, "id"), dtype=float).reshape(
            expected_pdf.shape
        ),
        expected_pdf.to_numpy(),
    )


def test_distinguishes_all_missing_values_from_empty_scope(table):
    df = table("id int, month int, x double", [(1, 0, None), (1, 0, NAN), (2, -9, 4.0)])
    actual_df = Rollup({"x": ALL_FUNCTIONS}, {"recent_": "month >= -1"}).apply(df, "id")
    assert collect_tuples(actual_df, "id") == [
        (1, 0, None, None, 0, None, 0),
        (2, None, None, None, None, None, None),
    ]


def test_by_scope_omits_empty_scopes(table):
    df = table(
        "id int, month int, x double", [(1, 0, None), (1, -9, 2.0), (2, -9, 4.0)]
    )
    actual_df = Rollup({"x": ["max"]}, SCOPES).by_scope(
        df, "id", "period", ["all", "recent"]
    )
    assert actual_df.columns == ["id", "period", "x_max"]
    assert collect_tuples(actual_df, "id", "period") == [
        (1, "all", 2),
        (1, "recent", None),
        (2, "all", 4),
    ]


def test_aggregates_propagate_infinity_and_return_null_for_nan(table):
    df = table("id int, x double", [(1, 1.0), (1, INF), (2, INF), (2, -INF)])
    actual_df = aggregate_by_spec(df, "id", "", {"x": ["min", "max", "sum", "mean"]})
    assert collect_tuples(actual_df, "id") == [
        (1, 1, INF, INF, INF),
        (2, -INF, INF, None, None),
    ]


def test_widens_numeric_types_and_aggregates_strings(table):
    df = table(
        "k string, s smallint, f float, t string",
        [("a", 1, 0.5, "x"), ("a", 2, 1.5, "x")],
    )
    measures = {"s": ["max", "sum"], "f": ["max"], "t.1": ["nunique", "min"]}
    actual_df = aggregate_by_spec(df.withColumnRenamed("t", "t.1"), "k", "p_", measures)
    assert [data_type for _, data_type in actual_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "double",
        "bigint",
        "string",
    ]
    assert collect_tuples(actual_df) == [("a", 2, 3, 1.5, 1, "x")]


def test_merged_partial_aggregates_match_direct_rollup(table):
    rows = [
        (n % 7, n % 7 // 3, -(n % 4), None if n % 5 == 0 else float(n))
        for n in range(60)
    ] + [(9, 5, -8, None)]
    history_df = table("loan int, id int, month int, x double", rows)
    rollup = Rollup({"x": MERGEABLE_FUNCTIONS}, SCOPES)
    partials_df = rollup.partials(history_df, "loan").join(
        history_df.select("loan", "id").distinct(), "loan"
    )
    assert_same_table(
        rollup.merge(partials_df, "id").toArrow(),
        rollup.apply(history_df, "id").toArrow(),
    )


def test_all_scopes_share_one_scan_and_one_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id % 9 AS key", "-id % 4 AS month", "double(id) AS x"
    )
    plan = get_executed_plan(
        Rollup({"x": MERGEABLE_FUNCTIONS}, SCOPES).apply(df, "key")
    )
    assert (plan.count("Range ("), plan.count("Exchange")) == (1, 1)


def test_rejects_unsupported_and_non_mergeable_aggregations(table):
    with pytest.raises(ValueError, match="median"):
        Rollup({"x": ["median"]}, SCOPES)
    with pytest.raises(ValueError, match="cannot be merged"):
        Rollup({"x": ["nunique"]}, SCOPES).partials(
            table("id int, month int, x int", []), "id"
        )


def test_pivot_zero_fills_absent_values_and_optionally_counts_others(table):
    df = table(
        "id int, state string",
        [(1, "yes"), (1, "yes"), (1, "Yes"), (2, None), (None, "yes")],
    )
    pivot_values = {"n_yes": "yes", "n_no": "no"}
    assert collect_tuples(pivot_counts(df, "id", "state", pivot_values)) == [(1, 2, 0)]
    assert collect_tuples(
        pivot_counts(df, "id", "state", pivot_values, other="n_other"), "id"
    ) == [(1, 2, 0, 1), (2, 0, 0, 1)]
