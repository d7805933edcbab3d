"""Tests that sketch-based profiling stays within its documented error bounds relative to exact results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from creditloom.catalog import load_equivalent_sql
from creditloom.operators import sketches
from creditloom.plans.profiling import estimates
from creditloom.sources.schemas import SOURCE_TABLES
from tests.support import collect_by_key, query_duckdb


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def finite_values(column: pa.ChunkedArray) -> np.ndarray:
    values = column.cast(pa.float64()).to_numpy()
    return values[np.isfinite(values)]


def assert_is_quantile(estimate: float, probability: float, values: np.ndarray) -> None:
    rank_tolerance = 0.0001 * len(values) + 1
    assert estimate in values
    assert (values < estimate).sum() <= probability * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= probability * len(values) - rank_tolerance


def test_history_quantiles(spark, data):
    rows_by_key = {
        row[:3]: row
        for row in estimates.approx_history_quantiles(spark, data).collect()
    }
    for table_name in estimates.TABLES_WITH_AMOUNTS:
        amounts = query_duckdb(data, f"SELECT COLUMNS('^amt_') FROM {table_name}")
        for column in amounts.column_names:
            values = finite_values(amounts[column])
            for percentile in estimates.PERCENTILES:
                row = rows_by_key.pop((table_name, column, percentile))
                assert row.n == len(values)
                assert_is_quantile(row.estimate, percentile / 100, values)
    assert not rows_by_key


def test_distinct_counts(spark, data):
    rows_by_key = {
        row[:2]: row for row in estimates.approx_distinct_counts(spark, data).collect()
    }
    for table_name in SOURCE_TABLES:
        for column, raw_values in (
            query_duckdb(data, f"FROM {table_name}").to_pydict().items()
        ):
            values = [
                value for value in raw_values if value is not None and value == value
            ]
            row = rows_by_key.pop((table_name, column))
            assert row.n_filled == len(values)
            assert row.n_distinct <= row.n_filled
            assert row.n_distinct == pytest.approx(len(set(values)), rel=0.03)
    assert not rows_by_key


def test_distinct_counts_of_high_cardinality_column(spark):
    counts = collect_by_key(
        sketches.distinct_counts(
            spark.range(2_000_000).selectExpr("id % 700000 / 7 AS x")
        ),
        "column_name",
    )
    assert counts["x"]["n_distinct"] == pytest.approx(700_000, rel=0.03)


def test_payment_box_plot_stats(spark, data):
    box_stats = estimates.approx_payment_box_by_target(spark, data).collect()
    assert sorted(box[:2] for box in box_stats) == [
        (name, y) for name in ("amt_payment", "days_late") for y in (0, 1)
    ]
    payments_sql = f"({load_equivalent_sql('payment_lateness')}) JOIN application_train USING (sk_id_curr)"
    for box in box_stats:
        values = finite_values(
            query_duckdb(
                data,
                f"SELECT {box.measure} FROM {payments_sql} WHERE target = {box.target}",
            )[0]
        )
        assert box.n == len(values)
        for estimate, probability in (
            (box.q1, 0.25),
            (box.median, 0.5),
            (box.q3, 0.75),
        ):
            assert_is_quantile(estimate, probability, values)
        max_whisker_length = 1.5 * (box.q3 - box.q1)
        inliers = values[
            (values >= box.q1 - max_whisker_length)
            & (values <= box.q3 + max_whisker_length)
        ]
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())
        assert box.n_outliers == len(values) - len(inliers)


def test_payment_density(spark, data):
    approximate = (
        estimates.approx_payment_density(spark, data).toArrow().sort_by("point_no")
    )
    exact = query_duckdb(data, load_equivalent_sql("exact_payment_density")).sort_by(
        "point_no"
    )
    for name in ("point_no", "x", "bandwidth", "n"):
        np.testing.assert_allclose(approximate[name], exact[name], rtol=1e-9)
    peak_density = max(exact["density"].to_pylist())
    np.testing.assert_allclose(
        approximate["density"], exact["density"], rtol=0, atol=0.001 * peak_density
    )


def test_empty_tables(spark, empty_data):
    assert estimates.approx_history_quantiles(spark, empty_data).count() == 0
    assert estimates.approx_payment_box_by_target(spark, empty_data).count() == 0
    assert estimates.approx_payment_density(spark, empty_data).count() == 0
    assert {
        row[2:] for row in estimates.approx_distinct_counts(spark, empty_data).collect()
    } == {(0, 0)}
    assert [
        row[1:]
        for row in estimates.approx_matrix_feature_auc(spark, empty_data).collect()
    ] == [(0, 0, None)] * 430
