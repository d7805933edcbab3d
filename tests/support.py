"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditloom.catalog import load_equivalent_sql

NAN = float("nan")
INF = float("inf")

# Disable auto-broadcast joins and AQE partition coalescing so small inputs get the same query plans as large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def query_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def collect_by_key(df: DataFrame, key: str) -> dict[Any, dict[str, Any]]:
    rows = df.collect()
    rows_by_key = {row[key]: row.asDict() for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair. Return None if either class is absent."""
    labels = np.array(list(labels))
    scores = np.array(list(scores), dtype=float)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    return (
        float(np.mean((positives > negatives) + (positives == negatives) / 2))
        if positives.size and negatives.size
        else None
    )


def assert_negative_correlation_with_external_score(data_dir, scores):
    external_scores = query_duckdb(
        data_dir,
        "SELECT sk_id_curr, ext_source_2 FROM application_test WHERE isfinite(ext_source_2)",
    )
    assert (
        np.corrcoef(
            [scores[key]["score"] for key in external_scores[0].to_pylist()],
            external_scores[1],
        )[0, 1]
        < 0
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, name: str) -> None:
    assert_same_table(
        result_df.toArrow(), query_duckdb(data_dir, load_equivalent_sql(name))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"row {list(expected_row.values())[:4]} differs in {mismatches}"


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        "map" if pa.types.is_map(data_type) else str(data_type).removeprefix("large_")
    )


def _sorted_rows(table: pa.Table) -> Sequence[dict[str, Any]]:
    """Return rows with map columns flattened, sorted by non-float columns first and then by float columns."""
    map_columns = [field.name for field in table.schema if pa.types.is_map(field.type)]
    sort_fields = [field for field in table.schema if field.name not in map_columns]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    rows = table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()
    for row in rows:
        for name in map_columns:
            row.update({f"{name}.{key}": value for key, value in row.pop(name)})
    return rows


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected
