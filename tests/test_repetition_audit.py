"""Tests for counting duplicate and conflicting rows: edge-case values, hot keys and shuffle counts."""

from __future__ import annotations

import pytest

from creditloom.operators import audits
from creditloom.operators.audits import audit_duplicates
from creditloom.plans.profiling.audits import GRAINS, repeated_rows_audit
from tests.support import INF, NAN, get_executed_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "loan bigint, version float, `paid.sum` float, place string"
EDGE_CASE_ROWS = [
    *[(1, 0.0, 0.0, "a"), (1, -0.0, -0.0, "a"), (1, 0.0, -0.0, "a")],
    *[(2, NAN, None, None), (2, None, NAN, None)],
    *[(None, None, 1.0, text) for text in ("a", "a", "A", "a ", "", None, "")],
    *[(3, 1.0, -0.0, "b"), (3, 1.0, 0.0, "a"), (3, 1.0, 0.0, "b"), (3, 1.0, -0.0, "a")],
    (3, INF, INF, "a"),
]


def test_history_table_without_hot_keys_is_shuffled_once(spark, tiny_data):
    plan = get_executed_plan(repeated_rows_audit(spark, tiny_data))
    assert plan.count("Exchange hashpartitioning") == len(GRAINS)
    assert "Broadcast" not in plan


@pytest.mark.parametrize("fewest_hot_rows", [1, 2, 4, 100])
def test_edge_case_counts_are_independent_of_hot_key_threshold(
    table, monkeypatch, fewest_hot_rows
):
    monkeypatch.setattr(audits, "_FEWEST_HOT_ROWS", fewest_hot_rows)
    assert collect_tuples(
        audit_duplicates(table(SCHEMA, EDGE_CASE_ROWS), ["loan", "version"])
    ) == [(17, 10, 5, 2)]


def test_handles_empty_and_key_only_tables(table):
    assert collect_tuples(audit_duplicates(table(SCHEMA, []), ["loan", "version"])) == [
        (0, 0, 0, 0)
    ]
    assert collect_tuples(
        audit_duplicates(table(SCHEMA, EDGE_CASE_ROWS).select("loan"), ["loan"])
    ) == [(17, 4, 4, 0)]


def test_hot_key_rows_are_not_sorted_in_a_single_task(spark, monkeypatch):
    original_count_by_sorting = audits._count_by_sorting
    sorted_row_counts = []

    def spy_count_by_sorting(df, keys):
        sorted_row_counts.extend(
            df.selectExpr("count_if(loan < 0)", "count(*)").first()
        )
        return original_count_by_sorting(df, keys)

    monkeypatch.setattr(audits, "_count_by_sorting", spy_count_by_sorting)
    # Two equally hot keys: loan -1 has only exact duplicates, and loan -2 has only distinct rows.
    df = spark.range(100_000).selectExpr(
        "if(id % 5 < 2, -1 - id % 5, id) AS loan", "if(id % 5 = 0, 0, id) AS paid"
    )
    assert collect_tuples(audit_duplicates(df, ["loan"])) == [
        (100_000, 80_001, 60_002, 1)
    ]
    assert sorted_row_counts[0] == 0 and sorted_row_counts[1] > 59_000
