from __future__ import annotations

import pytest

from creditloom.operators import column_stats, columns
from creditloom.operators.cleaning import fill_constant, impute_mean, nans_to_nulls
from tests.support import INF, NAN, collect_tuples


@pytest.fixture
def mixed(table):
    return table(
        "id int, x float, n bigint, t string",
        [(1, NAN, None, None), (2, 1.5, 7, ""), (3, -INF, 7, "NA")],
    )


def test_selects_columns_by_type(mixed):
    assert columns.text_columns(mixed) == ["t"]
    assert columns.numeric_columns(mixed, exclude=["id"]) == ["x", "n"]


def test_with_expressions_preserves_column_order_and_uses_original_values(table):
    result_df = columns.with_expressions(
        table("a int, b int", [(1, 2)]), {"c": "a + b", "a": "b", "b": "a"}
    )
    assert result_df.first().asDict() == {"a": 2, "b": 1, "c": 3}
    assert result_df.columns == ["a", "b", "c"]


def test_union_matches_columns_by_name_and_keeps_duplicates(table):
    union_df = columns.union_tables(
        [table("a int, b int", [(1, 2), (1, 2)]), table("b int", [(3,)])]
    )
    assert collect_tuples(union_df, "b") == [(1, 2), (1, 2), (None, 3)]


def test_melt_keeps_nulls_and_handles_empty_column_list(mixed):
    assert collect_tuples(columns.melt(mixed, ["n"], ["id"]), "id") == [
        (1, "n", None),
        (2, "n", 7),
        (3, "n", 7),
    ]
    assert columns.melt(mixed, [], ["id"]).count() == 0


def test_pack_columns_puts_map_at_position_of_first_source_column(mixed):
    packed_df = columns.pack_columns(
        nans_to_nulls(mixed), {"numbers": ["x", "n"], "nothing": []}
    )
    assert packed_df.columns == ["id", "numbers", "t", "nothing"]
    assert collect_tuples(packed_df, "id")[0] == (1, {"x": None, "n": None}, None, {})


def test_fill_constant_replaces_nan_and_preserves_strings_and_dtypes(mixed):
    filled_df = fill_constant(mixed, -999)
    assert filled_df.dtypes == mixed.dtypes
    assert collect_tuples(filled_df, "id") == [
        (1, -999, -999, None),
        (2, 1.5, 7, ""),
        (3, -INF, 7, "NA"),
    ]
    assert fill_constant(mixed, -999, exclude=["n"]).orderBy("id").first().n is None


def test_impute_mean_fills_null_and_nan(table):
    df = table("id int, x double", [(1, 1.0), (2, None), (3, NAN), (4, 4.0)])
    assert collect_tuples(impute_mean(df, "x"), "id") == [
        (1, 1),
        (2, 2.5),
        (3, 2.5),
        (4, 4),
    ]
    assert collect_tuples(impute_mean(df.where("id = 2"), "x")) == [(2, None)]


def test_count_nulls_includes_nan_but_not_empty_strings(mixed):
    assert collect_tuples(column_stats.count_nulls(mixed), "column_no") == [
        ("id", 0, "int", 3, 0),
        ("x", 1, "float", 2, 1),
        ("n", 2, "bigint", 2, 1),
        ("t", 3, "string", 2, 1),
    ]


def test_value_counts_break_ties_by_value_with_null_last(table, as_if_large):
    df = table("v int", [(value,) for value in (5, 5, 5, 5, None, None, 2, 2, 1, 1)])
    expected = [(1, 5, 4, 0.4), (2, 1, 2, 0.2), (3, 2, 2, 0.2), (4, None, 2, 0.2)]
    assert collect_tuples(column_stats.value_counts(df, "v"), "rank_no") == expected
