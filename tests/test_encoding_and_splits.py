from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import pandas as pd
import pytest

from creditloom.operators.encoding import build_dictionary, encode_text
from creditloom.operators.splits import (
    build_fold_expr,
    build_holdout_expr,
    split_labelled_unlabelled,
)
from creditloom.plans.features.model_inputs import holdout_split, kfold_assign
from creditloom.sources.workspace import materialize
from tests.support import query_duckdb, collect_tuples


def collect_assignments(df, split_expr):
    return dict(collect_tuples(df.selectExpr("id", split_expr)))


def test_codes_are_assigned_in_order_of_first_appearance(table):
    df = table(
        "id int, t string",
        [(6, "b"), (5, "c"), (4, "a"), (3, "a"), (2, None), (1, "b")],
    )
    encoded_df = encode_text(df, build_dictionary(df, "id"), "id")
    assert [code for _, code in collect_tuples(encoded_df, "id")] == [0, -1, 1, 1, 2, 0]


def test_dictionary_orders_rows_flagged_last_after_other_rows(table):
    df = table(
        "id int, new boolean, t string",
        [(1, True, "x"), (2, True, "y"), (8, False, "z"), (9, False, "y")],
    )
    dictionary = build_dictionary(df, "id", last="new")
    assert collect_tuples(dictionary, "code") == [
        ("t", "z", 0, 8, 1),
        ("t", "y", 1, 9, 2),
        ("t", "x", 2, 1, 1),
    ]


def test_unseen_values_are_counted_per_column(table):
    dictionary = build_dictionary(
        table("id int, s string, t string", [(1, "a", "")]), "id"
    )
    new_df = table(
        "id int, s string, t string", [(1, "a", ""), (2, "", "a"), (3, None, "A")]
    )
    assert collect_tuples(encode_text(new_df, dictionary, "id", "unseen"), "id") == [
        (1, 0, 0, 0),
        (2, -1, -1, 2),
        (3, -1, -1, 1),
    ]


def test_encoding_without_broadcast_matches_pandas_factorize(spark, as_if_large):
    text_expr = (
        "CASE id % 3 WHEN 0 THEN 'common' WHEN 1 THEN string(hash(id) % 4000) END"
    )
    df = spark.range(20_000).selectExpr("id", f"{text_expr} AS t")
    encoded_df = encode_text(
        df, materialize(build_dictionary(df, "id"), "dictionary"), "id"
    )
    expected, _ = pd.factorize(
        pd.Series([value for _, value in collect_tuples(df, "id")])
    )
    assert [code for _, code in collect_tuples(encoded_df, "id")] == expected.tolist()


def test_encoding_is_noop_without_string_columns(table):
    df = table("id int, x double", [(1, 2.0)])
    assert collect_tuples(encode_text(df, build_dictionary(df, "id"), "id")) == [
        (1, 2.0)
    ]


@pytest.mark.parametrize("missing", [None, -999])
def test_split_drops_label_column_from_unlabelled_rows(table, missing):
    labelled_df, unlabelled_df = split_labelled_unlabelled(
        table("id int, y int", [(1, 0), (2, 1), (3, missing)]), "y", missing
    )
    assert (collect_tuples(labelled_df, "id"), collect_tuples(unlabelled_df)) == (
        [(1, 0), (2, 1)],
        [(3,)],
    )


@pytest.mark.parametrize("n", [0, 1, 3, 10, 11, 200_003])
def test_holdout_and_folds_have_exact_sizes(spark, n):
    df = spark.range(n)
    assignments_df = df.selectExpr(
        f"{build_holdout_expr(df, 'id')} AS split",
        f"{build_fold_expr(df, 'id')} AS fold",
    )
    assert assignments_df.where("split = 'valid'").count() == -(-3 * n // 10)
    fold_sizes = Counter(dict(collect_tuples(assignments_df.groupBy("fold").count())))
    assert [fold_sizes[fold] for fold in range(5)] == [
        n // 5 + (fold < n % 5) for fold in range(5)
    ]


def test_fold_assignment_depends_only_on_seed_and_keys(spark):
    df = spark.range(500, numPartitions=1)
    shuffled_df = df.repartition(7).sortWithinPartitions("id", ascending=False)
    assert collect_assignments(df, build_fold_expr(df, "id")) == collect_assignments(
        shuffled_df, build_fold_expr(shuffled_df, "id")
    )
    assert collect_assignments(df, build_fold_expr(df, "id")) != collect_assignments(
        df, build_fold_expr(df, "id", seed=1)
    )


def test_invalid_split_parameters_raise(spark):
    with pytest.raises(ValueError, match="two folds"):
        build_fold_expr(spark.range(5), "id", n_folds=1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        build_holdout_expr(spark.range(5), "id", valid_share=30)


def test_holdout_split_is_independent_of_id_order(spark, small_data):
    rows = collect_tuples(holdout_split(spark, small_data), "sk_id_curr")
    source_rows = query_duckdb(
        small_data, "SELECT sk_id_curr, target FROM application_train ORDER BY 1"
    ).to_pylist()
    assert [row[:2] for row in rows] == [tuple(row.values()) for row in source_rows]
    lower_half = [split for _, _, split in rows[: len(rows) // 2]]
    assert abs(lower_half.count("valid") - 0.3 * len(lower_half)) <= 2 * math.sqrt(
        len(lower_half)
    )


def test_folds_are_neither_contiguous_nor_round_robin(spark, small_data):
    folds = [
        fold
        for _, _, fold in collect_tuples(kfold_assign(spark, small_data), "sk_id_curr")
    ]
    assert (
        0.14
        <= sum(left == right for left, right in pairwise(folds)) / (len(folds) - 1)
        <= 0.26
    )
