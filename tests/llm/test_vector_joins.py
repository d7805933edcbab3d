"""Tests for top-k search and embedding deduplication, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

import numpy as np
import pytest

from creditloom.llm import embedding_duplicates, jobs, nearest_neighbours
from creditloom.llm.embedding_duplicates import (
    find_duplicate_components,
    near_intervals,
    compute_principal_axes,
)
from creditloom.llm.nearest_neighbours import top_k_inner_products
from tests.llm.test_components import brute_force_components
from tests.support import INF, NAN, assert_matches_sql, collect_tuples


def make_clustered_vectors(n_rows, n_clusters, noise_std, dimension=6):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, dimension))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(n_clusters, size=n_rows)] + noise_std * rng.normal(
        size=(n_rows, dimension)
    )


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            candidate_id
            for candidate_id in np.argsort(-scores, kind="stable")
            if candidate_id != query_id
        ][:k]
        rows += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    return rows


def assert_components_match_brute_force(table, vectors, min_cosine, **options):
    ids = range(len(vectors))
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = [
        np.flatnonzero((normalized @ vector >= min_cosine) & (labels == label))
        for vector, label in zip(normalized, labels)
    ]
    component_ids = brute_force_components(
        ids,
        [
            (a, b)
            for a, neighbour_ids in enumerate(neighbours)
            for b in neighbour_ids
            if a < b
        ],
    )

    df = table(
        "vec_id long, embedding array<float>, label int",
        zip(ids, vectors.tolist(), labels),
    )
    result_df = find_duplicate_components(df, min_cosine, **options)
    assert collect_tuples(result_df, "vec_id") == [
        (n, len(neighbours[n]) - 1, component_ids[n], n == component_ids[n])
        for n in ids
    ]


@pytest.mark.parametrize("name", ["quantised_neighbours", "similar_embeddings"])
def test_jobs_match_equivalent_sql(spark, medium_data, name):
    assert_matches_sql(getattr(jobs, name)(spark, medium_data), medium_data, name)


@pytest.mark.usefixtures("as_if_large")
def test_top_k_handles_varying_norms_ties_and_skewed_duplicates(table):
    vectors = np.floor(
        make_clustered_vectors(900, 12, 0.3) * np.linspace(1, 9, 900)[:, None]
    ).astype(int)
    vectors[::3], vectors[10] = vectors[897], 0
    df = table("vec_id long, embedding array<int>", enumerate(vectors.tolist()))
    result_df = top_k_inner_products(df.where("vec_id % 5 = 0"), df, 4, block_rows=50)
    assert collect_tuples(result_df, "query_id", "rank") == brute_force_top_k(
        vectors, range(0, 900, 5), 4
    )


def test_top_k_replicates_clustered_candidates_only_to_nearby_groups(
    table, monkeypatch
):
    captured_dfs = []
    original_map_groups = nearest_neighbours.map_groups
    monkeypatch.setattr(
        nearest_neighbours,
        "map_groups",
        lambda df, *args: captured_dfs.append(df) or original_map_groups(df, *args),
    )
    vectors = make_clustered_vectors(4000, 10, 0.01)
    vectors = np.rint(
        1e5 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(int)
    df = table("vec_id long, embedding array<long>", enumerate(vectors.tolist()))
    result_df = top_k_inner_products(df.where("vec_id % 4 = 0"), df, 3, block_rows=128)
    assert collect_tuples(result_df, "query_id", "rank") == brute_force_top_k(
        vectors, range(0, 4000, 4), 3
    )
    n_groups, n_candidate_rows = (
        captured_dfs[0]
        .selectExpr("count(DISTINCT group)", "count_if(NOT is_query)")
        .first()
    )
    assert n_groups >= 8 and n_candidate_rows < 0.4 * n_groups * 4000


def test_top_k_handles_edge_case_rows(table):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, []), (None, [9.0, 9.0])]
    rows += [(4, None), (5, [None, 1.0]), (6, [NAN, 1.0]), (7, [-INF, 1.0])]
    df = table(
        "vec_id int, embedding array<float>, rank int, id int",
        [(*row, 0, None) for row in rows],
    )
    assert collect_tuples(top_k_inner_products(df, df, 5), "query_id", "rank") == [
        *((1, 1, 2, 3), (1, 2, 3, 0)),
        *((2, 1, 1, 3), (2, 2, 3, 0)),
        *((3, 1, 1, 0), (3, 2, 2, 0)),
    ]
    assert top_k_inner_products(df, df.limit(0), 5).isEmpty()
    assert top_k_inner_products(df.limit(0), df, 5).isEmpty()


@pytest.mark.parametrize(
    ("size", "scores"),
    [(2**30, [2**60 + 2, 2**60 + 1]), (2**40, [2**63 - 1, 2**63 - 1])],
)
def test_integer_scores_are_exact_up_to_64_bits(table, size, scores):
    df = table("vec_id long, embedding array<long>", [(1, [size, 1]), (2, [size, 2])])
    result_df = top_k_inner_products(
        df.where("vec_id = 1"), df, 2, exclude_own_id=False
    )
    assert [row.score for row in result_df.orderBy("rank").collect()] == scores


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("n_rows", "block_rows"), [(700, 9), (9000, 400)])
def test_components_handle_transitive_matches_exact_duplicates_and_label_skew(
    table, n_rows, block_rows
):
    vectors = (
        make_clustered_vectors(n_rows, n_rows // 20, 0.08)
        .astype(np.float32)
        .astype(float)
    )
    vectors[:240:3] = vectors[1]
    assert_components_match_brute_force(table, vectors, 0.985, block_rows=block_rows)


@pytest.mark.usefixtures("as_if_large")
def test_large_dense_cluster_is_linked_in_bulk_without_pairwise_comparison(
    table, monkeypatch
):
    captured_dfs = []

    def spy_near_intervals(*args):
        captured_dfs.append(near_intervals(*args))
        return captured_dfs[0]

    monkeypatch.setattr(embedding_duplicates, "near_intervals", spy_near_intervals)
    vectors = (
        make_clustered_vectors(1500, 1, np.tile([0.01, 0.08, 2.0], 500)[:, None], 16)
        .astype(np.float32)
        .astype(float)
    )
    vectors[:60:3] = vectors[3]
    assert_components_match_brute_force(table, vectors, 0.93, n_axes=3, block_rows=3)
    fully_linked_df = captured_dfs[0].where("all_linked AND label = 0")
    n_pairs, max_width = fully_linked_df.selectExpr(
        "sum(if(a = b, 1, 2) * copies_a * copies_b)", "max(width)"
    ).first()
    n_dense_rows = sum(i % 7 != 0 for i in range(0, 1500, 3))
    assert n_pairs > 0.8 * n_dense_rows**2 and max_width > 1


def test_distant_blocks_and_intervals_are_pruned(spark):
    bounding_boxes = spark.range(1500).selectExpr(
        "0 label", "id block", "array(double(id)) low", "array(id + 0.5D) high"
    )
    bounding_boxes = bounding_boxes.selectExpr(
        "*", "1D off_axes", "1L copies", "block root"
    )
    pairs = near_intervals(bounding_boxes, n_axes=1, epsilon=0.6).select("a", "b")
    assert collect_tuples(pairs, "a", "b") == [
        (a, b) for a in range(1500) for b in (a, a + 1) if b < 1500
    ]
    collinear_points = np.arange(4096.0)[:, None]
    assert (
        len(
            list(
                embedding_duplicates._find_candidate_leaf_pairs(
                    collinear_points, range(4096), range(4096), 1.5
                )
            )
        )
        == 16 + 15
    )


def test_first_principal_axis_is_direction_of_max_variance(table):
    df = table("vector array<double>", [([0.0, 10.0, z],) for z in (-1.0, 0.0, 1.0)])
    assert np.abs(compute_principal_axes(df, 3, 1)).ravel() == pytest.approx(
        [0, 0, 1], abs=1e-9
    )


def test_components_handle_edge_case_rows(table):
    duplicates = [
        (1, [1e-200, 0.0], "a"),
        (2, [1e200], "a"),
        (2, [1e200], "a"),
        (3, [2.0, -0.0], "a"),
    ]
    singletons = [
        (4, [2.0, 0.0], "b"),
        (5, [2.0], None),
        (6, [2.0], None),
        (7, None, "a"),
        (8, [], "a"),
        (9, [0.0], "a"),
    ]
    singletons += [
        (10, [0.0], "a"),
        (11, [1.0, None], "a"),
        (12, [NAN], "a"),
        (13, [INF], "a"),
        (14, [-1.0], "a"),
    ]
    rows = [(*row, "x", None) for row in [*duplicates, *singletons, (None, [1.0], "a")]]
    df = table(
        "vec_id long, embedding array<double>, label string, kept string, digest int",
        rows,
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in singletons),
    ]
    assert collect_tuples(find_duplicate_components(df, 0.93), "vec_id") == expected
    assert find_duplicate_components(df.limit(0), 0.93).isEmpty()
