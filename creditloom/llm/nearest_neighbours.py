"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells (Lu et al., 2012).

Vectors are first mapped onto a unit sphere where a larger inner product means a smaller distance, so that candidates
can be pruned with the triangle inequality. Scores are always computed from the original vectors.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, row_number
from pyspark.sql.types import IntegralType

from creditloom.llm.arrays import lengths_to_offsets, to_list_array
from creditloom.llm.rows import bounded_sample, get_column_type
from creditloom.llm.tasks import ColumnBatch, map_batches, map_groups
from creditloom.llm.vectors import is_finite, to_matrix, normalize_rows
from creditloom.operators.columns import to_aliased_columns, create_small_df
from creditloom.sources.workspace import materialize

# Distances on the unit sphere are accurate to about 1e-8, so every bound is padded by a much larger margin.
_TOLERANCE = 1e-6
# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 1 << 21


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    max_pivots: int = 1024,
    block_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` candidates per query (all, if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries and candidates are assigned to the nearest of a sample of pivots. Per-cell statistics bound the search
    radius of each query cell, and a candidate is replicated only to the cell groups within that bound. Large groups are
    split on both sides, so each task handles about ``block_rows`` queries and as many candidates, regardless of skew.

    Ids must be integers, and ties are broken by the smaller id. Integer vectors produce exact integer scores, clamped
    to the int64 range; other types produce doubles. A row is dropped if its id or vector is NULL, or if any component
    is NULL or non-finite. Short and empty vectors are zero-padded. Duplicate ids are resolved by keeping the smallest
    vector. If either input is empty, no rows are returned. Other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.select(vector_column).schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    query_df, candidate_df = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, candidates)
    )
    schema = f"query_id long, vec_id long, score {score_type}"

    index = _build_pivot_index(query_df, candidate_df, max_pivots)
    if index is None:
        local_top_k = create_small_df(candidate_df.sparkSession, [], schema)
    else:
        tiles = _build_tiles(
            query_df, candidate_df, index, k + exclude_own_id, block_rows
        )
        search = functools.partial(
            _search_tile, k=k, exclude_own_id=exclude_own_id, dimension=index.dimension
        )
        local_top_k = map_groups(tiles, ["group", "part", "shard"], search, schema)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = local_top_k.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(col("rank") <= k)


@dataclass(frozen=True)
class _PivotIndex:
    """Pivots on the unit sphere. Candidates are scaled by the maximum norm and given an extra coordinate to reach norm 1."""

    dimension: int
    longest: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        matrix = to_matrix(vectors, self.dimension + 1)
        if are_queries:
            return normalize_rows(matrix)
        matrix /= self.longest
        matrix[:, -1] = np.sqrt(np.maximum(1 - np.square(matrix).sum(axis=1), 0))
        return matrix

    def distances(self, points: np.ndarray) -> np.ndarray:
        squared_distances = points @ (-2 * self.pivots.T)
        squared_distances += np.square(points).sum(axis=1, keepdims=True) + 1
        return np.sqrt(
            np.maximum(squared_distances, 0, out=squared_distances),
            out=squared_distances,
        )


def _prepare_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector_df = table.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    valid_df = vector_df.where(col("id").isNotNull() & is_finite("vector"))
    return materialize(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _build_pivot_index(
    query_df: DataFrame, candidate_df: DataFrame, max_pivots: int
) -> _PivotIndex | None:
    norm_expr = "aggregate(vector, 0D, (so_far, x) -> hypot(so_far, x))"
    n_candidates, candidate_dim, max_norm = candidate_df.selectExpr(
        "count(*)", "max(size(vector))", f"max({norm_expr})"
    ).first()
    n_queries, query_dim = query_df.selectExpr("count(*)", "max(size(vector))").first()
    if not n_candidates or not n_queries:
        return None
    index = _PivotIndex(max(candidate_dim, query_dim), max_norm or 1.0)
    sample = bounded_sample(
        candidate_df, "id", n_candidates, min(max_pivots, math.isqrt(n_candidates))
    ).toArrow()
    return replace(
        index, pivots=index.lift(sample["vector"].combine_chunks(), are_queries=False)
    )


def _assign_to_cells(
    rows: DataFrame, index: _PivotIndex, are_queries: bool
) -> DataFrame:
    """Return each row's nearest pivot and its distance to that pivot. Only queries keep their id and vector."""
    passthrough = (
        {"id": "long", "vector": get_column_type(rows, "vector")} if are_queries else {}
    )

    def assign_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        distances = index.distances(index.lift(batch["vector"], are_queries))
        yield {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)} | {
            name: batch[name] for name in passthrough
        }

    schema = ", ".join(
        ["cell long, distance double", *map(" ".join, passthrough.items())]
    )
    return materialize(map_batches(rows, assign_batch, schema), "cells")


def _build_tiles(
    query_df: DataFrame,
    candidate_df: DataFrame,
    index: _PivotIndex,
    n_neighbours: int,
    block_rows: int,
) -> DataFrame:
    """Replicate queries and candidates into tiles keyed by (cell group, query part, candidate shard)."""
    query_df = _assign_to_cells(query_df, index, are_queries=True)
    candidate_cells = _assign_to_cells(candidate_df, index, are_queries=False)
    n_queries, query_radius = _compute_cell_stats(query_df, index)
    n_candidates, candidate_radius = _compute_cell_stats(candidate_cells, index)
    pivot_distances = index.distances(index.pivots)
    # Enough candidates lie within d of a pivot, hence within d + r of each query in its cell of radius r.
    # By the triangle inequality, no top-k neighbour is more than d + 2r from the pivot.
    search_radius = (
        _knn_distance_bound(candidate_cells, pivot_distances, n_neighbours)
        + 2 * query_radius
        + _TOLERANCE
    )

    groups = _group_cells(pivot_distances, n_queries, block_rows)
    min_shards = math.ceil(
        candidate_df.sparkSession.sparkContext.defaultParallelism / len(groups)
    )
    splits = []
    for group, cell_ids in enumerate(groups):
        in_range = (
            pivot_distances[cell_ids] - candidate_radius
            <= search_radius[cell_ids, None]
        ).any(axis=0)
        n_shards = max(math.ceil(n_candidates[in_range].sum() / block_rows), min_shards)
        splits.append(
            (
                group,
                cell_ids,
                math.ceil(n_queries[cell_ids].sum() / block_rows),
                n_shards,
            )
        )
    splits = create_small_df(
        candidate_df.sparkSession,
        splits,
        "group long, cells array<long>, n_parts long, n_shards long",
    )

    def route_candidates(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        cell_mask = (
            index.distances(index.lift(batch["vector"], are_queries=False))
            <= search_radius
        )
        group_mask = np.column_stack(
            [cell_mask[:, cell_ids].any(axis=1) for cell_ids in groups]
        )
        target_groups = to_list_array(
            np.nonzero(group_mask)[1], lengths_to_offsets(group_mask.sum(axis=1))
        )
        yield {"id": batch["id"], "vector": batch["vector"], "groups": target_groups}

    routed_df = map_batches(
        candidate_df,
        route_candidates,
        f"id long, vector {get_column_type(candidate_df, 'vector')}, groups array<long>",
    )
    routed_df = routed_df.withColumn("group", explode("groups")).join(
        broadcast(splits), "group"
    )
    grouped_queries = query_df.join(
        broadcast(splits.withColumn("cell", explode("cells"))), "cell"
    )
    hash_expr = "pmod(xxhash64(id), n_{0}s) AS {0}".format
    replicate_expr = "explode(sequence(0L, n_{0}s - 1)) AS {0}".format
    candidate_tiles = routed_df.selectExpr(
        "group",
        replicate_expr("part"),
        hash_expr("shard"),
        "false AS is_query",
        "id",
        "vector",
    )
    return candidate_tiles.union(
        grouped_queries.selectExpr(
            "group", hash_expr("part"), replicate_expr("shard"), "true", "id", "vector"
        )
    )


def _compute_cell_stats(
    assignments: DataFrame, index: _PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius (maximum distance to the pivot) of each cell."""
    counts = np.zeros(len(index.pivots), np.int64)
    radii = np.zeros(len(index.pivots))
    for cell, count, radius in (
        assignments.groupBy("cell")
        .agg(*to_aliased_columns(count="count(*)", radius="max(distance)"))
        .collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _knn_distance_bound(
    candidate_cells: DataFrame, pivot_distances: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return an upper bound on the distance from each pivot to its ``n_neighbours`` nearest candidates.

    The bound is derived from the candidates closest to the pivot in each cell.
    """
    distance_rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        candidate_cells.withColumn("place", distance_rank)
        .where(col("place") <= n_neighbours)
        .toArrow()
    )
    if nearest.num_rows < n_neighbours:
        return np.full(len(pivot_distances), np.inf)
    cell_ids = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    return np.array(
        [
            np.partition(row[cell_ids] + distances, n_neighbours - 1)[n_neighbours - 1]
            for row in pivot_distances
        ]
    )


def _group_cells(
    pivot_distances: np.ndarray, n_queries: np.ndarray, block_rows: int
) -> list[list[int]]:
    """Greedily group nearby cells, since their queries share most of their candidates."""
    remaining, groups = np.flatnonzero(n_queries), []
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        n_cells = max(
            np.searchsorted(np.cumsum(n_queries[remaining]), block_rows, "right"), 1
        )
        groups.append(remaining[:n_cells].tolist())
        remaining = remaining[n_cells:]
    return groups


def _search_tile(
    tile: pa.RecordBatch, k: int, exclude_own_id: bool, dimension: int
) -> Iterator[ColumnBatch]:
    query_batch = tile.filter(tile["is_query"])
    candidate_batch = tile.filter(
        ~tile["is_query"].to_numpy(zero_copy_only=False)
    ).sort_by("id")
    if not query_batch.num_rows or not candidate_batch.num_rows:
        return
    dtype = (
        np.int64 if pa.types.is_integer(tile["vector"].type.value_type) else np.float64
    )
    queries, candidates = (
        to_matrix(batch["vector"], dimension, dtype)
        for batch in (query_batch, candidate_batch)
    )
    queries, candidates = _cast_to_exact_dtype(queries, candidates)
    query_ids = query_batch["id"].to_numpy()
    candidate_ids = candidate_batch["id"].to_numpy()

    batch_size = max(_MAX_SCORES_PER_BATCH // len(candidate_ids), 1)
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if scores.dtype == object:
            scores = np.clip(scores, np.iinfo(dtype).min, np.iinfo(dtype).max).astype(
                dtype
            )
        is_top_k = _top_k_mask(scores, min(k + exclude_own_id, len(candidate_ids)))
        if exclude_own_id:
            is_top_k &= query_ids[start : start + batch_size, None] != candidate_ids
        row, column = np.nonzero(is_top_k)
        yield {
            "query_id": query_ids[start + row],
            "vec_id": candidate_ids[column],
            "score": scores[row, column].astype(dtype),
        }


def _cast_to_exact_dtype(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast integer matrices to the fastest dtype that can multiply them without rounding or overflow."""
    if queries.dtype == np.float64:
        return queries, candidates
    score_bound = np.abs(queries.astype(float)).sum(axis=1).max() * np.abs(
        candidates.astype(float)
    ).max(initial=0)
    dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    return queries.astype(dtype), candidates.astype(dtype)


def _top_k_mask(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the ``count`` highest scores in each row, breaking ties by the lowest column index."""
    cutoff = np.partition(scores, -count, axis=1)[:, -count, None]
    above, tied = scores > cutoff, scores == cutoff
    return above | (
        tied
        & (
            np.cumsum(tied, axis=1, dtype=np.int32)
            <= count - above.sum(axis=1, keepdims=True)
        )
    )
