"""Near-duplicate detection for embedding vectors using an epsilon grid order join (Boehm et al., 2001).

Unit vectors with cosine similarity ``t`` are at distance ``epsilon = sqrt(2 - 2t)``, and projecting them onto orthogonal
axes cannot increase that distance. Vectors are sorted by their cell in a grid of width epsilon over the leading
principal axes. Intervals of this order are joined recursively, pruning pairs whose bounding boxes are more than epsilon
apart. Spark splits intervals down to fixed-size blocks, and each task continues the recursion in memory. Intervals that
lie entirely within epsilon of each other are linked using aggregate counts instead of pairwise comparisons, so a large,
dense cluster takes linear time.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    exists,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from creditloom.functions.sql import literal
from creditloom.llm.arrays import to_list_array
from creditloom.llm.components import connected_components, union_components
from creditloom.llm.tasks import ColumnBatch, map_groups, map_partitions, ship_library
from creditloom.llm.vectors import is_finite, to_matrix, normalize_rows
from creditloom.operators.columns import to_aliased_columns, union_tables
from creditloom.operators.joins import skew_aware_join
from creditloom.sources.workspace import materialize

# Spark splits an interval into _FAN_OUT parts per level. A task then bisects it down to at most _LEAF_ROWS vectors.
_FAN_OUT = 32
_LEAF_ROWS = 256
# Safety margin for comparing distance bounds with epsilon; much larger than the rounding error of a projection.
_TOLERANCE = 1e-6


def find_duplicate_components(
    embeddings: DataFrame,
    min_cosine: float,
    *,
    n_axes: int = 8,
    block_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster vectors by linking pairs with the same label and a cosine similarity of at least ``min_cosine``.

    Returns one row per ``vec_id`` with its link count ``n_links``, the smallest reachable id as ``component_id``, and
    ``kept``, which is true when the two ids are equal. Similarity is computed in double precision. The join is exact but
    never materializes the matching pairs: identical vectors are deduplicated first, and each task emits only counts and
    a spanning forest. Without a ``label_column``, all vectors are compared.

    Ids must be integers. A row has no links if its label or vector is NULL, or if the vector is empty, all zeros, or
    contains a NULL or non-finite element. Shorter vectors are zero-padded. Duplicate ids are resolved to the valid row
    with the smallest label and vector. Rows with a NULL id are dropped, empty input returns no rows, and other columns
    are not read.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    label = col(label_column) if label_column else lit(0)
    vector = col(vector_column)
    is_valid = label.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    labeled_vector = when(
        is_valid, struct(label.alias("label"), vector.alias("vector"))
    )
    vectors = embeddings.select(
        col(id_column).cast("long").alias("vec_id"), labeled_vector.alias("item")
    )
    vectors = (
        vectors.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("item").alias("item"))
    )
    vectors = materialize(
        vectors.selectExpr("vec_id", "item.*", "unhex(md5(to_json(item))) AS digest"),
        "vectors",
    )

    valid_vectors = vectors.where("digest IS NOT NULL")
    dedup_aggs = to_aliased_columns(
        id="min(vec_id)",
        copies="count(*)",
        label="first(label)",
        vector="first(vector)",
    )
    distinct_vectors = materialize(
        valid_vectors.groupBy("digest").agg(*dedup_aggs), "distinct_vectors"
    )
    matches = materialize(
        _similarity_join(
            distinct_vectors.drop("digest"), min_cosine, n_axes, block_rows
        ),
        "vector_links",
    )

    link_counts = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(matches.select("id", "root")).toDF(
        "id", "component"
    )
    assignments = distinct_vectors.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    assignments = assignments.selectExpr(
        "digest",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component, id) AS component",
    )
    linked = skew_aware_join(
        valid_vectors.select("vec_id", "digest"),
        materialize(assignments.where("n_links > 0"), "links"),
        ["digest"],
    )
    return (vectors.select("vec_id").join(linked, "vec_id", "left")).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component, vec_id) = vec_id AS kept",
    )


def compute_principal_axes(
    vectors: DataFrame, dimension: int, n_axes: int
) -> np.ndarray:
    """Return the top PCA axes of the normalized vectors as orthonormal columns. Only moments are collected to the driver."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        moments = np.zeros((dimension + 1, dimension + 1))
        for batch in batches:
            augmented = np.column_stack(
                [
                    normalize_rows(to_matrix(batch["vector"], dimension)),
                    np.ones(batch.num_rows),
                ]
            )
            moments += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(np.tril(moments))
        yield {"entry": nonzero_indices, "amount": moments.ravel()[nonzero_indices]}

    partial_moments = map_partitions(
        vectors.select("vector"), compute_moments, "entry long, amount double"
    )
    totals = (
        partial_moments.groupBy("entry").agg(F.sum("amount").alias("amount")).toArrow()
    )
    moments = np.zeros((dimension + 1, dimension + 1))
    moments.ravel()[totals["entry"].to_numpy()] = totals["amount"].to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter, "L")[1][:, ::-1][:, :n_axes]


def near_intervals(boxes: DataFrame, n_axes: int, epsilon: float) -> DataFrame:
    """Return the candidate interval pairs ``a <= b`` within each ``label``. An interval spans ``width`` blocks.

    Blocks are numbered in grid order. Each has a bounding box from ``low`` to ``high``, the maximum residual norm
    ``off_axes`` after projection, the vector count ``copies`` and the smallest id ``root``. The search starts from each
    label's full range. A pair is pruned if its boxes are more than epsilon apart, marked ``all_linked`` if all its
    vector pairs must be within epsilon, and otherwise split into pairs of subintervals, down to single blocks.
    """
    max_block = boxes.agg(F.max("block")).first()[0] or 0
    width = 1
    while width * _FAN_OUT <= max_block:
        width *= _FAN_OUT
    min_dist_terms = (
        f"pow(greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0), 2)"
        for i in range(n_axes)
    )
    max_dist_terms = (
        f"pow(greatest(high_a[{i}] - low_b[{i}], high_b[{i}] - low_a[{i}]), 2)"
        for i in range(n_axes)
    )
    is_candidate = f"a <= b AND sqrt({' + '.join(min_dist_terms)}) <= {literal(epsilon + _TOLERANCE)}"
    all_linked = f"sqrt({' + '.join(max_dist_terms)} + pow(off_axes_a + off_axes_b, 2)) <= {literal(epsilon - _TOLERANCE)}"
    interval_aggs = [
        *_bounding_box("low", "high", n_axes),
        *to_aliased_columns(
            off_axes="max(off_axes)", copies="sum(copies)", root="min(root)"
        ),
    ]

    pairs = boxes.selectExpr("label", "0L AS a", "0L AS b").distinct()
    pairs_by_level = []
    while width:
        intervals = boxes.groupBy("label", expr(f"block DIV {width} AS part")).agg(
            *interval_aggs
        )
        pairs = pairs.selectExpr("label", "a AS whole_a", "b AS whole_b")
        for side in "ab":
            suffixed_columns = (
                f"{name} AS {name}_{side}"
                for name in intervals.drop("label", "part").columns
            )
            children = intervals.selectExpr(
                "label",
                f"part DIV {_FAN_OUT} AS whole_{side}",
                f"part AS {side}",
                *suffixed_columns,
            )
            pairs = pairs.join(children, ["label", f"whole_{side}"])
        output_columns = ("label", "a", "b", "copies_a", "copies_b", "root_a", "root_b")
        pairs = pairs.where(is_candidate).selectExpr(
            *output_columns, f"{width}L AS width", f"{all_linked} AS all_linked"
        )
        pairs = materialize(pairs, "interval_pairs")
        pairs_by_level.append(pairs.where("all_linked OR width = 1"))
        pairs = pairs.where("NOT all_linked")
        width = width // _FAN_OUT
    return union_tables(pairs_by_level)


def _similarity_join(
    vectors: DataFrame, min_cosine: float, n_axes: int, block_rows: int
) -> DataFrame:
    """Return the partial ``n_links`` and spanning-forest ``root`` for each linked vector and interval pair."""
    dimension = vectors.agg(F.max(size("vector"))).first()[0] or 1
    axes = compute_principal_axes(vectors, dimension, n_axes)
    epsilon = math.sqrt(2 - 2 * min_cosine)
    sorted_vectors = _sort_by_grid_order(
        vectors, axes, epsilon + _TOLERANCE, block_rows
    )
    # A block may span several labels, so each (label, block) group is identified by its first position.
    block_aggs = to_aliased_columns(
        first="min(position)",
        off_axes="sqrt(greatest(0, max(aggregate(point, 1D, (rest, x) -> rest - x * x))))",
        copies="sum(copies)",
        root="min(id)",
    )
    boxes = sorted_vectors.groupBy("label", "block").agg(
        *block_aggs, *_bounding_box("point", "point", axes.shape[1])
    )
    boxes = materialize(boxes, "boxes")
    pairs = near_intervals(boxes, axes.shape[1], epsilon)

    tiles = pairs.where("NOT all_linked").select("label", "a", "b")
    tiles = tiles.join(boxes.selectExpr("label", "block AS a", "first"), ["label", "a"])
    tiles = tiles.withColumn("block", explode(array_distinct(array("a", "b")))).join(
        sorted_vectors, ["label", "block"]
    )
    join_blocks = functools.partial(
        _join_blocks,
        dimension=dimension,
        min_cosine=min_cosine,
        epsilon=epsilon + _TOLERANCE,
    )
    matches = map_groups(
        tiles.drop("label"),
        ["first", "b"],
        join_blocks,
        "id long, n_links long, root long",
    )
    fully_connected = pairs.where("all_linked")
    return (
        matches
        if fully_connected.isEmpty()
        else matches.union(
            _count_fully_connected_links(fully_connected, sorted_vectors)
        )
    )


def _count_fully_connected_links(
    pairs: DataFrame, sorted_vectors: DataFrame
) -> DataFrame:
    """Return the ``_similarity_join`` rows for interval pairs in which every pair of vectors is linked."""
    forward_pairs = pairs.selectExpr(
        "label",
        "width",
        "a AS part",
        "copies_b AS others",
        "root_b AS root",
        "a = b AS own",
    )
    reverse_pairs = pairs.where("a < b").selectExpr(
        "label", "width", "b", "copies_a", "root_a", "false"
    )
    interval_aggs = to_aliased_columns(
        others="sum(others)", root="min(root)", own="max(own)"
    )
    intervals = (
        forward_pairs.union(reverse_pairs)
        .groupBy("label", "width", "part")
        .agg(*interval_aggs)
    )
    blocks = intervals.selectExpr(
        "*", "explode(sequence(part * width, (part + 1) * width - 1)) AS block"
    )
    link_counts = sorted_vectors.join(blocks, ["label", "block"]).selectExpr(
        "id", "others - if(own, copies, 0)", "root"
    )
    return link_counts.union(pairs.selectExpr("root_a", "0L", "root_b"))


def _sort_by_grid_order(
    vectors: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Sort vectors in grid order, adding the projected ``point``, sort ``position`` and ``block`` number."""
    ship_library(vectors.sparkSession)

    @arrow_udf("array<double>")
    def project(vector: pa.Array) -> pa.Array:
        return to_list_array(normalize_rows(to_matrix(vector, len(axes))) @ axes)

    points = vectors.withColumn("point", project("vector"))
    cells = points.withColumn("cell", transform("point", lambda x: floor(x / epsilon)))
    sort_keys = ("label", "cell", "point", "id")
    sorted_vectors = (
        cells.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("cell")
    )
    sorted_vectors = materialize(
        sorted_vectors.withColumn("position", monotonically_increasing_id()),
        "grid_order",
    )

    # monotonically_increasing_id stores the row number in the lower 33 bits and the partition id in the upper bits.
    partition_id = "shiftright(position, 33)"
    local_block = f"position % {1 << 33} DIV {block_rows}"
    blocks_per_partition = sorted_vectors.selectExpr(
        f"coalesce(max({local_block}), 0) + 1"
    ).first()[0]
    return sorted_vectors.selectExpr(
        "*", f"{partition_id} * {blocks_per_partition} + {local_block} AS block"
    )


def _bounding_box(low: str, high: str, n_axes: int) -> list[Column]:
    return to_aliased_columns(
        low=f"array({', '.join(f'min({low}[{axis}])' for axis in range(n_axes))})",
        high=f"array({', '.join(f'max({high}[{axis}])' for axis in range(n_axes))})",
    )


def _join_blocks(
    tile: pa.RecordBatch, dimension: int, min_cosine: float, epsilon: float
) -> Iterator[ColumnBatch]:
    tile = tile.sort_by("position")
    unit_vectors = normalize_rows(to_matrix(tile["vector"], dimension))
    points = tile["point"].flatten().to_numpy().reshape(tile.num_rows, -1)
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))

    first_block = range(
        np.count_nonzero(tile["block"].to_numpy() == tile["a"][0].as_py())
    )
    for left, right in _find_candidate_leaf_pairs(
        points, first_block, range(first_block.stop, len(ids)) or first_block, epsilon
    ):
        left = slice(left.start, left.stop)
        right = slice(right.start, right.stop)
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if left == right:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            n_links[left] += adjacency @ copies[right]
            n_links[right] += copies[left] @ adjacency
            left_indices, right_indices = np.nonzero(
                adjacency & (roots[left, None] != roots[right])
            )
            union_components(
                roots, left.start + left_indices, right.start + right_indices
            )
    yield {
        "id": ids[n_links > 0],
        "n_links": n_links[n_links > 0],
        "root": ids[roots[n_links > 0]],
    }


def _find_candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Yield leaf interval pairs that cover each pair of points within epsilon exactly once.

    ``left`` and ``right`` must be equal or disjoint.
    """
    left_points = points[left.start : left.stop]
    right_points = points[right.start : right.stop]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    shorter, longer = sorted((left, right), key=len)
    if len(longer) <= _LEAF_ROWS:
        yield left, right
        return
    head = longer[: len(longer) // 2]
    tail = longer[len(longer) // 2 :]
    for pair in (
        [(head, head), (head, tail), (tail, tail)]
        if left == right
        else [(head, shorter), (tail, shorter)]
    ):
        yield from _find_candidate_leaf_pairs(points, *pair, epsilon)
