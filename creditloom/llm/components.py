"""Connected components: a distributed algorithm, and an in-memory union-find for use within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node id. Component roots are omitted.

    ``edge_list`` has two integer columns. Edges are undirected; duplicates, self-loops and NULL endpoints are ignored.

    Each iteration applies a small-star and a large-star step (Kiveris et al., 2014), which halves long chains. The edges
    of a high-degree node are never collected in one task: its minimum is partially aggregated before the shuffle, then
    joined back from a materialized table, so adaptive query execution can broadcast it or split skewed partitions based
    on runtime statistics.
    """
    valid_edges = edge_list.toDF("a", "b").where("a != b")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        ).distinct(),
        "edges",
    )
    converged = edges.isEmpty()
    while not converged:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest_parents"
        )
        grandparents = min_parents.toDF("lowest", "above")
        updated_edges = edges.join(min_parents, "node").join(
            grandparents, "lowest", "left"
        )
        updated_edges = updated_edges.selectExpr(
            "if(parent = lowest, node, parent) AS node",
            "coalesce(above, lowest) AS parent",
            "parent != lowest OR above IS NOT NULL AS moved",
        )
        edges = materialize(
            updated_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved")),
            "edges",
        )
        converged = not edges.agg(F.max("moved")).first()[0]
    return edges.selectExpr("node", "parent AS component")


def union_components(
    roots: np.ndarray, left: np.ndarray | int, right: np.ndarray
) -> None:
    """Union ``left`` and ``right`` pairwise in place. ``roots`` maps each node to the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(
            roots, np.maximum(*edge_roots)[unmerged], np.minimum(*edge_roots)[unmerged]
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
