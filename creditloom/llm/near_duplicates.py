"""Cluster near-duplicate documents using weighted MinHash LSH for candidate pairs and exact similarity to verify them."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, xxhash64

from creditloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_list_array,
)
from creditloom.llm.components import connected_components, union_components
from creditloom.llm.rows import restore_columns, stash_columns
from creditloom.llm.shingles import shingle_vectors
from creditloom.llm.tasks import ColumnBatch, map_batches, map_groups
from creditloom.llm.weighted_minhash import compute_band_keys, compute_minhash_signature
from creditloom.operators.columns import to_aliased_columns
from creditloom.operators.joins import skew_aware_join
from creditloom.operators.ordering import latest_per_key
from creditloom.sources.workspace import materialize

# Weights are 32-bit floats, so a similarity within this tolerance of the threshold counts as a match.
_ROUNDING_TOLERANCE = 1e-7
# Fixed per-document cost added to its shingle count, which bounds the number of documents in a block.
_DOCUMENT_COST = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    ``idf_floor`` is the weight of a shingle that occurs in every document, relative to 1 for one in a single document.
    With 0, as in standard IDF, a large duplicate cluster would go undetected because its shingles are so frequent.

    A pair of similarity ``s`` is missed with probability ``(1 - s ** band_width) ** n_bands``: by default 1 in 20,000
    at the threshold and under 1 in 10^9 at 0.9. A task compares two blocks of about ``block_shingles`` at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    n_bands: int = 25
    band_width: int = 5
    block_shingles: int = 500_000


def find_duplicate_clusters(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the smallest id in its cluster, and ``kept``, true for that id.

    Clusters are connected components. Two documents share an edge if the weighted Jaccard similarity of their TF-IDF
    shingle vectors meets the threshold. Texts with the same words are linked directly and deduplicated before the
    search. The rest are first compared with the anchor of each of their LSH buckets, which resolves a large cluster in
    linear time. All pairs that share a bucket but are still in different clusters are then compared block by block, so
    bucket sizes are not capped and no edge is lost.

    Ids must be integers. Texts are never truncated, and a text shorter than a shingle forms a single shingle.
    Empty and blank texts are duplicates of each other; a NULL text matches nothing. Rows with the same id are treated
    as one document with the edges of all its texts. Rows with a NULL id are dropped, empty input returns no rows, and
    other columns are not read.
    """
    docs_df = documents.select(
        col(id_column).cast("long").alias("doc_id"), col(text_column).alias("text")
    )
    docs_df = docs_df.where("doc_id IS NOT NULL")
    vectors = shingle_vectors(
        docs_df.where("text IS NOT NULL"),
        similarity.shingle_words,
        similarity.idf_floor,
        similarity.threshold - _ROUNDING_TOLERANCE,
    )
    vectors = materialize(vectors, "shingle_vectors", free_shuffles=True)
    components = connected_components(
        _find_exact_duplicate_edges(vectors).union(
            _find_near_duplicate_edges(vectors, similarity)
        )
    )
    clusters = (
        docs_df.select("doc_id")
        .distinct()
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
    )
    return clusters.selectExpr(
        "doc_id", "coalesce(component, doc_id) AS class_id", "component IS NULL AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``find_duplicate_clusters``, with its columns unchanged."""
    clusters = find_duplicate_clusters(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    keyed_df = stash_columns(
        documents, doc_id=col(id_column).cast("long"), version=xxhash64(text_column)
    )
    return restore_columns(
        latest_per_key(
            keyed_df.join(clusters.where("kept"), "doc_id", "left_semi"),
            ["doc_id"],
            ["version"],
        )
    )


def _find_exact_duplicate_edges(vectors: DataFrame) -> DataFrame:
    digests = vectors.select("digest", "doc_id")
    canonical_ids = (
        digests.groupBy("digest")
        .agg(*to_aliased_columns(original="min(doc_id)", copies="count(*)"))
        .where("copies > 1")
    )
    return skew_aware_join(
        digests, materialize(canonical_ids.drop("copies"), "originals"), ["digest"]
    ).select("doc_id", "original")


def _find_near_duplicate_edges(
    vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    vectors = vectors.where("shingles IS NOT NULL")
    schema = "doc_id long, digest binary, cost long, buckets array<long>"
    signatures = map_batches(
        vectors, functools.partial(_compute_lsh_buckets, similarity=similarity), schema
    )
    dedup_aggs = to_aliased_columns(
        doc_id="min(doc_id)", cost="first(cost)", buckets="first(buckets)"
    )
    texts = materialize(signatures.groupBy("digest").agg(*dedup_aggs), "signatures")

    singletons = texts.selectExpr("*", "doc_id AS component", "1 AS n_members")
    initial_clusters = connected_components(
        _find_verified_edges(singletons, vectors, similarity, among_outsiders=False)
    )
    labelled_df = texts.join(
        initial_clusters.toDF("doc_id", "component"), "doc_id", "left"
    )
    labelled_df = labelled_df.withColumn("component", coalesce("component", "doc_id"))
    cluster_sizes = materialize(
        initial_clusters.groupBy("component").agg(
            *to_aliased_columns(n_members="count(*) + 1")
        ),
        "family_sizes",
    )
    labelled_df = materialize(
        labelled_df.join(cluster_sizes, "component", "left").fillna({"n_members": 1}),
        "families",
    )
    return initial_clusters.union(
        _find_verified_edges(labelled_df, vectors, similarity, among_outsiders=True)
    )


def _compute_lsh_buckets(
    vectors: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[ColumnBatch]:
    shingles, offsets = from_binary(vectors["shingles"], np.int64)
    weights = from_binary(vectors["weights"], np.float32)[0]
    band_keys = np.empty((vectors.num_rows, similarity.n_bands), np.int64)
    for row, (digest, unique_weight) in enumerate(
        zip(vectors["digest"].to_pylist(), vectors["private"].to_numpy())
    ):
        features = shingles[offsets[row] : offsets[row + 1]]
        feature_weights = weights[offsets[row] : offsets[row + 1]]
        if unique_weight > 0:
            # Shingles unique to this text are collapsed into one feature, which does not change any similarity.
            features = np.append(features, np.frombuffer(digest, np.int64, 1))
            feature_weights = np.append(feature_weights, unique_weight)
        signature = compute_minhash_signature(
            features, feature_weights, similarity.n_bands * similarity.band_width
        )
        band_keys[row] = compute_band_keys(signature, similarity.n_bands)
    cost = np.diff(offsets) + _DOCUMENT_COST
    yield {
        "doc_id": vectors["doc_id"],
        "digest": vectors["digest"],
        "cost": cost,
        "buckets": to_list_array(band_keys),
    }


def _find_verified_edges(
    texts: DataFrame,
    vectors: DataFrame,
    similarity: SimilarityConfig,
    among_outsiders: bool,
) -> DataFrame:
    """Return verified edges between the known components of ``texts``, from buckets that span multiple components.

    The largest component in a bucket is its anchor. All buckets with the same anchor are processed together, so each
    vector is shuffled once per anchor rather than once per band. Non-anchor texts are compared with the anchor's
    texts, and also with each other if ``among_outsiders`` is set.
    """
    postings = texts.withColumn("bucket", explode("buckets")).drop("buckets")
    largest_component = "min_by(component, struct(-n_members, component))"
    anchors = postings.groupBy("bucket").agg(
        *to_aliased_columns(
            anchor=largest_component, mixed="min(component) < max(component)"
        )
    )
    anchors = materialize(anchors.where("mixed").drop("mixed"), "anchors")
    assignments = postings.join(anchors, "bucket").select(
        "anchor", "doc_id", "digest", "component", "cost"
    )
    assignments = materialize(assignments.distinct(), "seats")

    block_counts = to_aliased_columns(
        n_outer=f"ceil(sum(if(component != anchor, cost, 0)) / {similarity.block_shingles})",
        n_inner=f"ceil(sum(if(component = anchor, cost, 0)) / {similarity.block_shingles})",
    )
    assignments = assignments.join(
        materialize(assignments.groupBy("anchor").agg(*block_counts), "blocks"),
        "anchor",
    )
    block_expr = "if(component = anchor, n_outer + pmod(xxhash64(digest), n_inner), pmod(xxhash64(digest), n_outer))"
    first_partner = "0L" if among_outsiders else "n_outer"
    partners_expr = f"if(component = anchor, sequence(0L, n_outer - 1), sequence({first_partner}, n_outer + n_inner - 1))"
    candidates = assignments.join(
        texts.select("doc_id", "digest", "buckets"), ["doc_id", "digest"]
    )
    candidates = candidates.join(vectors, ["doc_id", "digest"]).withColumn(
        "block", expr(block_expr)
    )
    tiles = candidates.withColumn("partner", explode(expr(partners_expr))).selectExpr(
        "anchor",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        *("block", "component", "buckets", "shared", "private", "shingles", "weights"),
    )
    compare = functools.partial(
        _compare_blocks, threshold=similarity.threshold - _ROUNDING_TOLERANCE
    )
    return map_groups(
        tiles,
        ["anchor", "low_block", "high_block"],
        compare,
        "component long, linked long",
    )


def _compare_blocks(tile: pa.RecordBatch, threshold: float) -> Iterator[ColumnBatch]:
    """Yield edges between matching components of two blocks, skipping pairs that are already connected."""
    block_ids = tile["block"].to_numpy()
    block_rows = [
        np.flatnonzero(block_ids == tile[column][0].as_py())
        for column in ("low_block", "high_block")
    ]
    smaller, larger = sorted(block_rows, key=len)
    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    buckets = tile["buckets"].flatten().to_numpy().reshape(tile.num_rows, -1)
    vectors = _ShingleVectors(tile)
    roots = np.arange(len(components))
    for row in smaller:
        candidates = larger[
            (roots[labels[larger]] != roots[labels[row]])
            & ((block_ids[larger] != block_ids[row]) | (larger > row))
        ]
        candidates = candidates[vectors.highest_possible(row, candidates) >= threshold]
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        batch_size = 16
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            union_components(
                roots,
                labels[row],
                labels[batch[vectors.similarities(row, batch) >= threshold]],
            )
            candidates = candidates[roots[labels[candidates]] != roots[labels[row]]]
            batch_size = 4 * batch_size
    is_merged = roots != np.arange(len(roots))
    if is_merged.any():
        yield {
            "component": components[is_merged],
            "linked": components[roots[is_merged]],
        }


class _ShingleVectors:
    """Sparse shingle vectors of one task, used to compute one-to-many weighted Jaccard similarities."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        shingles, self._bounds = from_binary(rows["shingles"], np.int64)
        distinct_shingles, self._columns = np.unique(shingles, return_inverse=True)
        self._weights = from_binary(rows["weights"], np.float32)[0]
        self._shared = rows["shared"].to_numpy()
        self._totals = self._shared + rows["private"].to_numpy()
        self._dense = np.zeros(len(distinct_shingles), np.float32)

    def highest_possible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return self._jaccard(
            row, candidates, np.minimum(self._shared[row], self._shared[candidates])
        )

    def similarities(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(self._bounds[row], self._bounds[row + 1])
        lengths = self._bounds[candidates + 1] - self._bounds[candidates]
        candidate_indices = concat_ranges(self._bounds[candidates], lengths)
        self._dense[self._columns[row_slice]] = self._weights[row_slice]
        min_weights = np.minimum(
            self._dense[self._columns[candidate_indices]],
            self._weights[candidate_indices],
        )
        self._dense[self._columns[row_slice]] = 0
        return self._jaccard(
            row,
            candidates,
            np.add.reduceat(
                min_weights, lengths_to_offsets(lengths)[:-1], dtype=np.float64
            ),
        )

    def _jaccard(
        self, row: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        return intersection / (
            self._totals[row] + self._totals[candidates] - intersection
        )
