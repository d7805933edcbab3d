"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on sequence length, not corpus size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from creditloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_binary,
)
from creditloom.llm.rows import get_column_type
from creditloom.llm.tasks import ColumnBatch, map_batches
from creditloom.llm.tokenizer import Vocabulary
from creditloom.llm.words import iter_chunk_slices
from creditloom.operators.columns import create_small_df
from creditloom.operators.ordering import add_row_numbers
from creditloom.sources.workspace import materialize


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences of ``used`` tokens, run-length encoded as (piece length, count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int

    def extended(self, length: int, n_sequences: int) -> PackingPattern:
        """Return the pattern for ``n_sequences`` of these sequences with a piece of ``length`` tokens appended."""
        last_length, repeats = self.runs[-1]
        runs = (
            (*self.runs[:-1], (length, repeats + 1))
            if length == last_length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.used + length, runs, n_sequences)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    A document is split only if it exceeds ``capacity``, into full-length pieces and a remainder. Returns one row per
    piece with ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``, ``sequence_id`` (0-based),
    ``offset`` (within the sequence, with no gaps) and ``ids``, the token ids as bytes of ``vocabulary.dtype``.

    A NULL or empty text produces only the end id. Every row is packed, including duplicates and rows with a NULL id.
    Pieces of equal length are ordered by a hash of their id, so the layout does not depend on partitioning. Empty input
    returns no rows. Other columns are not read.
    """
    if capacity < 1 or not 0 <= end_id <= np.iinfo(vocabulary.dtype).max:
        raise ValueError(
            "the capacity must be positive and the end id must fit the vocabulary"
        )
    texts = documents.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    )
    pieces = _tokenize_and_split(texts, vocabulary, capacity, end_id).withColumn(
        "piece", monotonically_increasing_id()
    )
    pieces = materialize(pieces, "pieces")

    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_small_df(
        documents.sparkSession,
        _iter_slots(plan_patterns(histogram, capacity)),
        "length long, first_rank long, end_rank long, repeats long, first_sequence long, first_offset long",
    )
    order_by = [xxhash64("doc_id", "start"), "piece"]
    ranked_df = add_row_numbers(
        pieces.select("piece", "doc_id", "start", "length"), ["length"], order_by
    )
    assignments = ranked_df.join(broadcast(slots), "length").where(
        "row_no >= first_rank AND row_no < end_rank"
    )
    positions = assignments.selectExpr(
        "piece",
        "first_sequence + (row_no - first_rank) DIV repeats AS sequence_id",
        "first_offset + (row_no - first_rank) % repeats * length AS offset",
    )
    packed_df = pieces.join(positions, "piece")
    return packed_df.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign piece lengths, longest first, to the least-filled sequences with room, opening new sequences as needed.

    Sequences that share a pattern are updated in bulk. Each length splits at most one pattern or creates two, so there
    are at most ``2 * capacity`` patterns, each with at most ``sqrt(2 * capacity)`` runs.
    """
    patterns: list[PackingPattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.n_sequences)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.n_sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(n_sequences=shortest.n_sequences - n_assigned),
                )
            n_remaining -= n_assigned
        max_pieces = capacity // length
        for repeats, n_sequences in (
            (max_pieces, n_remaining // max_pieces),
            (n_remaining % max_pieces, 1),
        ):
            if repeats and n_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), n_sequences),
                )
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the piece rank range (1-based within each length) and start position for each run of each pattern."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += repeats * pattern.n_sequences
            yield length, first_rank, assigned_counts[
                length
            ] + 1, repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.n_sequences


def _tokenize_and_split(
    texts: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for chunk in iter_chunk_slices(batch["text"]):
            token_ids, offsets = vocabulary.encode(batch["text"][chunk])
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // capacity)
            doc_indices = lengths_to_row_indices(n_pieces)
            start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            length = np.minimum(doc_tokens[doc_indices] - start, capacity)
            yield {
                "doc_id": batch["doc_id"][chunk].take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary(
                    np.insert(token_ids, offsets[1:], end_id),
                    lengths_to_offsets(length),
                ),
            }

    schema = f"doc_id {get_column_type(texts, 'doc_id')}, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, tokenize_batch, schema)
