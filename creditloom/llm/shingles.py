"""TF-IDF vectors of word shingles, with corpus-wide document frequencies computed in a single pass.

Most shingles occur in only one document. They cannot match anything, so a vector stores only the sum of their weights.
Shared shingles are identified in three steps, without shuffling any text:

1. Each chunk of documents hash-partitions its distinct shingles into buckets, as packed 7-byte entries. A shingle
   costs one entry per chunk, regardless of how many documents contain it.
2. Each bucket aggregates its entries and returns the IDF weights of the shared shingles to each chunk.
3. Each chunk builds its documents' vectors from those weights.

Chunks and buckets have a fixed size, so their number grows with the corpus. To cap a chunk's fan-out at
``MAX_BUCKETS`` buckets and bound a bucket's fan-in, a corpus larger than 32 GB is partitioned into regions, each with
its own buckets. Corresponding buckets of all regions then merge their document frequencies before computing the IDF.
"""

from __future__ import annotations

import functools
import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from creditloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    lengths_to_row_indices,
    splitmix64,
    concat_ranges,
    to_binary,
)
from creditloom.llm.tasks import ColumnBatch, map_groups, map_partitions
from creditloom.llm.words import (
    CHUNK_BYTES,
    iter_chunk_slices,
    split_words,
    to_python_strings,
)
from creditloom.operators.columns import union_tables
from creditloom.sources.workspace import materialize

MAX_BUCKETS = 8192

# A shingle is identified by its bucket and a 40-bit hash fingerprint, so about one in a million per region collides
# with another. An entry is the fingerprint plus 16 bits of metadata: the document's index in the chunk if the shingle
# occurs there only once, otherwise _REPEATED_FLAG plus the number of documents that contain it.
_FINGERPRINT_BITS = 40
_METADATA_BITS = 16
_REPEATED_FLAG = 1 << 15
_ENTRY_DTYPE = np.dtype("V7")
_DOC_FREQ_DTYPE = np.dtype([("fingerprint", "<i8"), ("n_docs", "<i8")])

_MESSAGE_SCHEMA = "chunk long, bucket long, entries binary, idf binary, ledger binary"
_DOC_FREQ_SCHEMA = "region long, bucket long, part long, sums binary"
_VECTOR_SCHEMA = "doc_id long, digest binary, shared double, private double, shingles binary, weights binary"


class _ChunkIndex(NamedTuple):
    """A chunk's documents and the postings of its repeated shingles, pickled into the ``ledger`` column."""

    doc_ids: np.ndarray
    digests: list[bytes]
    total_tf: np.ndarray
    shingle: np.ndarray
    document: np.ndarray
    tf: np.ndarray


def shingle_vectors(
    texts: DataFrame, width: int, idf_floor: float, min_shared: float
) -> DataFrame:
    """Compute the TF-IDF vector for each row of ``doc_id`` and ``text``, both of which must be non-NULL.

    A shingle that occurs ``tf`` times in a text, and in ``df`` of all ``n`` texts, has the weight
    ``(1 + ln tf) * (idf_floor + (1 - idf_floor) * ln(n / df) / ln n)``.

    ``digest`` is equal for texts with the same words. ``shared`` is the total weight of the shingles that also occur in
    other texts, and ``private`` is the total weight of the rest. ``shingles`` (int64) and ``weights`` (float32) list the
    shared shingles. Both are NULL where they are not needed: when the shared fraction of the weight is below
    ``min_shared``, and for some of the texts whose digest also occurs with a smaller ID.
    """
    n_docs, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    n_regions = n_bytes // (CHUNK_BYTES * MAX_BUCKETS) + 1
    n_buckets = n_bytes // (CHUNK_BYTES * n_regions) + 1
    # Sort so that chunking is deterministic on task retry: some buckets may have already counted the earlier attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    tallies = map_partitions(
        sorted_texts,
        functools.partial(_count_partition_shingles, width=width, n_buckets=n_buckets),
        _MESSAGE_SCHEMA,
    )
    compute_idf = functools.partial(
        _compute_idf_messages, n_docs=n_docs, floor=idf_floor
    )
    if n_regions == 1:
        idf_messages = map_groups(tallies, ["bucket"], compute_idf, _MESSAGE_SCHEMA)
    else:
        idf_messages = map_groups(
            _add_corpus_doc_freqs(tallies, n_regions),
            ["region", "bucket"],
            compute_idf,
            _MESSAGE_SCHEMA,
        )
    return map_groups(
        idf_messages,
        ["chunk"],
        functools.partial(_assemble_vectors, min_shared=min_shared),
        _VECTOR_SCHEMA,
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the number of shingles per text.

    A non-empty text with fewer than ``width`` words is a single shingle. Words are lowercased and stripped of
    punctuation, except for words that consist only of punctuation.
    """
    words = split_words(texts)
    stripped = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", ""
    )
    normalized_words = to_python_strings(
        pc.if_else(pc.equal(stripped, ""), words.distinct, stripped)
    )
    word_hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) for word in normalized_words],
        np.uint64,
    )

    n_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[words.index]
    window_hashes = padded
    for shift in range(1, width):
        window_hashes = splitmix64(window_hashes[:-1]) + padded[shift:]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return (
        splitmix64(window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]),
        n_shingles,
    )


def _count_partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[ColumnBatch]:
    chunks = (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )
    for chunk_id, documents in enumerate(
        chunks, start=TaskContext.get().partitionId() << 32
    ):
        shingles, metadata, chunk_index = _count_chunk_shingles(
            documents, width, n_buckets
        )
        buckets, sizes = np.unique(shingles >> _FINGERPRINT_BITS, return_counts=True)
        entries = _pack_entries(shingles % (1 << _FINGERPRINT_BITS), metadata)
        yield _build_messages(
            [chunk_id] * len(buckets),
            buckets,
            entries=to_binary(entries, lengths_to_offsets(sizes)),
        )
        # Pass the chunk index through an arbitrary bucket so that the next shuffle groups it with the IDF messages.
        relay_bucket = (
            xxhash.xxh3_64_intdigest(chunk_id.to_bytes(8, "little")) % n_buckets
        )
        yield _build_messages(
            [chunk_id], [relay_bucket], ledger=[pickle.dumps(chunk_index)]
        )


def _count_chunk_shingles(
    documents: pa.RecordBatch, width: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, _ChunkIndex]:
    """Return a chunk's sorted distinct shingles, their entry metadata, and the chunk index."""
    n_docs = documents.num_rows
    hashes, n_shingles = hash_shingles(documents["text"], width)
    digests = [
        xxhash.xxh3_128_digest(doc_hashes)
        for doc_hashes in np.split(hashes, np.cumsum(n_shingles)[:-1])
    ]
    truncated_hashes = (hashes % np.uint64(n_buckets << _FINGERPRINT_BITS)).view(
        np.int64
    )
    shingles, inverse, n_occurrences = np.unique(
        truncated_hashes, return_inverse=True, return_counts=True
    )

    doc_idx = lengths_to_row_indices(n_shingles)
    is_repeated = n_occurrences[inverse] > 1
    postings, counts = np.unique(
        inverse[is_repeated] * n_docs + doc_idx[is_repeated], return_counts=True
    )
    posting_shingles = postings // n_docs
    posting_docs = postings % n_docs
    tf = 1 + np.log(counts)
    metadata = _REPEATED_FLAG + np.bincount(posting_shingles, minlength=len(shingles))
    metadata[inverse[~is_repeated]] = doc_idx[~is_repeated]
    total_tf = n_shingles + np.bincount(posting_docs, tf - counts, n_docs)
    return (
        shingles,
        metadata,
        _ChunkIndex(
            documents["doc_id"].to_numpy(),
            digests,
            total_tf,
            shingles[posting_shingles],
            posting_docs,
            tf,
        ),
    )


def _add_corpus_doc_freqs(tallies: DataFrame, n_regions: int) -> DataFrame:
    """Assign each row a ``region`` and append corpus-wide document frequencies (``sums``) per region and bucket.

    Only shingles that occur in several regions get a corpus-wide frequency. A shingle adds one partial sum per region
    to the shuffle, regardless of how frequent it is.
    """
    tallies = materialize(
        tallies.withColumn("region", pmod(xxhash64("chunk"), n_regions)),
        "shingle_tallies",
    )
    entries = tallies.where("entries IS NOT NULL").select("region", "bucket", "entries")
    regional = map_groups(
        entries,
        ["region", "bucket"],
        functools.partial(_sum_region_doc_freqs, n_parts=n_regions),
        _DOC_FREQ_SCHEMA,
    )
    return union_tables(
        [
            tallies,
            map_groups(
                regional, ["bucket", "part"], _sum_corpus_doc_freqs, _DOC_FREQ_SCHEMA
            ).drop("part"),
        ]
    )


def _sum_region_doc_freqs(
    tallies: pa.RecordBatch, n_parts: int
) -> Iterator[ColumnBatch]:
    doc_freqs = _sum_by_fingerprint(from_binary(tallies["entries"], _ENTRY_DTYPE)[0])[0]
    parts, sizes = np.unique(
        (doc_freqs["fingerprint"] * n_parts) >> _FINGERPRINT_BITS, return_counts=True
    )
    key_columns = {
        key: [tallies[key][0].as_py()] * len(parts) for key in ("region", "bucket")
    }
    yield {
        **key_columns,
        "part": parts,
        "sums": to_binary(doc_freqs, lengths_to_offsets(sizes)),
    }


def _sum_corpus_doc_freqs(regional: pa.RecordBatch) -> Iterator[ColumnBatch]:
    doc_freqs, offsets = from_binary(regional["sums"], _DOC_FREQ_DTYPE)
    _, inverse, n_regions = np.unique(
        doc_freqs["fingerprint"], return_inverse=True, return_counts=True
    )
    multi_region_idx = np.flatnonzero(n_regions[inverse] > 1)
    corpus_freqs = doc_freqs[multi_region_idx]
    corpus_freqs["n_docs"] = np.bincount(inverse, doc_freqs["n_docs"])[
        inverse[multi_region_idx]
    ]
    key_columns = {key: regional[key] for key in ("region", "bucket", "part")}
    yield {
        **key_columns,
        "sums": to_binary(corpus_freqs, np.searchsorted(multi_region_idx, offsets)),
    }


def _sum_by_fingerprint(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document frequencies sorted by fingerprint, and each entry's index into them."""
    fingerprints, metadata = _unpack_entries(entries)
    distinct, inverse = np.unique(fingerprints, return_inverse=True)
    doc_freqs = np.empty(len(distinct), _DOC_FREQ_DTYPE)
    doc_freqs["fingerprint"] = distinct
    doc_freqs["n_docs"] = np.bincount(
        inverse, np.where(metadata < _REPEATED_FLAG, 1, metadata - _REPEATED_FLAG)
    )
    return doc_freqs, inverse


def _compute_idf_messages(
    messages: pa.RecordBatch, n_docs: int, floor: float
) -> Iterator[ColumnBatch]:
    index_messages, tallies = _split_messages(messages)
    yield _build_messages(
        index_messages["chunk"],
        index_messages["bucket"],
        ledger=index_messages["ledger"],
    )

    entries, offsets = from_binary(tallies["entries"], _ENTRY_DTYPE)
    doc_freqs, inverse = _sum_by_fingerprint(entries)
    if "sums" in messages.column_names:
        corpus_freqs = from_binary(messages["sums"].drop_null(), _DOC_FREQ_DTYPE)[0]
        doc_freqs[
            np.searchsorted(doc_freqs["fingerprint"], corpus_freqs["fingerprint"])
        ] = corpus_freqs
    entry_freqs = doc_freqs["n_docs"][inverse]
    shared_idx = np.flatnonzero(entry_freqs > 1)
    idf = (
        1 - (1 - floor) * np.log(entry_freqs[shared_idx]) / math.log(max(n_docs, 2))
    ).astype(np.float32)
    offsets = np.searchsorted(shared_idx, offsets)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    yield _build_messages(
        tallies["chunk"].take(nonempty_rows),
        tallies["bucket"].take(nonempty_rows),
        entries=to_binary(entries[shared_idx], offsets).take(nonempty_rows),
        idf=to_binary(idf, offsets).take(nonempty_rows),
    )


def _assemble_vectors(
    messages: pa.RecordBatch, min_shared: float
) -> Iterator[ColumnBatch]:
    index_messages, idf_messages = _split_messages(messages)
    chunk_index: _ChunkIndex = pickle.loads(index_messages["ledger"][0].as_py())
    entries, offsets = from_binary(idf_messages["entries"], _ENTRY_DTYPE)
    fingerprints, metadata = _unpack_entries(entries)
    shared_shingles = fingerprints + (
        np.repeat(idf_messages["bucket"].to_numpy(), np.diff(offsets))
        << _FINGERPRINT_BITS
    )

    # Collect the postings of all shared shingles: first those stored in the entry metadata, then those in the chunk index.
    singleton_idx = np.flatnonzero(metadata < _REPEATED_FLAG)
    is_shared = np.isin(chunk_index.shingle, shared_shingles)
    sort_order = np.argsort(shared_shingles)
    entry_idx = np.concatenate(
        [
            singleton_idx,
            sort_order[
                np.searchsorted(
                    shared_shingles, chunk_index.shingle[is_shared], sorter=sort_order
                )
            ],
        ]
    )
    doc_idx = np.concatenate([metadata[singleton_idx], chunk_index.document[is_shared]])
    tf = np.concatenate([np.ones(len(singleton_idx)), chunk_index.tf[is_shared]])
    weights = (tf * from_binary(idf_messages["idf"], np.float32)[0][entry_idx]).astype(
        np.float32
    )

    n_docs = len(chunk_index.doc_ids)
    shared_weight = np.bincount(doc_idx, weights, n_docs).astype(np.float64)
    private_weight = np.round(
        chunk_index.total_tf - np.bincount(doc_idx, tf, n_docs), 6
    ).astype(np.float64)
    needs_vector = np.zeros(n_docs, bool)
    needs_vector[
        np.unique(np.array(chunk_index.digests, "V16"), return_index=True)[1]
    ] = True
    needs_vector &= (shared_weight > 0) & (
        shared_weight >= min_shared * (shared_weight + private_weight)
    )
    doc_order = np.argsort(doc_idx, kind="stable")
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=n_docs))
    yield {
        "doc_id": chunk_index.doc_ids,
        "digest": chunk_index.digests,
        "shared": shared_weight,
        "private": private_weight,
        "shingles": pc.if_else(
            needs_vector,
            to_binary(shared_shingles[entry_idx[doc_order]], offsets),
            None,
        ),
        "weights": pc.if_else(
            needs_vector, to_binary(weights[doc_order], offsets), None
        ),
    }


def _build_messages(
    chunk: pa.Array | list, bucket: pa.Array | list, **payload: pa.Array | list
) -> ColumnBatch:
    null_columns = dict.fromkeys(
        ("entries", "idf", "ledger"), pa.nulls(len(chunk), pa.binary())
    )
    return {"chunk": chunk, "bucket": bucket, **null_columns, **payload}


def _split_messages(messages: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    return messages.filter(messages["ledger"].is_valid()), messages.filter(
        messages["entries"].is_valid()
    )


def _pack_entries(fingerprints: np.ndarray, metadata: np.ndarray) -> np.ndarray:
    raw_bytes = (
        ((fingerprints << _METADATA_BITS) + metadata)
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    return np.frombuffer(raw_bytes[:, : _ENTRY_DTYPE.itemsize].tobytes(), _ENTRY_DTYPE)


def _unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    raw_bytes = np.zeros((len(entries), 8), np.uint8)
    raw_bytes[:, : _ENTRY_DTYPE.itemsize] = entries.view(np.uint8).reshape(
        -1, _ENTRY_DTYPE.itemsize
    )
    values = raw_bytes.view("<i8").ravel()
    return values >> _METADATA_BITS, values & ((1 << _METADATA_BITS) - 1)
