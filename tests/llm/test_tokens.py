"""Tests for encoding, token counts and sequence packing, using whole-text tokenization as the reference."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm import jobs, tokenizer
from creditloom.llm.packing import assemble_sequences, pack_documents, plan_patterns
from creditloom.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_stats,
)
from creditloom.llm.tokenizer import DEFAULT_VOCABULARY, Encoder, Vocabulary
from tests.llm.made_up import prose
from tests.support import query_duckdb, collect_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "twice",
    "twice",
    "It's ΟΔΟΣ e\u0301 İ\u00a0x 😀 <|endoftext|>12",
    prose("long", 40_000),
]
EDGE_CASE_FRAGMENTS = [
    *"aZéÉßµª'.,!#) \n\t\x0b\x1c\x85\xa0\u0301\u030cJΣİ1-\x00中😀",
    "'s",
    "<|endoftext|>",
]


def definition(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def make_reference_encoder(name=DEFAULT_VOCABULARY):
    reference_tokenizer = Tokenizer.from_str(definition(name))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encode():
    return make_reference_encoder()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_optimized_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 40)
    encoder = Encoder(definition(name))
    encode = make_reference_encoder(name)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == list(map(encode, texts))

    assert_ids_match()


@pytest.mark.usefixtures("as_if_large")
def test_histogram_totals_quantiles_and_truncation_stats_match_numpy(
    table, vocabulary, encode
):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, seed % 17) for seed in range(60))]
    documents = table(
        "text string, n_tokens string, n_docs string",
        [(text, "x", None) for text in texts],
    )
    lengths = np.array([len(encode(text)) for text in texts])
    histogram = compute_length_histogram(documents, vocabulary)
    assert collect_tuples(histogram, "n_tokens") == [
        (
            *(n, count, sum(lengths >= n), sum(lengths[lengths >= n])),
            *(
                np.mean(lengths <= n),
                np.minimum(lengths, n).sum(),
                len(texts),
                lengths.sum(),
            ),
        )
        for n, count in sorted(Counter(lengths).items())
    ]
    limits = [*range(50), 2048, 10**7]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert collect_tuples(
        compute_truncation_stats(histogram, limits), "context_limit"
    ) == [
        (
            n,
            sum(lengths > n),
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
        )
        for n in limits
    ]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_tuples(
        compute_length_quantiles(histogram, probabilities), "share"
    ) == list(zip(probabilities, expected))


def test_empty_input_returns_empty_histogram_and_no_pieces(table, vocabulary):
    empty_df = table("doc_id long, text string", [])
    assert compute_length_histogram(empty_df, vocabulary).isEmpty()
    assert pack_documents(empty_df, vocabulary, capacity=8, end_id=1).isEmpty()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packing_plan_assigns_all_pieces_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 32)
    assigned_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 32
        )
        assigned_counts.update(
            {length: repeats * pattern.n_sequences for length, repeats in pattern.runs}
        )
    assert assigned_counts == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_packing_plan_assigns_piece_to_shortest_pack():
    assert plan_patterns({7: 1, 6: 2, 3: 1}, 10) == [
        (9, ((6, 1), (3, 1)), 1),
        (7, ((7, 1),), 1),
        (6, ((6, 1),), 1),
    ]


def assert_tightly_packed(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= math.ceil(
        1.005 * sum(sequence_lengths.values()) / capacity
    )


@pytest.mark.usefixtures("as_if_large")
def test_documents_round_trip_through_packed_sequences(table, vocabulary, encode):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(prose(seed, seed) for seed in range(90))]),
        (3, "twice"),
        (None, "no id"),
    ]
    documents = table(
        "doc_id long, text string, length int, piece int",
        [(*row, 0, None) for row in rows],
    )
    packed_df = pack_documents(
        documents.repartition(3), vocabulary, capacity=64, end_id=1
    )
    pieces = packed_df.collect()
    assert_tightly_packed(pieces, 64)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "u2").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            p.doc_id,
            p.doc_tokens,
            p.start,
            *sequences[p.sequence_id][p.offset :][: p.length],
        )
        for p in pieces
    ]
    encoded = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert Counter(actual) == Counter(expected)
    repacked_df = pack_documents(
        documents.repartition(5), vocabulary, capacity=64, end_id=1
    )
    assert Counter(collect_tuples(repacked_df.drop("ids"))) == Counter(
        piece[:-1] for piece in pieces
    )


def test_jobs_match_reference_tokenizer_on_sample_documents(spark, tiny_data, encode):
    tokens_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 1]
        for row in query_duckdb(tiny_data, "FROM documents").to_pylist()
    }
    pieces = jobs.packed_pieces(spark, tiny_data).collect()
    assert_tightly_packed(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    histogram = dict(
        collect_tuples(
            jobs.token_lengths(spark, tiny_data).select("n_tokens", "n_docs")
        )
    )
    assert histogram == Counter(len(tokens) - 1 for tokens in tokens_by_doc.values())
