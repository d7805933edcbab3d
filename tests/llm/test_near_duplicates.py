"""Tests for near-duplicate detection on synthetic texts, checked against all-pairs weighted Jaccard similarity."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import jobs, shingles
from creditloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from creditloom.llm.weighted_minhash import compute_minhash_signature
from tests.llm.made_up import replace_random_words, prose, words
from tests.llm.test_components import brute_force_components
from tests.support import collect_by_key, query_duckdb, session_settings, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string"


def tf_idf(texts):
    counts = {}
    for doc_id, text in texts.items():
        tokens = [re.sub(r"[\W_]", "", word.lower()) or word for word in text.split()]
        counts[doc_id] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
    doc_freq = Counter(itertools.chain.from_iterable(counts.values()))
    idf = {
        shingle: 0.5 + 0.5 * math.log(len(texts) / n_docs, len(texts))
        for shingle, n_docs in doc_freq.items()
    }
    return {
        doc_id: Counter({s: (1 + math.log(n)) * idf[s] for s, n in term_freq.items()})
        for doc_id, term_freq in counts.items()
    }


def brute_force_duplicate_clusters(texts):
    vectors = tf_idf(texts)
    pairs = [
        (a, b)
        for a, b in itertools.combinations(texts, 2)
        if not vectors[a].keys().isdisjoint(vectors[b])
    ]
    edges = [
        (a, b)
        for a, b in pairs
        if (vectors[a] & vectors[b]).total() >= 0.8 * (vectors[a] | vectors[b]).total()
    ]
    return brute_force_components(texts, edges)


def make_near_duplicate_texts():
    """Return synthetic texts keyed by document ID.

    Includes edited copies above and below the similarity threshold, a chain of overlapping texts,
    a large cluster, and texts that share one passage.
    """
    texts = [
        replace_random_words(prose(seed, 200), (seed, n_edits), n_edits)
        for seed in range(6)
        for n_edits in range(9)
    ]
    chain_words = words("road", 400)
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    texts += [
        replace_random_words(prose("family", 120), seed, seed % 4)
        for seed in range(120)
    ]
    texts += [
        f"{prose(('own', seed), 60)} {prose('passage', 70)} {prose('passage', 20)}"
        for seed in range(30)
    ]
    return dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))


@pytest.mark.parametrize("scale", [1.0, 0.6, 0.1])
def test_minhash_collision_rate_estimates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    features = rng.integers(2**62, size=700)
    weights = rng.exponential(size=700)
    weights[0] = 90
    scaled_weights = weights * np.where(np.arange(700) % 2, 1, scale)
    collision_rate = np.mean(
        compute_minhash_signature(features, weights, 4000)
        == compute_minhash_signature(features[::-1], scaled_weights[::-1], 4000)
    )
    assert collision_rate == pytest.approx(
        scaled_weights.sum() / weights.sum(), abs=0.025
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_buckets", [shingles.MAX_BUCKETS, 3])
def test_weights_match_tf_idf_across_chunks_buckets_and_regions(
    spark, table, monkeypatch, max_buckets
):
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(shingles, "MAX_BUCKETS", max_buckets)
    texts = make_near_duplicate_texts()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        actual = collect_by_key(
            shingles.shingle_vectors(table(DOCUMENT_SCHEMA, texts.items()), 5, 0.5, 0),
            "doc_id",
        )
    vectors = tf_idf(texts)
    doc_freq = Counter(itertools.chain.from_iterable(vectors.values()))
    for doc_id, vector in vectors.items():
        shared_weights = sorted(
            weight for shingle, weight in vector.items() if doc_freq[shingle] > 1
        )
        row = actual[doc_id]
        assert (row["shared"], row["private"]) == pytest.approx(
            (sum(shared_weights), vector.total() - sum(shared_weights)), abs=1e-4
        )
        if row["weights"] is not None:
            assert sorted(np.frombuffer(row["weights"], np.float32)) == pytest.approx(
                shared_weights
            )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_with_small_blocks(table):
    texts = make_near_duplicate_texts()
    expected = brute_force_duplicate_clusters(texts)
    assert (
        max(Counter(expected.values()).values()) > 60
        and len(set(expected.values())) > 50
    )
    clusters_df = find_duplicate_clusters(
        table(DOCUMENT_SCHEMA, texts.items()), SimilarityConfig(block_shingles=8000)
    )
    assert collect_tuples(clusters_df, "doc_id") == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in sorted(expected.items())
    ]


def test_single_document_and_empty_regions_do_not_change_clusters(
    spark, table, monkeypatch
):
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 200)
    monkeypatch.setattr(shingles, "MAX_BUCKETS", 2)
    texts = {
        1: prose(1, 200),
        2: prose(2, 200),
        3: replace_random_words(prose(1, 200), 0, 1),
        4: prose(2, 200),
        5: "",
        6: "alone",
    }
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        clusters_df = find_duplicate_clusters(table(DOCUMENT_SCHEMA, texts.items()))
    assert dict(collect_tuples(clusters_df.drop("kept"))) == {
        1: 1,
        2: 2,
        3: 1,
        4: 2,
        5: 5,
        6: 6,
    }


def test_job_matches_brute_force_on_sample_documents(spark, tiny_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in query_duckdb(tiny_data, "FROM documents").to_pylist()
    }
    assert dict(
        collect_tuples(jobs.similar_documents(spark, tiny_data).drop("kept"))
    ) == brute_force_duplicate_clusters(texts)


def test_handles_edge_case_rows(table):
    long_text = prose("long", 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words."),
        (6, "two  WORDS"),
        (7, "two other"),
    ]
    rows += [
        (8, long_text),
        (9, replace_random_words(long_text, 0, 300)),
        (10, long_text[:200_000] + prose("tail", 70_000)),
    ]
    rows += [
        (11, "said twice"),
        (11, "said twice"),
        (None, "no id"),
        (12, "***"),
        (13, "###"),
    ]
    documents_df = table(
        f"{DOCUMENT_SCHEMA}, version string, kept int, input_row int",
        [(*row, "v", 0, None) for row in rows],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_tuples(deduplicated_df.drop("text"), "doc_id") == [
        (doc_id, "v", 0, None) for doc_id in (1, 2, 3, 5, 7, 8, 10, 11, 12, 13)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_handles_empty_and_single_row_input(table, rows):
    assert collect_tuples(find_duplicate_clusters(table(DOCUMENT_SCHEMA, rows))) == [
        (doc_id, doc_id, True) for doc_id, _ in rows
    ]
