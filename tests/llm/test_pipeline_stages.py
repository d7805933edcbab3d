"""Tests for each stage in isolation, on synthetic edge-case rows that upstream stages would normally filter out."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from creditloom.llm.tokenizer import Vocabulary
from tests.llm.made_up import SYLLABLES, prose
from tests.support import collect_tuples

# Input column names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = "lang_pred score rejected input_row line marks version kept topic n_tokens rate draw start ids".split()
EXTRA_COLUMNS = ", ".join(f"{name} int" for name in CONFLICTING_COLUMNS)
DOCUMENT_SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA_COLUMNS}"
BOILERPLATE_TEXT = "kami tora suneho"
NULL_TEXTS = (100, 101)
EMPTY_TEXTS = (102, 103)
REPEATED = 7
UNLABELLED = 104


def make_edge_case_rows():
    languages = list(SYLLABLES)
    rows = [
        (
            n,
            f"{prose(n, 120, languages[n % 3])}\n{BOILERPLATE_TEXT}",
            languages[n % 3],
            f"s{n % 8}",
            0,
        )
        for n in range(60)
    ]
    rows += [(n, None, "aa", "s0", None) for n in NULL_TEXTS] + [
        (n, "", None, None, 0) for n in EMPTY_TEXTS
    ]
    rows += [rows[REPEATED], (UNLABELLED, prose("bare", 120, "bb"), None, None, None)]
    rows += [
        (105, prose("long", 60_000), "aa", "s1", 0),
        (None, prose("no id", 120), "aa", "s2", 0),
    ]
    return [(*row, *range(len(CONFLICTING_COLUMNS))) for row in rows]


@pytest.fixture
def apply(spark, table, tmp_path):
    return lambda stage, rows: stage(spark, table(DOCUMENT_SCHEMA, rows), str(tmp_path))


def test_language_stage_drops_only_texts_without_letters(apply):
    rows = make_edge_case_rows()
    expected = [
        (doc_id, text, lang or "bb", *rest)
        for doc_id, text, lang, *rest in rows
        if text
    ]
    assert Counter(
        collect_tuples(apply(corpus_pipeline.keep_known_languages, rows))
    ) == Counter(expected)


def test_boilerplate_stage_keeps_all_rows_and_removes_line_at_threshold(apply):
    rows = make_edge_case_rows()
    texts = [row[1] and row[1].removesuffix(f"\n{BOILERPLATE_TEXT}") for row in rows]
    lengths = [None if text is None else len(text) for text in texts]
    expected = [
        (row[0], text, *row[2:4], length, *row[5:])
        for row, text, length in zip(rows, texts, lengths)
    ]
    assert Counter(
        collect_tuples(apply(corpus_pipeline.strip_boilerplate, rows))
    ) == Counter(expected)


def test_dedup_stage_deduplicates_repeated_rows_and_empty_texts(apply):
    rows = make_edge_case_rows()
    expected = {row for row in rows if row[0] not in (None, max(EMPTY_TEXTS))}
    assert Counter(
        collect_tuples(apply(corpus_pipeline.keep_one_of_each_copy, rows))
    ) == Counter(expected)


def test_mixing_stage_returns_unchanged_rows_and_samples_duplicates_together(apply):
    rows = make_edge_case_rows() * 2
    sample = Counter(collect_tuples(apply(corpus_pipeline.sample_mixture, rows)))
    assert sample and sample.items() < Counter(rows).items()


def test_packing_stage_packs_every_token_of_every_row(spark, apply):
    rows = make_edge_case_rows()
    token_offsets = Vocabulary.load(spark).encode(pa.array([row[1] for row in rows]))[1]
    expected = Counter()
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for row, start, end in zip(rows, token_offsets, token_offsets[1:]):
        expected[row[0]] += end - start + 1
    for segment in (
        apply(corpus_pipeline.pack_sequences, rows).orderBy("offset").collect()
    ):
        assert segment.offset == tokens_per_sequence[segment.sequence_id]
        tokens_per_doc[segment.doc_id] += segment.length
        tokens_per_sequence[segment.sequence_id] += segment.length
    assert tokens_per_doc == expected and max(tokens_per_sequence.values()) == 2048


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_all_null_row(apply, name):
    result_df = apply(
        dict(corpus_pipeline.STAGES)[name], [(None,) * (5 + len(CONFLICTING_COLUMNS))]
    )
    assert result_df.count() == (name in ("line_dedup", "packing"))
