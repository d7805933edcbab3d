"""Tests for language identification, including accuracy and calibration on held-out texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import jobs, language_id
from creditloom.llm.language_id import fit_language_model, identify_languages
from creditloom.llm.language_model import extract_normalized_words, train
from tests.llm.made_up import SYLLABLES, prose
from tests.support import (
    collect_by_key,
    get_executed_plan,
    query_duckdb,
    collect_tuples,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ROWS = [
    (seed, prose((seed, language), 50, language), language)
    for language in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def model():
    return train(
        pa.array([text for _, text, _ in ROWS]), [language for *_, language in ROWS]
    )


def test_held_out_accuracy_on_sample_documents(spark, small_data, monkeypatch):
    training_texts = []
    monkeypatch.setattr(
        language_id,
        "train",
        lambda texts, labels: training_texts.append(texts) or train(texts, labels),
    )
    predictions = collect_by_key(jobs.document_languages(spark, small_data), "doc_id")
    documents = query_duckdb(small_data, "FROM documents").to_pylist()
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
        for row in documents
    }
    held_out = [
        (row["lang"], predictions[row["doc_id"]])
        for row in documents
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                language == row["lang_pred"] and not row["rejected"]
                for language, row in held_out
            ]
        )
        > 0.99
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    assert set(training_texts[0].to_pylist()) <= {
        row["text"] for row in documents if not predictions[row["doc_id"]]["held_out"]
    }


def test_single_word_scores_are_calibrated(small_data):
    train_set, test_set = (
        query_duckdb(small_data, f"FROM documents WHERE doc_id % 2 = {parity}")
        for parity in (0, 1)
    )
    model = train(train_set["text"].combine_chunks(), train_set["lang"].to_pylist())
    pairs = [
        (word, row["lang"])
        for row in test_set.to_pylist()
        for word in row["text"].split()[::9]
        if word.isalpha()
    ]
    pairs = [
        pair
        for language in model.languages
        for pair in [p for p in pairs if p[1] == language][:1000]
    ]
    probabilities = model.probabilities(
        extract_normalized_words(pa.array([word for word, _ in pairs]))
    )
    is_correct = np.array(model.languages)[probabilities.argmax(axis=1)] == [
        language for _, language in pairs
    ]
    scores = probabilities.max(axis=1)
    for bin_mask in (scores < 0.8, scores >= 0.8):
        assert is_correct[bin_mask].mean() == pytest.approx(
            scores[bin_mask].mean(), abs=0.1
        )
    assert (
        is_correct[scores < 0.8].mean() < 0.8 < 0.95 < is_correct[scores >= 0.8].mean()
    )


def test_handles_edge_case_texts(table, model):
    mixed_language_text = f"{prose(1, 20_000, 'aa')} {prose(2, 80_000, 'bb')}"
    texts = [
        None,
        "",
        "12 + 3 \u0301",
        mixed_language_text,
        prose(3, 9, "cc").upper(),
        "совсем другое письмо " * 20,
    ]
    documents_df = table(
        "n int, text string, SCORE string, found int",
        [(*row, "x", 7) for row in enumerate(texts)] * 2,
    )
    result_df = identify_languages(documents_df, model)
    assert result_df.columns == ["n", "text", "score", "found", "lang_pred", "rejected"]
    rows = collect_tuples(
        result_df.select("n", "lang_pred", "rejected", "found", "score"), "n"
    )
    assert rows[::2] == rows[1::2]
    assert rows[:6:2] == [(n, "und", True, 7, 0) for n in range(3)]
    assert [row[1:3] for row in rows[6:10:2]] == [("bb", False), ("cc", False)]
    assert rows[10][2]
    assert identify_languages(documents_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("languages", [["aa"], ["aa", "bb"]])
def test_model_with_few_languages_rejects_unseen_scripts(table, languages):
    rows = [row for row in ROWS if row[2] in languages]
    model = train(
        pa.array([text for _, text, _ in rows]), [language for *_, language in rows]
    )
    texts = [
        "совсем другое письмо " * 20,
        "άλλη γραφή kami",
        f"{prose(0, 60)} цитата",
        prose(1, 5),
        None,
    ]
    predictions = (
        identify_languages(table("n int, text string", enumerate(texts)), model)
        .orderBy("n")
        .collect()
    )
    assert [row.rejected for row in predictions] == [True, True, False, False, True]
    assert predictions[0].score == 0 and predictions[0].lang_pred in languages


def test_filtering_result_evaluates_udf_once_without_shuffle(table, model):
    plan = get_executed_plan(
        identify_languages(table(LABELLED_SCHEMA, ROWS), model).where("NOT rejected")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_training_sample_is_bounded_and_keeps_rare_languages(table, monkeypatch):
    monkeypatch.setattr(
        language_id, "train", lambda texts, labels: (texts.to_pylist(), labels)
    )
    labelled_df = table(
        LABELLED_SCHEMA,
        [
            *((n, f"text {n:05}", "common") for n in range(3000)),
            (0, "x", "rare"),
            (1, "y", None),
        ],
    )
    assert fit_language_model(labelled_df, max_documents=20)[1] == ["common"] * 10 + [
        "rare"
    ]
    assert fit_language_model(labelled_df, max_characters=50)[1] == ["common"] * 3 + [
        "rare"
    ]
    assert fit_language_model(labelled_df, max_documents=20) == fit_language_model(
        labelled_df.repartition(3), max_documents=20
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "aa"), (2, "word", None), (None, "12", "aa")]]
)
def test_model_without_labels_rejects_only_texts_without_letters(table, rows):
    model = fit_language_model(table(LABELLED_SCHEMA, rows))
    result_df = identify_languages(table("text string", [("1",), ("a",)]), model)
    assert collect_tuples(result_df, "text") == [
        ("1", "und", 0, True),
        ("a", "und", 0, False),
    ]
