from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import jobs, mixing
from creditloom.llm.mixing import TemperedTarget, mix_documents, compute_sampling_rates
from creditloom.llm.topics import add_topic_and_token_count
from tests.support import get_executed_plan, collect_tuples

TARGETS = {
    "source": {"0": 2, "1": 1, "2": 1},
    "lang": TemperedTarget(0),
    "topic": {"0": 0.7, "1": 0.3},
}
SHARES = [np.array([0.5, 0.25, 0.25]), np.array([0.5, 0.5]), np.array([0.7, 0.3])]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a skewed corpus: one source has two thirds of the rows, and language is correlated with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "greatest(id % 6 - 3, 0) AS source",
        "int(id % 7 < 2 + greatest(id % 6 - 3, 0)) AS lang",
        "int(id % 11 < 5) AS topic",
        "1 + id % 97 AS n_tokens",
    )


def to_dense_arrays(rates_df):
    tokens, rates = np.zeros((2, 3, 2, 2))
    for values, n_tokens, rate in rates_df.collect():
        cell = tuple(map(int, values))
        tokens[cell], rates[cell] = n_tokens, rate
    return tokens, rates


def marginal_sums(cube):
    return [cube.sum(axis=other_axes) for other_axes in ((1, 2), (0, 2), (0, 1))]


@pytest.mark.parametrize("max_unshuffled", [0, 1000])
def test_rates_match_reference_raking(corpus, monkeypatch, max_unshuffled):
    monkeypatch.setattr(mixing, "MAX_UNSHUFFLED_CELLS", max_unshuffled)
    tokens, rates = to_dense_arrays(compute_sampling_rates(corpus, TARGETS, budget=0.2))
    fitted = tokens.copy()
    for axis in [0, 1, 2] * 100:
        factor = 0.2 * tokens.sum() * SHARES[axis] / marginal_sums(fitted)[axis]
        fitted *= factor.reshape([-1 if dim == axis else 1 for dim in range(3)])
    np.testing.assert_allclose(rates, fitted / tokens, rtol=1e-3)


@pytest.mark.usefixtures("as_if_large")
def test_raking_many_cells_avoids_windows_and_single_partition(table, monkeypatch):
    plans = []
    original_materialize = mixing.materialize

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(mixing, "MAX_UNSHUFFLED_CELLS", 0)
    monkeypatch.setattr(mixing, "materialize", materialize_spy)
    documents_df = table(
        "lang string, n_tokens int", [(None, 30), ("aa", 10), ("bb", 0)]
    )
    rates_df = compute_sampling_rates(
        documents_df, {"lang": TemperedTarget(0)}, budget=0.3
    )
    assert {values[0]: rate for values, _, rate in rates_df.collect()} == pytest.approx(
        {None: 0.2, "aa": 0.6, "bb": 0}
    )
    assert not re.search("Window|Coalesce 1", "".join(plans))


def test_other_cells_compensate_for_capped_cell(corpus):
    tokens, rates = to_dense_arrays(
        compute_sampling_rates(corpus, TARGETS, budget=0.55)
    )
    assert rates.max() == 1
    for marginal, target_shares in zip(marginal_sums(tokens * rates), SHARES):
        np.testing.assert_allclose(
            marginal / (0.55 * tokens.sum()), target_shares, atol=2e-4
        )


@pytest.mark.parametrize(("budget", "max_repeats"), [(0.4, 1), (2.0, 10)])
def test_sample_matches_target_marginals_regardless_of_partitioning(
    corpus, budget, max_repeats
):
    sample = mix_documents(
        corpus, TARGETS, budget=budget, max_repeats=max_repeats
    ).toArrow()
    target_tokens = budget * corpus.groupBy().sum("n_tokens").first()[0]
    for column, shares in zip(TARGETS, SHARES):
        np.testing.assert_allclose(
            np.bincount(sample[column], sample["n_tokens"]) / target_tokens,
            shares,
            atol=0.012,
        )
    copy_counts = Counter(sample["doc_id"].to_pylist())
    assert max(copy_counts.values()) == np.max(sample["copy_no"]) <= max_repeats
    resampled_df = mix_documents(
        corpus.repartition(3), TARGETS, budget=budget, max_repeats=max_repeats
    )
    assert Counter(resampled_df.toArrow()["doc_id"].to_pylist()) == copy_counts


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_infeasible_targets(table, caplog):
    rows = [
        (1, None, 10),
        (1, None, 10),
        (None, "a", 5),
        (3, "a", None),
        (4, "a", -2),
        (5, "other", 9),
        (6, "b", 0),
    ]
    documents_df = table(
        "doc_id long, source string, n_tokens int, cell int, RATE int",
        [(*row, 8, 9) for row in rows],
    )
    mixed_df = mix_documents(
        documents_df, {"source": {None: 4, "a": 1, "b": 1, "absent": 50}}, budget=1.0
    )
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "n_tokens",
        "cell",
        "rate",
        "copy_no",
    ]
    assert Counter(collect_tuples(mixed_df)) == Counter(
        (*row, 8, 1.0, 1) for row in rows[:5]
    )
    assert "cannot meet all targets" in caplog.text


def test_handles_empty_input_and_rejects_negative_weights(corpus):
    assert mix_documents(corpus.limit(0), TARGETS, budget=0.5).isEmpty()
    with pytest.raises(ValueError, match="negative weight"):
        compute_sampling_rates(corpus, {"source": {"0": -1}}, budget=0.5)


def test_adds_topic_and_token_count(table):
    texts = [
        None,
        "",
        " a\tBANK loan\nprice price ",
        "price loan",
        "word " * 200_000 + "theorem",
    ]
    result_df = add_topic_and_token_count(
        table("n int, text string, words int", [(*row, 0) for row in enumerate(texts)])
    )
    expected = [
        (0, "general"),
        (0, "general"),
        (5, "finance"),
        (2, "commerce"),
        (200_001, "science"),
    ]
    assert (
        collect_tuples(result_df.orderBy("n").select("n_tokens", "topic")) == expected
    )


def test_job_avoids_python_udfs_and_text_shuffle(spark, small_data):
    mixed_df = jobs.mixed_documents(spark, small_data)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Exchange hash", get_executed_plan(mixed_df)
    )
    assert (
        0.4
        < mixed_df.count() / jobs.read_table(spark, small_data, "documents").count()
        < 0.6
    )
