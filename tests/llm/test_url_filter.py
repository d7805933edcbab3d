"""Tests for URL filtering rules and the URL classifier. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from creditloom.llm import jobs
from creditloom.llm.jobs import URL_RULES
from creditloom.llm.url_filter import (
    fit_url_classifier,
    classify_urls,
    extract_lexical_features,
)
from tests.llm.made_up import words
from tests.support import collect_tuples

LABELLED_SCHEMA = "url string, blocked boolean"

# (url, host, path, matched rule, verdict), assuming the classifier blocks nothing.
CASES = [
    (
        "HTTP://WWW.Example.COM/en/A?x=/fr/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://awww.example.com/en/1",
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("x://net/fr/a://b.com/\nc", "net", "/fr/a://b.com/\nc", "net/fr/", "block"),
    ("https://example.com?/en/", "example.com", "", None, "allow"),
    ("https://Éxample.net:80/es/", "Éxample.net:80", "/es/", None, "allow"),
    (
        "https://a.net/es/" + "x1" * 100_000,
        "a.net",
        "/es/" + "x1" * 100_000,
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs have a random hex host, many query parameters, or a different TLD."""
    rng = random.Random(seed)
    for i in range(count):
        name, topic = words((seed, i), 2)
        blocked_urls = [
            f"http://{rng.getrandbits(48):x}.example/{topic}",
            f"https://{name}.example/{topic}?"
            + "&".join(f"{key}={rng.randrange(99)}" for key in "abcde"),
            f"https://{name}.invalid/{topic}/{i}",
        ]
        allowed_url = f"https://{name}.example/{topic}/{i}" + rng.choice(
            ["", "?page=2"]
        )
        yield (rng.choice(blocked_urls), True) if i % 3 == 0 else (allowed_url, False)


@pytest.mark.parametrize(
    "labels", [[], [("http://a.test/", False), (None, True), ("http://b.test/", None)]]
)
def test_url_parsing_and_rule_matching(table, labels):
    pages = table(
        "n int, url string, host int, decided int",
        [(n, case[0], 1, 2) for n, case in enumerate(CASES)] * 2,
    )
    classified_df = classify_urls(
        pages, URL_RULES, fit_url_classifier(table(LABELLED_SCHEMA, labels))
    )
    assert (
        collect_tuples(
            classified_df.orderBy("n").select("url", "host", "path", "rule", "verdict")
        )[::2]
        == CASES
    )
    assert collect_tuples(classified_df.groupBy("decided").count()) == [
        (2, 2 * len(CASES))
    ]


def test_lexical_features_match_expected_values(table):
    features = struct(
        *(
            column.alias(name)
            for name, column in extract_lexical_features(col("url")).items()
        )
    )
    rows = (
        table("url string", [("h://a-1.b/c/d?e=12&f#g",), ("aabc",), ("",)])
        .select(features)
        .collect()
    )
    full_url_features, short_url_features, empty_url_features = (
        row[0].asDict() for row in rows
    )
    assert full_url_features.pop("entropy") > short_url_features["entropy"] == 1.5
    assert list(full_url_features.values()) == [
        22,
        5,
        4,
        6,
        2,
        2,
        1,
        3 / 22,
        1 / 5,
        2,
        1,
    ]
    assert set(empty_url_features.values()) == {0}


@pytest.mark.usefixtures("as_if_large")
def test_classifier_generalizes_to_unseen_urls_and_rules_take_precedence(table):
    classifier = fit_url_classifier(
        table(LABELLED_SCHEMA, make_labelled_urls(0, 3000)),
        max_training_rows=1000,
        n_trees=4,
    )
    test_df = table(
        LABELLED_SCHEMA,
        [*make_labelled_urls(1, 600), *((case[0], None) for case in CASES)],
    )
    predictions = classify_urls(
        test_df.withColumn("features", lit(0)), {}, classifier
    ).collect()
    assert len(predictions) == 600 + len(CASES) and all(
        0 <= row.block_score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                (row.verdict == "block") == row.blocked
                for row in predictions
                if row.blocked is not None
            ]
        )
        > 0.98
    )

    overridden_df = classify_urls(test_df, {"invalid/": "allow"}, classifier).where(
        "rule IS NOT NULL"
    )
    assert collect_tuples(
        overridden_df.selectExpr("max(verdict)", "avg(block_score) > 0.8")
    ) == [("allow", True)]
    assert classify_urls(test_df.limit(0), URL_RULES, classifier).isEmpty()


def test_job_classifier_scores_agree_with_rule_verdicts(spark, small_data):
    verdicts = jobs.url_verdicts(spark, small_data).collect()
    assert (
        len({row.page_id for row in verdicts})
        == len(verdicts)
        == jobs.read_table(spark, small_data, "pages").count()
    )
    assert (
        np.mean(
            [
                (row.block_score > 0.5) == (row.verdict == "block")
                for row in verdicts
                if row.rule
            ]
        )
        > 0.98
    )
