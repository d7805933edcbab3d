"""URL classification by allow/block rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    log2,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from creditloom.llm.rows import bounded_sample, restore_columns, stash_columns
from creditloom.llm.urls import (
    ALLOW,
    BLOCK,
    match_longest_rule,
    extract_host,
    extract_path,
    extract_query,
)
from creditloom.operators.columns import to_aliased_columns
from creditloom.operators.joins import skew_aware_join
from creditloom.sources.workspace import materialize

# Target encoding pseudo-count: shrinks each suffix's block rate towards the overall rate with the weight of this many URLs.
SMOOTHING = 10
_TRAINING_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted GBT model, the counts of labelled and blocked URLs per suffix, and the overall block rate.

    ``trees`` is None if the labels had fewer than two classes. Every URL is then scored with the overall block rate,
    which is 0 if there were no labels.
    """

    trees: GBTClassificationModel | None
    suffix_counts: DataFrame
    blocked_share: float


def fit_url_classifier(
    labelled: DataFrame,
    *,
    max_training_rows: int = 200_000,
    n_trees: int = 20,
    depth: int = 4,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlClassifier:
    """Count the suffixes of all labelled URLs and fit a GBT model on a hash sample of up to ``max_training_rows`` URLs.

    URLs are deduplicated and count as blocked if any of their rows is. Rows with a NULL URL or label are ignored. To
    prevent target leakage, training splits the URLs into two folds and encodes each with the other's suffix counts.
    """
    labels = labelled.select(
        col(url_column).alias("url"), col(label_column).cast("boolean").alias("blocked")
    )
    urls = (
        labels.dropna()
        .groupBy("url")
        .agg(*to_aliased_columns(label="double(max(blocked))"))
    )
    urls = materialize(
        urls.selectExpr("*", "xxhash64(url) < 0 AS in_first_half"), "labelled_urls"
    )
    n_urls, block_rate = urls.selectExpr("count(*)", "coalesce(avg(label), 0)").first()

    suffixes = urls.select(
        "label",
        "in_first_half",
        posexplode(array(*_suffix_keys())).alias("kind", "suffix"),
    )
    counts = to_aliased_columns(
        n_urls="count(*)",
        n_blocked="sum(label)",
        first_urls="count_if(in_first_half)",
        first_blocked="sum(if(in_first_half, label, 0))",
    )
    counts = materialize(
        suffixes.groupBy("kind", "suffix").agg(*counts), "suffix_counts"
    )

    sample = materialize(
        bounded_sample(urls, "url", n_urls, max_training_rows), "url_sample"
    )
    if sample.select("label").distinct().count() < 2:
        return UrlClassifier(None, counts, block_rate)
    train_df = _add_features(sample, counts, block_rate, from_other_half=True)
    n_partitions = math.ceil(min(n_urls, max_training_rows) / _TRAINING_ROWS_PER_TASK)
    train_df = materialize(train_df.select("url", "label", "features"), "url_examples")
    train_df = train_df.repartition(n_partitions).sortWithinPartitions("url")
    estimator = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=2, seed=0
    )
    return UrlClassifier(estimator.fit(train_df), counts, block_rate)


def label_by_rules(
    pages: DataFrame, rules: Mapping[str, str], *, url_column: str = "url"
) -> DataFrame:
    """Return each ``url`` that matches a rule with its ``blocked`` label, as input for ``fit_url_classifier``."""
    verdict = match_longest_rule(
        extract_host(url_column), extract_path(url_column), rules
    )["verdict"]
    return pages.select(
        col(url_column).alias("url"), (verdict == BLOCK).alias("blocked")
    ).dropna()


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    classifier: UrlClassifier,
    *,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (NULL if none), the ``verdict`` and the model's ``block_score``.

    If no rule matches, the verdict is ``block`` when the score is strictly above the threshold and ``allow`` otherwise.
    A NULL URL is treated as an empty string; these and URLs without ``://`` have an empty host and path. URLs are never
    truncated and duplicate rows are retained. The added columns overwrite existing columns of the same name; all other
    columns are preserved. An empty input returns no rows.
    """
    url = coalesce(url_column, lit(""))
    df = stash_columns(pages, url=url, host=extract_host(url), path=extract_path(url))
    score = lit(classifier.blocked_share)
    if classifier.trees is not None:
        df = classifier.trees.transform(
            _add_features(df, classifier.suffix_counts, classifier.blocked_share)
        )
        score = vector_to_array(col("probability"))[1]
    df = df.withColumns(
        {"score": score, "decided": match_longest_rule(col("host"), col("path"), rules)}
    )
    return restore_columns(
        df,
        host=col("host"),
        path=col("path"),
        rule=col("decided.rule"),
        verdict=coalesce(
            "decided.verdict", when(col("score") > threshold, BLOCK).otherwise(ALLOW)
        ),
        block_score=col("score"),
    )


def extract_lexical_features(url: Column) -> dict[str, Column]:
    """Return the lexical features of a non-NULL URL, keyed by name. Entropy is in bits per character."""
    host = extract_host(url)
    path = extract_path(url)
    query = extract_query(url)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "entropy": _entropy(url),
        "n_parameters": count_matches(query, "[^&]+"),
        "n_numeric_parameters": count_matches(query, "=[0-9]+(?=&|$)"),
    }


def _entropy(text: Column) -> Column:
    characters = array_distinct(array_remove(split(text, ""), ""))
    probabilities = transform(
        characters,
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return aggregate(
        probabilities, lit(0.0), lambda acc, p: acc - coalesce(p * log2(p), lit(0.0))
    )


def _suffix_keys() -> list[Column]:
    """Return the target encoding keys: the TLD, last two host labels, file extension and first path directory."""
    host = extract_host("url")
    path = extract_path("url")
    return [
        substring_index(host, ".", -1),
        substring_index(host, ".", -2),
        lower(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
        regexp_extract(path, "^/([^/]*)/", 1),
    ]


def _add_features(
    df: DataFrame, counts: DataFrame, prior_rate: float, from_other_half: bool = False
) -> DataFrame:
    """Add a ``features`` vector for the ``url`` column: lexical features plus each suffix's smoothed block rate."""
    n_urls, n_blocked = (
        expr(
            f"if(in_first_half, n_{metric} - first_{metric}, first_{metric})"
            if from_other_half
            else f"n_{metric}"
        )
        for metric in ("urls", "blocked")
    )
    smoothed_rate = coalesce(
        (n_blocked + SMOOTHING * prior_rate) / (n_urls + SMOOTHING), lit(prior_rate)
    )
    suffix_columns = [f"suffix_{kind}" for kind in range(len(_suffix_keys()))]
    df = df.withColumns(dict(zip(suffix_columns, _suffix_keys())))

    # Join the counts to the distinct suffix combinations, which are far fewer than the URLs.
    join_keys = (
        [*suffix_columns, "in_first_half"] if from_other_half else suffix_columns
    )
    rates = df.select(*join_keys).distinct()
    rate_columns = [f"share_of_{key}" for key in suffix_columns]
    for kind, (key, rate_column) in enumerate(zip(suffix_columns, rate_columns)):
        kind_counts = counts.where(col("kind") == kind).withColumnRenamed("suffix", key)
        rates = (
            rates.join(kind_counts, key, "left")
            .withColumn(rate_column, smoothed_rate)
            .drop(*counts.columns)
        )
    features = array(
        *extract_lexical_features(col("url")).values(), *rate_columns
    ).cast("array<double>")
    df = skew_aware_join(df, materialize(rates, "suffix_shares"), join_keys)
    return df.withColumn("features", array_to_vector(features))
