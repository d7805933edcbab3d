"""Heuristic topic labels and token counts for documents that lack them, using only Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    coalesce,
    element_at,
    explode,
    lit,
    lower,
    size,
    split,
)

from creditloom.llm.rows import restore_columns, stash_columns

DEFAULT_TOPIC = "general"

# Lowercase keywords for each broad topic.
TOPIC_KEYWORDS = {
    "commerce": ("buy", "discount", "order", "price", "sale", "shipping"),
    "finance": ("bank", "credit", "debt", "interest", "loan", "payment"),
    "legal": ("copyright", "court", "licence", "license", "licensed", "rights"),
    "science": ("experiment", "hypothesis", "protein", "research", "study", "theorem"),
    "software": ("api", "code", "function", "password", "server", "software"),
}


def add_topic_and_token_count(
    documents: DataFrame,
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the whitespace-delimited word count, and the ``topic`` with the most distinct keyword matches.

    Ties go to the topic listed first. Texts with no matches are labelled ``general``, as are NULL texts, which have
    zero tokens. The two columns overwrite existing columns of the same name; all other columns are preserved.
    """
    words = split(lower(coalesce(text_column, lit(""))), r"\s+")
    all_keywords = lit(
        [word for topic_words in keywords.values() for word in topic_words]
    ).cast("array<string>")
    # A generator is evaluated once per row, whereas a projection could be inlined into every expression that uses it.
    df = stash_columns(documents, words=explode(array(words)))
    df = df.withColumn("found", explode(array(array_intersect("words", all_keywords))))
    match_counts = array(
        lit(0),
        *(
            size(array_intersect("found", lit(list(topic_words))))
            for topic_words in keywords.values()
        ),
    )
    topic = element_at(
        lit([DEFAULT_TOPIC, *keywords]),
        array_position(match_counts, array_max(match_counts)).cast("int"),
    )
    return restore_columns(
        df, n_tokens=size(array_remove("words", "")).cast("long"), topic=topic
    )
