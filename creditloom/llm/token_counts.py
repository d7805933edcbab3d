"""Exact token statistics for a corpus, derived from a single histogram of document lengths in tokens."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit

from creditloom.llm.tasks import ColumnBatch, map_batches
from creditloom.llm.tokenizer import Vocabulary
from creditloom.llm.words import iter_chunk_slices
from creditloom.operators.columns import to_aliased_columns
from creditloom.operators.ordering import running_totals
from creditloom.sources.workspace import materialize


def compute_length_histogram(
    documents: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with its count ``n_docs`` and cumulative totals.

    ``docs_at_least`` and ``tokens_at_least`` cover the documents of at least that length, while ``total_docs`` and
    ``total_tokens`` cover all documents. ``share_at_most`` is the fraction of documents of at most that length, and
    ``truncated_total`` is the number of tokens left if every document is truncated to it. ``compute_truncation_stats``
    and ``compute_length_quantiles`` evaluate any other limit or quantile without rescanning the corpus.

    Every row is counted, including duplicates, and every text is encoded in full. NULL and empty texts have length 0.
    An empty input returns no rows. Other columns are not read.
    """

    def count_lengths(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        texts = batch.column(0)
        lengths = np.concatenate(
            [
                np.diff(vocabulary.encode(texts[chunk])[1])
                for chunk in iter_chunk_slices(texts)
            ]
        )
        yield dict(zip(("n_tokens", "n_docs"), np.unique(lengths, return_counts=True)))

    partial_counts = map_batches(
        documents.select(text_column), count_lengths, "n_tokens long, n_docs long"
    )
    counts = materialize(
        partial_counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")),
        "token_lengths",
    )
    cumulative = running_totals(
        counts,
        [],
        [desc("n_tokens")],
        {"docs": "n_docs", "tokens": "n_docs * n_tokens"},
    )
    return cumulative.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_so_far AS docs_at_least",
        "tokens_so_far AS tokens_at_least",
        "(docs_total - docs_so_far + n_docs) / docs_total AS share_at_most",
        "tokens_total - tokens_so_far + n_tokens * docs_so_far AS truncated_total",
        "docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut`` (truncated documents), ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    # The cumulative totals decrease with length, so their maximum above the limit belongs to the next larger length.
    aggregations = to_aliased_columns(
        docs_cut="max(if(n_tokens > context_limit, docs_at_least, 0))",
        their_tokens="max(if(n_tokens > context_limit, tokens_at_least, 0))",
        total_tokens="max(total_tokens)",
    )
    tokens_lost_expr = "their_tokens - context_limit * docs_cut"
    totals = exploded.groupBy("context_limit").agg(*aggregations)
    return totals.selectExpr(
        "context_limit",
        "docs_cut",
        f"total_tokens - ({tokens_lost_expr}) AS tokens_kept",
        f"{tokens_lost_expr} AS tokens_lost",
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """For each quantile ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share", explode(lit(list(quantiles)).cast("array<double>"))
    )
    return (
        exploded.where("share_at_most >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
