"""Jobs that run each corpus operator with its production settings on a directory of Parquet tables.

The input tables are ``pages`` (page_id, url, html), ``documents`` (doc_id, text, lang, source, n_chars) and
``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import itertools
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, length

from creditloom.llm.arrays import from_binary
from creditloom.llm.boilerplate import MIN_SITES, remove_boilerplate
from creditloom.llm.embedding_duplicates import find_duplicate_components
from creditloom.llm.html_extraction import extract_main_text
from creditloom.llm.language_id import fit_language_model, identify_languages
from creditloom.llm.mixing import TemperedTarget, mix_documents
from creditloom.llm.near_duplicates import SimilarityConfig, find_duplicate_clusters
from creditloom.llm.nearest_neighbours import top_k_inner_products
from creditloom.llm.packing import pack_documents
from creditloom.llm.token_counts import compute_length_histogram
from creditloom.llm.tokenizer import Vocabulary
from creditloom.llm.topics import add_topic_and_token_count
from creditloom.llm.url_filter import fit_url_classifier, classify_urls, label_by_rules
from creditloom.llm.urls import ALLOW, BLOCK
from creditloom.llm.vectors import is_finite
from creditloom.sources import files

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# Temperature sampling flattens the source distribution most and the topic distribution least. The token budget is
# half of the corpus.
MIXTURE_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.9),
}
MIXTURE_BUDGET = 0.5

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``, which can be any path that Spark supports."""
    return spark.read.parquet(files.join_path(folder, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    ``URL_RULES`` take precedence where they match. The matched URLs are also the training data for the tree model that
    classifies the rest.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages_df, URL_RULES, fit_url_classifier(label_by_rules(pages_df, URL_RULES))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, with blocks joined by spaces, and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    texts_df = extracted_df.select(
        "page_id", "url", array_join("blocks", " ").alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def quantised_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``.

    Components are first quantised by rounding down to multiples of 1/256, so that scores and ties are exact.
    """
    finite_df = read_table(spark, data_dir, "embeddings").where(is_finite("embedding"))
    quantised_df = finite_df.selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS embedding"
    )
    return top_k_inner_products(
        quantised_df.where(col("vec_id") % query_every == 0), quantised_df, k
    )


def token_lengths(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Compute the exact histogram of document token counts, with totals, shares and the effect of each length limit."""
    return compute_length_histogram(
        read_table(spark, data_dir, "documents"), Vocabulary.load(spark, tokenizer_file)
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, min_cosine: float = 0.93
) -> DataFrame:
    """Return each vector's edges to same-label near duplicates, its connected component and whether it is kept."""
    return find_duplicate_components(
        read_table(spark, data_dir, "embeddings"), min_cosine
    )


def similar_documents(
    spark: SparkSession, data_dir: str, *, threshold: float = SimilarityConfig.threshold
) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps the document."""
    return find_duplicate_clusters(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are flagged ``held_out`` and not used for training."""
    documents_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "text",
        "lang",
        "crc32(CAST(string(doc_id) AS binary)) % 3 = 1 AS held_out",
    )
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences and return the position and token checksum of each document piece.

    ``ids_crc32`` is computed over the piece's token ids, encoded as little-endian unsigned 32-bit integers.
    """
    vocabulary = Vocabulary.load(spark, tokenizer_file)
    token_dtype = vocabulary.dtype

    @arrow_udf("long")
    def checksum(encoded_ids: pa.Array) -> pa.Array:
        token_ids, offsets = from_binary(encoded_ids, token_dtype)
        return pa.array(
            [
                zlib.crc32(token_ids[start:end].astype("<u4"))
                for start, end in itertools.pairwise(offsets)
            ]
        )

    documents_df = read_table(spark, data_dir, "documents")
    packed_df = pack_documents(
        documents_df, vocabulary, capacity=capacity, end_id=EOS_TOKEN_ID
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def mixed_documents(
    spark: SparkSession, data_dir: str, *, budget: float = MIXTURE_BUDGET, seed: int = 0
) -> DataFrame:
    """Sample documents to match ``MIXTURE_TARGETS``, returning each with its topic, word count and sampling rate."""
    documents_df = add_topic_and_token_count(read_table(spark, data_dir, "documents"))
    return mix_documents(documents_df, MIXTURE_TARGETS, budget=budget, seed=seed).drop(
        "copy_no"
    )


def texts_without_boilerplate(
    spark: SparkSession, data_dir: str, *, min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines that occur in at least ``min_sites`` sources, and count the lines removed from each document."""
    cleaned_df = remove_boilerplate(
        read_table(spark, data_dir, "documents"), min_sites=min_sites
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines_removed")
