"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve
their input columns. ``run`` writes each stage's output to Parquet and reads it back for the next stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from creditloom.llm.boilerplate import remove_boilerplate
from creditloom.llm.jobs import (
    EOS_TOKEN_ID,
    MIXTURE_BUDGET,
    MIXTURE_TARGETS,
    MAX_SEQUENCE_LENGTH,
    read_table,
)
from creditloom.llm.language_id import fit_language_model, identify_languages
from creditloom.llm.mixing import mix_documents
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.packing import pack_documents
from creditloom.llm.rows import restore_columns, stash_columns
from creditloom.llm.tokenizer import Vocabulary
from creditloom.llm.topics import add_topic_and_token_count
from creditloom.sources import files
from creditloom.sources.publishing import publish
from creditloom.sources.workspace import resolve_output_folder, materialize_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill a NULL ``lang`` with the predicted language.

    Texts that are NULL, empty, contain no letters or tie between two languages are dropped. Long texts are not
    truncated. NULLs in other columns, duplicate rows and extra columns are preserved. Empty input gives empty output.
    """
    identified = identify_languages(
        _select_working_columns(docs, "text", "lang"), fit_language_model(docs)
    )
    return restore_columns(
        identified.where("NOT rejected"), lang=coalesce("lang", "lang_pred")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. Widely duplicated articles keep their lines so that one copy survives.

    All rows are kept, including duplicates and rows with a NULL id, and ``n_chars`` is recomputed. NULL and empty
    texts are unchanged, and long texts are not truncated. A NULL source is not counted as a source, and a line exactly
    at the threshold is removed. Extra columns are preserved. Empty input gives empty output.
    """
    cleaned = remove_boilerplate(docs, spare_copies=True, count_column=None)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    One row is kept per id, and rows with a NULL id are dropped. NULL texts never match, empty texts match each other,
    and long texts are compared in full. A pair exactly at the similarity threshold counts as a match. Extra columns
    are preserved. Empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and topics.

    Sampling depends only on the id, so duplicate rows are kept or dropped together, as are rows with a NULL id.
    A NULL source or language is its own category, and topic ties resolve to the first topic. NULL and empty texts
    have zero weight, and long texts count in full. Extra columns are preserved. Empty input gives empty output.
    """
    annotated = add_topic_and_token_count(
        _select_working_columns(docs, "doc_id", "text", "source", "lang")
    )
    return restore_columns(
        mix_documents(annotated, MIXTURE_TARGETS, budget=MIXTURE_BUDGET)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its tokens, a position in a training sequence.

    All rows are packed, including duplicates and rows with a NULL id. A NULL or empty text yields only the EOS token,
    and a long text spans several sequences. Chunks of equal length are ordered by a hash of their id. Other columns
    are ignored. Empty input gives empty output.
    """
    return pack_documents(
        docs, Vocabulary.load(spark), capacity=MAX_SEQUENCE_LENGTH, end_id=EOS_TOKEN_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_copy),
    ("mixing", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage is written under its name to ``output_dir``, which defaults to a new folder in ``spark.checkpoint.dir``.
    Rerunning with the same ``output_dir`` resumes an interrupted run after its last completed stage.

    Stage one drops texts that are NULL, empty or contain no letters. Stage three drops duplicate rows and NULL ids.
    A NULL source or language is its own category in the mixture. Long texts are not truncated, and extra columns
    reach the last stage unchanged regardless of their names. Empty input gives empty output.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _load_or_compute_stage(
            spark, folder, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def _load_or_compute_stage(
    spark: SparkSession, folder: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if not files.exists(spark, files.join_path(folder, name)):
        publish(
            spark,
            folder,
            [name],
            lambda staging: materialize_parquet(
                compute(), files.join_path(staging, name)
            ),
        )
    return spark.read.parquet(files.join_path(folder, name))


def _select_working_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and stash the originals, so that columns added by an operator cannot overwrite them."""
    return stash_columns(docs, **{name: col(name) for name in columns})
