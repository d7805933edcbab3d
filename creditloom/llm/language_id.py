"""Language identification: train a classifier on labelled documents and predict each document's language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    row_number,
)

from creditloom.llm.language_model import LanguageModel, extract_normalized_words, train
from creditloom.llm.rows import restore_columns, stash_columns, deterministic_uniform
from creditloom.llm.tasks import release_memory, ship_library
from creditloom.llm.words import iter_chunk_slices
from creditloom.operators.columns import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 2000


def fit_language_model(
    labelled_df: DataFrame,
    *,
    max_documents: int = 4000,
    max_characters: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on a stratified sample of whole documents.

    ``max_documents`` and ``max_characters`` are split equally between languages. Each language is sampled up to and
    including the document that reaches either quota. The id is only used for sampling. Rows with a NULL label or text
    are ignored; if no rows remain, the model has no languages.
    """
    valid_df = labelled_df.select(
        col(label_column).cast("string").alias("label"),
        col(text_column).alias("text"),
        deterministic_uniform("language sample", id_column, text_column).alias("draw"),
    ).where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    label_counts = valid_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} values, so it does not name languages"
        )
    doc_quota, char_quota = (
        max(limit // max(len(label_counts), 1), 1)
        for limit in (max_documents, max_characters)
    )

    sampling_rates = [
        (label, (2 * doc_quota + 50) / count) for label, count in label_counts
    ]
    sampling_rates = create_small_df(
        labelled_df.sparkSession, sampling_rates, "label string, rate double"
    )
    downsampled_df = valid_df.join(broadcast(sampling_rates), "label").where(
        "draw < rate"
    )
    label_window = Window.partitionBy("label").orderBy("draw")
    preceding_chars = F.sum(length("text")).over(
        label_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_quota = (row_number().over(label_window) <= doc_quota) & (
        coalesce(preceding_chars, lit(0)) < char_quota
    )
    sample = (
        downsampled_df.withColumn("within", within_quota)
        .where("within")
        .select("label", "draw", "text")
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    model = train(sample["text"].combine_chunks(), sample["label"].to_pylist())
    release_memory()
    return model


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_confidence: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag.

    A prediction is rejected unless its score exceeds ``min_confidence``. It depends only on the full text, so duplicate
    rows get the same result. Ties go to the language that sorts first.

    Text that is NULL, empty or has no letters is labelled ``und`` with score 0 and rejected. Text in a script not seen
    in training is assigned a known language, also with score 0. A model with no languages labels every text ``und``,
    but only rejects those without letters.

    The three output columns overwrite existing columns of the same name, and all other columns are preserved. Empty
    input returns no rows.
    """
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            _predict(broadcast_model.value, texts[chunk], min_confidence)
            for chunk in iter_chunk_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(predictions)

    # Mark the UDF nondeterministic, or Spark would inline it into a downstream filter and classify every text twice.
    predictions_df = stash_columns(
        documents, found=predict_language.asNondeterministic()(text_column)
    )
    return restore_columns(
        predictions_df,
        **{name: col("found")[name] for name in ("lang_pred", "score", "rejected")},
    )


def _predict(
    model: LanguageModel, texts: pa.Array, min_confidence: float
) -> pa.StructArray:
    words = extract_normalized_words(texts)
    has_letters = np.diff(words.bounds) > 0
    label_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    rejected = ~has_letters
    if model.languages:
        probabilities = model.probabilities(words)[has_letters]
        label_ids[has_letters], scores[has_letters] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
        rejected |= scores <= min_confidence
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_ids)
    return pa.StructArray.from_arrays(
        [labels, scores, rejected], ["lang_pred", "score", "rejected"]
    )
