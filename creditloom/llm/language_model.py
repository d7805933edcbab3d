"""A language classifier that mean-pools hashed subword embeddings and applies a linear softmax layer."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    splitmix64,
    concat_ranges,
)
from creditloom.llm.words import TokenizedTexts, split_words, to_python_strings

N_BUCKETS = 1 << 18
EMBEDDING_DIM = 16
MAX_NGRAM_LENGTH = 5

# Subwords use far more memory than their words, so generate them in chunks of this many words.
_WORDS_PER_CHUNK = 4096

# Training examples are spans of up to this many words, so that the model also learns to classify short texts.
_WORDS_PER_EXAMPLE = 32
_BATCH_SIZE = 64
_MIN_STEPS = 400
_EMBEDDING_LEARNING_RATE = 40.0
_OUTPUT_LEARNING_RATE = 0.02

# Every fifth document per language is held out for calibration. Confidence grows with length up to the word limit.
_HOLDOUT_INTERVAL = 5
_CONFIDENCE_WORD_LIMIT = 128
_CALIBRATION_EXAMPLES = 4000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``alphabet`` holds the characters seen in the training data.

    Logits are calibrated by temperature scaling, with an inverse temperature of ``sharpness * n_words ** growth``.
    """

    languages: tuple[str, ...]
    alphabet: str
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability of each language for each text tokenized by ``extract_normalized_words``.

        A softmax always favours one of its classes, so probabilities are scaled down by the fraction of words with no
        character in ``alphabet``. Text in an unseen script therefore scores 0, however few languages the model has.
        """
        n_words = np.diff(words.bounds)
        in_alphabet = pc.match_substring_regex(
            words.distinct, f"[{self.alphabet}]"
        ).to_numpy(zero_copy_only=False)
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(~in_alphabet[words.index]), words.bounds)
        )
        return (
            _softmax(self.logits(words) * self.scale(n_words))
            * (1 - n_unknown / np.maximum(n_words, 1))[:, None]
        )

    def logits(self, words: TokenizedTexts) -> np.ndarray:
        """Return uncalibrated logits. Subword embeddings are summed once per distinct word, then pooled per text."""
        word_sums = np.hstack(
            [self._word_sums(chunk) for chunk in _chunk_words(words.distinct)]
        )
        text_indices = lengths_to_row_indices(np.diff(words.bounds))
        n_texts = len(words.bounds) - 1
        text_sums = np.column_stack(
            [
                np.bincount(text_indices, values[words.index], n_texts)
                for values in word_sums
            ]
        )
        return text_sums[:, 1:] / np.maximum(text_sums[:, :1], 1) @ self.output

    def scale(self, n_words: np.ndarray) -> np.ndarray:
        """Return the inverse temperature for each text length, as a column vector."""
        return (
            self.sharpness * np.clip(n_words, 1, _CONFIDENCE_WORD_LIMIT) ** self.growth
        )[:, None]

    def _word_sums(self, words: pa.Array) -> np.ndarray:
        """Return one column per word, holding its subword count followed by the sum of its subword embeddings."""
        buckets, word_indices = hash_subwords(words)
        sums = [
            np.bincount(word_indices, dim_values[buckets], len(words))
            for dim_values in self.embeddings.T
        ]
        return np.array([np.bincount(word_indices, minlength=len(words)), *sums])


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, stripping digits and punctuation and dropping words with no letters."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", ""
    )
    return words.respelt(
        pc.if_else(pc.match_substring_regex(normalized, r"\pL"), normalized, "")
    )


def hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of each character n-gram. Words are padded to mark their boundaries."""
    padded = "".join(f" {word} " for word in to_python_strings(words))
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_indices = lengths_to_row_indices(pc.utf8_length(words).to_numpy() + 2)
    hashes = splitmix64(code_points)
    is_letter = code_points != ord(" ")
    ngrams = [(hashes[is_letter], word_indices[is_letter])]
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes = splitmix64(hashes[:-1] + code_points[shift:])
        within_word = word_indices[shift:] == word_indices[:-shift]
        ngrams.append((hashes[within_word], word_indices[shift:][within_word]))
    hashes, word_indices = map(np.concatenate, zip(*ngrams))
    return (hashes & np.uint64(N_BUCKETS - 1)).view(np.int64), word_indices


def train(texts: pa.Array, labels: Sequence[str], seed: int = 0) -> LanguageModel:
    """Fit by stochastic gradient descent and calibrate on held-out documents. Texts without letters are ignored."""
    words = extract_normalized_words(texts)
    valid_indices = np.flatnonzero(np.diff(words.bounds))
    languages, label_ids = np.unique(
        np.array(labels, object)[valid_indices], return_inverse=True
    )
    if not len(languages):
        return LanguageModel(
            (), "", np.zeros((N_BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32)
        )

    docs_by_language = [
        valid_indices[label_ids == label_id] for label_id in range(len(languages))
    ]
    holdout_docs = [
        docs[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL] for docs in docs_by_language
    ]
    rng = np.random.default_rng(seed)
    train_sampler = _PassageSampler(
        words, list(map(np.setdiff1d, docs_by_language, holdout_docs)), rng
    )
    embeddings, output_weights = _train_weights(train_sampler, rng)
    if len(languages) < EMBEDDING_DIM:
        # Both layers are linear, so their product gives the same logits from a smaller embedding table.
        embeddings = embeddings @ output_weights
        output_weights = np.eye(len(languages), dtype=np.float32)
    alphabet = "".join(sorted(set("".join(to_python_strings(words.distinct)))))
    model = LanguageModel(
        tuple(languages), alphabet, np.asfortranarray(embeddings), output_weights
    )
    calibration_docs = [
        holdout if len(holdout) else docs
        for holdout, docs in zip(holdout_docs, docs_by_language)
    ]
    return _calibrate_temperature(model, _PassageSampler(words, calibration_docs, rng))


@dataclass(frozen=True)
class _PassageSampler:
    """Samples labelled word spans from random positions in the given documents, uniformly across languages."""

    words: TokenizedTexts
    documents: list[np.ndarray]
    random: np.random.Generator

    def draw(
        self, n_samples: int, max_length: int
    ) -> tuple[TokenizedTexts, np.ndarray]:
        doc_counts = np.array([len(docs) for docs in self.documents])
        label_ids = self.random.integers(len(doc_counts), size=n_samples)
        doc_indices = np.concatenate(self.documents)[
            lengths_to_offsets(doc_counts)[label_ids]
            + self.random.integers(doc_counts[label_ids])
        ]
        starts = self.words.bounds[doc_indices]
        ends = self.words.bounds[doc_indices + 1]
        lengths = np.minimum(
            np.rint(max_length ** self.random.random(n_samples)).astype(np.int64),
            ends - starts,
        )
        word_indices = self.words.index[
            concat_ranges(self.random.integers(starts, ends - lengths + 1), lengths)
        ]
        return (
            TokenizedTexts(
                self.words.distinct, word_indices, lengths_to_offsets(lengths)
            ),
            label_ids,
        )


def _train_weights(
    sampler: _PassageSampler, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy for about one epoch, with a learning rate that decays linearly to zero."""
    buckets, n_subwords = map(
        np.concatenate,
        zip(*map(_group_subwords_by_word, _chunk_words(sampler.words.distinct))),
    )
    subword_offsets = lengths_to_offsets(n_subwords)
    # Initialise embeddings to zero, so that subwords not seen in training do not favour any language.
    embeddings = np.zeros((N_BUCKETS, EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(sampler.documents))
    ).astype(np.float32)

    n_steps = max(
        _MIN_STEPS, len(sampler.words.index) // (_BATCH_SIZE * _WORDS_PER_EXAMPLE // 4)
    )
    for lr_scale in np.linspace(1, 0, n_steps, endpoint=False, dtype=np.float32):
        batch, label_ids = sampler.draw(_BATCH_SIZE, _WORDS_PER_EXAMPLE)
        batch_buckets = buckets[
            concat_ranges(subword_offsets[batch.index], n_subwords[batch.index])
        ]
        offsets = lengths_to_offsets(n_subwords[batch.index])[batch.bounds]
        pooling_weights = (1 / np.diff(offsets)).astype(np.float32)[:, None]
        hidden = (
            np.add.reduceat(embeddings[batch_buckets], offsets[:-1]) * pooling_weights
        )
        grad_logits = _softmax(hidden @ output_weights)
        grad_logits[np.arange(_BATCH_SIZE), label_ids] -= 1

        updates = np.repeat(
            -lr_scale
            * _EMBEDDING_LEARNING_RATE
            * pooling_weights
            * (grad_logits @ output_weights.T),
            np.diff(offsets),
            axis=0,
        )
        np.add.at(
            embeddings.ravel(),
            (batch_buckets[:, None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)).ravel(),
            updates.ravel(),
        )
        output_weights -= (
            lr_scale * _OUTPUT_LEARNING_RATE / _BATCH_SIZE * (hidden.T @ grad_logits)
        )
    return embeddings, output_weights


def _calibrate_temperature(
    model: LanguageModel, holdout_sampler: _PassageSampler
) -> LanguageModel:
    """Return the model with the length-dependent temperature that maximises held-out likelihood in a grid search."""
    examples, label_ids = holdout_sampler.draw(
        _CALIBRATION_EXAMPLES, _CONFIDENCE_WORD_LIMIT
    )
    logits = model.logits(examples)
    n_words = np.diff(examples.bounds)

    def log_loss(candidate: LanguageModel) -> float:
        likelihood = _softmax(logits * candidate.scale(n_words))[
            np.arange(len(label_ids)), label_ids
        ]
        return -np.log(likelihood + 1e-6).mean()

    param_grid = itertools.product(
        np.geomspace(0.25, 4, 17).tolist(), np.linspace(0, 0.5, 6).tolist()
    )
    return min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in param_grid
        ),
        key=log_loss,
    )


def _chunk_words(words: pa.Array) -> list[pa.Array]:
    return [
        words.slice(offset, _WORDS_PER_CHUNK)
        for offset in range(0, max(len(words), 1), _WORDS_PER_CHUNK)
    ]


def _group_subwords_by_word(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buckets, word_indices = hash_subwords(words)
    return buckets[np.argsort(word_indices, kind="stable")].astype(
        np.int32
    ), np.bincount(word_indices)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
