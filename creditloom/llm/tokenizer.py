"""Batch text encoding with a pretrained tokenizer."""

from __future__ import annotations

import functools
import os
import re
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from creditloom.llm.arrays import from_binary
from creditloom.llm.words import split_words, to_python_strings

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Maximum entry count and word length for each worker's token ID cache: about 60 MB in total.
MAX_REMEMBERED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 40

# A plain word consists of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = "!#$%&)*,.:;?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


class Encoder:
    """Produces the same token IDs as a ``tokenizers`` tokenizer, without added special tokens, padding or truncation.

    A tokenizer that drops whitespace encodes a word the same way in any position. In that case each distinct word is
    encoded once and the texts are assembled from the cached IDs, which is many times faster.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.dtype = np.dtype(
            np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        )
        self._word_ids = _WordIdCache(tokenizer, self.dtype.char)
        probe = " It's  a\tprobe,\r\n\v\f42 of the words. "
        encode_uncached = self._word_ids.in_full
        self._drops_white_space = encode_uncached(probe) == b"".join(
            map(encode_uncached, probe.split())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as one flat array, plus the text offsets. NULL is treated as empty."""
        if not self._drops_white_space:
            encoded = [
                self._word_ids.in_full(text or "") for text in to_python_strings(texts)
            ]
            return from_binary(pa.array(encoded, pa.binary()), self.dtype)
        words = split_words(texts, ascii_space_only=True)
        encoded = list(
            map(self._word_ids.__getitem__, to_python_strings(words.distinct))
        )
        self._word_ids.make_room()
        ids, word_offsets = from_binary(
            pa.array(encoded, pa.binary()).take(words.index), self.dtype
        )
        return ids, word_offsets[words.bounds]


class _WordIdCache(dict[str, bytes]):
    """Lazily populated cache that maps each word to its token IDs, packed as bytes."""

    def __init__(self, tokenizer: Tokenizer, type_code: str) -> None:
        self._tokenizer = tokenizer
        self._type_code = type_code
        self._merge = tokenizer.model.tokenize
        self._symbols = _build_fast_path_symbols(tokenizer)

    def in_full(self, text: str) -> bytes:
        return array(
            self._type_code, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def make_room(self) -> None:
        """Evict the newest entries if the cache is over capacity. Frequent words tend to be inserted first."""
        if len(self) > MAX_REMEMBERED_WORDS:
            for _ in range(len(self) - MAX_REMEMBERED_WORDS * 3 // 4):
                self.popitem()

    def __missing__(self, word: str) -> bytes:
        plain_match = self._symbols and _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            ids = self.in_full(word)
        elif (stem := plain_match[1].lower()) != word:
            return self[stem] + self[plain_match[2]]
        else:
            tokens = self._merge(
                word if word.isascii() else word.translate(self._symbols)
            )
            ids = array(self._type_code, [token.id for token in tokens]).tobytes()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _build_fast_path_symbols(tokenizer: Tokenizer) -> dict[int, str]:
    """Build the translation table from letters to model symbols for the plain-word fast path.

    If the tokenizer only lowercases a plain word and splits off its punctuation, such words can be passed directly to
    the model at a third of the cost. For any other tokenizer the table is empty.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    symbols = {
        ord(letter): "".join(pre_tokenize(letter))
        for letter in _LETTERS
        if not letter.isascii()
    }
    expected = [_LETTERS.lower().translate(symbols)]
    added_token_chars = [
        set(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    ]
    only_lowercases = all(
        pre_tokenize(_LETTERS + mark) == expected + pre_tokenize(mark)
        for mark in _PUNCTUATION
    )
    return (
        symbols
        if only_lowercases
        and not any(
            chars <= set(_LETTERS + _PUNCTUATION) for chars in added_token_chars
        )
        else {}
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. ``dtype`` is the narrowest type that fits its token IDs."""

    definition: Broadcast[str]
    dtype: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a local ``tokenizers`` JSON file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        return cls(
            spark.sparkContext.broadcast(definition), _get_encoder(definition).dtype
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Call ``Encoder.encode`` on an encoder that is cached for the lifetime of the worker."""
        return _get_encoder(self.definition.value).encode(texts)


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)
