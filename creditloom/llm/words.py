"""Dictionary-encoded word sequences, so that expensive work runs once per distinct word, not per occurrence."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import lengths_to_offsets

# Maximum amount of text that a task processes at once. A larger text gets its own chunk and is never split.
CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 10_000


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the words ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def respelt(self, replacements: pa.Array) -> TokenizedTexts:
        """Return the texts with each distinct word mapped to its replacement, dropping words that become empty."""
        encoded = pc.if_else(
            pc.equal(replacements, ""), None, replacements
        ).dictionary_encode()
        index = encoded.indices.fill_null(-1).to_numpy()[self.index]
        dropped_idx = np.flatnonzero(index < 0)
        return TokenizedTexts(
            encoded.dictionary,
            np.delete(index, dropped_idx),
            self.bounds - np.searchsorted(dropped_idx, self.bounds),
        )


def split_words(texts: pa.Array, *, ascii_space_only: bool = False) -> TokenizedTexts:
    """Split texts on whitespace. A NULL text has no words."""
    split = pc.ascii_split_whitespace if ascii_space_only else pc.utf8_split_whitespace
    word_lists = split(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    words = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )
    return words.respelt(words.distinct)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices within ``CHUNK_BYTES`` and ``CHUNK_ROWS``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert Arrow strings to Python strings, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()
