"""Line alignment by longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def find_common_lines(
    left_lines: Sequence[str], right_lines: Sequence[str]
) -> set[int]:
    """Return the positions in ``left_lines`` of a longest common subsequence with ``right_lines``."""
    line_ids = {
        line: line_id
        for line_id, line in enumerate(set(left_lines).intersection(right_lines))
    }
    positions = [
        position for position, line in enumerate(left_lines) if line in line_ids
    ]
    left, right = (
        [line_ids[line] for line in lines if line in line_ids]
        for lines in (left_lines, right_lines)
    )
    if left == right:
        return set(positions)
    return set(np.array(positions)[_lcs_mask(np.array(left), np.array(right))].tolist())


def _lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements of ``left`` that belong to the LCS."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) <= 1 or not len(right):
        inner_masks = [np.isin(left, right)]
    else:
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        inner_masks = [
            _lcs_mask(left[:mid], right[:split]),
            _lcs_mask(left[mid:], right[split:]),
        ]
    return np.concatenate(
        [np.ones(prefix_len, bool), *inner_masks, np.ones(suffix_len, bool)]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.argmax(np.append(left[: len(right)] != right[: len(left)], True)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line_id))
        )
    return lengths
