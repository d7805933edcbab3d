"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import functools

import numpy as np

from creditloom.llm.arrays import splitmix64

# Features are processed in blocks of this size so that the arrays fit in the CPU cache.
_BLOCK_SIZE = 256
_DRAWS_PER_SAMPLE = 5


def compute_minhash_signature(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a signature of ``n_samples`` hashes for a set of distinct 64-bit features with positive weights."""
    features = features.view(np.uint64)
    log_weights = np.log(weights, dtype=np.float32)
    sample_idx = np.arange(n_samples)
    min_log_key = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(features), _BLOCK_SIZE):
        block = slice(start, start + _BLOCK_SIZE)
        draws = _uniform_draws(features[block], n_samples)
        step = -np.log(draws[0] * draws[1])
        scale = -np.log(draws[2] * draws[3])
        shift = draws[4]
        level = np.floor(log_weights[block] / step + shift)
        log_key = np.log(scale) - step * (level - shift + 1)

        min_idx = log_key.argmin(axis=1)
        block_hashes = splitmix64(features[block][min_idx]) + level[
            sample_idx, min_idx
        ].astype(np.int64).view(np.uint64)
        signature = np.where(
            log_key[sample_idx, min_idx] < min_log_key, block_hashes, signature
        )
        min_log_key = np.minimum(min_log_key, log_key[sample_idx, min_idx])
    return signature


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples to a signed 64-bit key. Different bands get different keys."""
    position_salts = splitmix64(np.arange(1, len(signature) + 1, dtype=np.uint64))
    return (
        splitmix64(signature + position_salts)
        .reshape(n_bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )


def _uniform_draws(features: np.ndarray, n_samples: int) -> np.ndarray:
    """Numbers strictly between 0 and 1 by draw, sample and feature, which depend on nothing else."""
    salts, multipliers = _hash_constants(n_samples)
    hashes = splitmix64(features + salts).astype(np.uint32)
    # The top 23 bits of each product become the mantissa of a float between 1 and 2, with the lowest bit set.
    bits = (hashes * multipliers) >> np.uint32(9) | np.uint32(0x3F800001)
    return bits.view(np.float32) - np.float32(1)


@functools.cache
def _hash_constants(n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    constants = splitmix64(
        np.arange(1, _DRAWS_PER_SAMPLE * (n_samples + 1) + 1, dtype=np.uint64)
    )
    constants = constants.reshape(_DRAWS_PER_SAMPLE, n_samples + 1, 1)
    return constants[:, :1], constants[:, 1:].astype(np.uint32) | np.uint32(1)
