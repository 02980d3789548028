"""Improved consistent weighted sampling: Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching".

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity: the sum
of the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from crewledger.llm.words import hash_integers, window_hashes

# Small enough for a batch's random draws to fit in the CPU cache.
_ELEMENTS_PER_BATCH = 128

# Two uniform draws for each of the two Gamma(2, 1) variables, plus one for the shift.
_DRAWS = 5


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return ``count`` weighted MinHash samples of a set of 64-bit elements with positive weights.

    Each sample is a hash of the selected element and its quantized log weight.
    """
    min_log_ranks = np.full(count, np.inf)
    samples = np.zeros(count, np.uint64)
    columns = np.arange(count)
    seeds = hash_integers(
        hash_integers(elements) + np.arange(_DRAWS, dtype=np.uint64)[:, None]
    ).astype(np.uint32)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        uniform = _uniform(seeds[:, batch, None] * _multipliers(count))
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        shift = uniform[4]
        levels = np.floor(log_weights[batch, None] / step + shift)
        log_ranks = np.log(scale) - step * (levels - shift + 1)
        rows = log_ranks.argmin(axis=0)
        is_new_min = log_ranks[rows, columns] < min_log_ranks
        min_log_ranks[is_new_min] = log_ranks[rows, columns][is_new_min]
        samples[is_new_min] = (
            elements[batch][rows]
            ^ hash_integers(levels[rows, columns].astype(np.int64))
        )[is_new_min]
    return samples


def band_keys(samples: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket key for each band of ``rows_per_band`` samples."""
    keys = window_hashes(samples, rows_per_band)[::rows_per_band]
    return (keys + np.arange(len(keys), dtype=np.uint64)).view(np.int64)


@cache
def _multipliers(count: int) -> np.ndarray:
    return (hash_integers(np.arange(_DRAWS * count)).astype(np.uint32) | 1).reshape(
        _DRAWS, 1, count
    )


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Convert random 32-bit integers in place to uniform floats in the open interval (0, 1)."""
    bits >>= 9
    bits |= np.float32(1).view(np.uint32)
    floats = bits.view(np.float32)
    floats -= np.float32(1 - 2**-24)
    return floats
