"""Rejoin words that have been split into fragments by whitespace, as in "b ad ly".

Texts are scanned with whitespace removed. A run of any number of fragments is joined if it is about as long as a
marker word and either starts with the marker's first half or ends with its second half. The string kernel can then
score the whole word wherever it was split, even if one character was also inserted, deleted or substituted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.ragged import (
    distinct_pairs,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)
from crewledger.llm.string_kernel import MAX_SKIPPED

# Polynomial rolling hash modulo 2**64, so the hash of any substring can be computed from two prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 16
_WORDS_PER_BATCH = 2**15


def rejoin_split_words(
    vocabulary: pa.Array,
    codes: np.ndarray,
    text_idx: np.ndarray,
    markers: Sequence[str],
) -> tuple[np.ndarray, list[str]]:
    """Return the position of each matching run's first fragment, and the rejoined words. Runs never span texts."""
    run_starts = [np.zeros(0, np.int64)]
    rejoined_words = []
    if not markers:
        return run_starts[0], rejoined_words
    lengths = pc.utf8_length(vocabulary).to_numpy()
    non_empty = np.flatnonzero(lengths[codes])
    halves = _hash_marker_halves(markers)
    overlap = max(map(len, markers)) + MAX_SKIPPED
    for batch_start in range(0, len(non_empty), _WORDS_PER_BATCH):
        positions = non_empty[batch_start : batch_start + _WORDS_PER_BATCH + overlap]
        chars = from_binary(vocabulary.take(codes[positions]))[0].tobytes().decode()
        offsets = lengths_to_offsets(lengths[codes[positions]])
        starts, ends = _find_matching_runs(chars, offsets, halves)
        valid = (starts < _WORDS_PER_BATCH) & (
            text_idx[positions[starts]] == text_idx[positions[ends - 1]]
        )
        run_starts.append(positions[starts[valid]])
        rejoined_words += [
            chars[a:b]
            for a, b in zip(
                offsets[starts[valid]].tolist(), offsets[ends[valid]].tolist()
            )
        ]
    return np.concatenate(run_starts), rejoined_words


def _hash_marker_halves(
    markers: Sequence[str],
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return sorted marker-half hashes and run lengths by half width. Second halves use negative widths and lengths."""
    entries = defaultdict(set)
    for marker in markers:
        middle = len(marker) // 2
        for half, direction in ((marker[:middle] or marker, 1), (marker[middle:], -1)):
            key = int(_code_points(half) @ _powers(_HASH_BASE, len(half) + 1)[1:])
            lengths = range(len(marker) - 1, len(marker) + MAX_SKIPPED + 1)
            entries[direction * len(half)].update(
                (key, direction * length) for length in lengths
            )
    columns = {width: zip(*sorted(pairs)) for width, pairs in entries.items()}
    return {
        width: (np.array(keys, np.uint64), np.array(lengths))
        for width, (keys, lengths) in columns.items()
    }


def _find_matching_runs(
    chars: str, offsets: np.ndarray, halves: dict[int, tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each matching run of two or more fragments, as indices into ``offsets``."""
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(_code_points(chars) * _powers(_HASH_BASE, len(sums))[1:], out=sums[1:])
    inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(sums))
    index_by_offset = np.full(len(sums) + 1, -1)
    index_by_offset[offsets] = np.arange(len(offsets))
    pairs = []
    for width, (keys, lengths) in halves.items():
        lows = offsets + min(width, 0)
        highs = offsets + max(width, 0)
        hashes = (
            sums.take(highs, mode="clip") - sums.take(lows, mode="clip")
        ) * inverses.take(lows, mode="clip")
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[keys >> 64 - _FILTER_BITS] = True
        anchors = np.flatnonzero(prefilter[hashes >> 64 - _FILTER_BITS])
        starts = np.searchsorted(keys, hashes[anchors])
        counts = np.searchsorted(keys, hashes[anchors], "right") - starts
        anchors = np.repeat(anchors, counts)
        endpoints = index_by_offset[
            np.clip(
                offsets[anchors] + lengths[concat_ranges(starts, counts)], -1, len(sums)
            )
        ]
        pairs.append(
            np.stack([anchors, endpoints])[
                :, (endpoints >= 0) & (abs(endpoints - anchors) > 1)
            ]
        )
    return distinct_pairs(*np.sort(np.hstack(pairs), axis=0))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)
