"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

Word similarity is based on shared three-character subsequences, where each skipped character lowers the weight of an
occurrence. Inserting a character therefore only slightly reduces similarity to the original word, whereas it would
break every substring spanning that position. Words are padded with spaces so that word boundaries also contribute.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from crewledger.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    concat_ranges,
    run_offsets,
)
from crewledger.llm.words import hash_integers

ORDER = 3
DECAY = 0.6

# Occurrences that skip more characters are ignored, which keeps the cost linear in word length.
MAX_SKIPPED = 2

# Each occurrence is packed into one sortable integer: subsequence hash, word index and number of skipped characters.
_WORD_BITS, _SKIP_BITS = 14, 2
_CHARACTERS_PER_BATCH = 2**_WORD_BITS
_CODE_POINT_BITS = 21


class SubsequenceKernel:
    """Normalized kernel similarity to fixed landmark words, raised to ``power`` to suppress chance overlaps."""

    def __init__(self, landmarks: Sequence[str], power: int = 4):
        self._count, self._power = len(landmarks), power
        self._keys, self._landmarks, self._weights = _subsequences(landmarks)

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Return the similarity matrix, with one row per word and one column per landmark."""
        return np.vstack([np.zeros((0, self._count), np.float32), *self.blocks(words)])

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the similarity matrix in blocks of rows."""
        for row_slice in iter_row_slices(_padded_offsets(words), _CHARACTERS_PER_BATCH):
            keys, word_idx, weights = _subsequences(words[row_slice])
            starts = np.searchsorted(keys, self._keys)
            counts = np.searchsorted(keys, self._keys, "right") - starts
            matches = concat_ranges(starts, counts)
            n_rows = row_slice.stop - row_slice.start
            flat_idx = word_idx[matches] * self._count + np.repeat(
                self._landmarks, counts
            )
            sums = np.bincount(
                flat_idx,
                weights[matches] * np.repeat(self._weights, counts),
                n_rows * self._count,
            )
            yield sums.astype(np.float32).reshape(n_rows, self._count) ** self._power


def _padded_offsets(words: Sequence[str]) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)) + 2)


def _subsequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as sparse unit vectors: the subsequence hash, word index and weight per entry, sorted by hash."""
    if len(words) > 2**_WORD_BITS:
        raise ValueError(f"at most {2**_WORD_BITS} landmarks are supported")
    characters = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_idx = offsets_to_row_indices(_padded_offsets(words)).astype(np.uint64)
    packed = []
    for steps in combinations(range(1, ORDER + MAX_SKIPPED), ORDER - 1):
        starts = np.flatnonzero(word_idx[: -steps[-1]] == word_idx[steps[-1] :])
        subseq = characters[starts]
        for step in steps:
            subseq = subseq << _CODE_POINT_BITS | characters[starts + step]
        packed.append(
            (hash_integers(subseq) << _WORD_BITS | word_idx[starts]) << _SKIP_BITS
            | steps[-1] - ORDER + 1
        )
    occurrences = np.sort(np.concatenate(packed))
    run_starts = run_offsets(occurrences >> _SKIP_BITS)[:-1]
    skipped = (occurrences & 2**_SKIP_BITS - 1).astype(np.int64)
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[skipped], run_starts
    )
    entries = occurrences[run_starts] >> _SKIP_BITS
    word_idx = (entries & 2**_WORD_BITS - 1).astype(np.int64)
    return (
        entries >> _WORD_BITS,
        word_idx,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )
