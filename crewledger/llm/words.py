"""Dictionary-encode the words in a batch of texts so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.ragged import lengths_to_offsets, offsets_to_row_indices

# The SplitMix64 multipliers and increment (2**64 divided by the golden ratio).
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: flat ``codes`` index into ``vocabulary``, and ``offsets`` mark the text boundaries."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace (space, and tab through carriage return) and encode the words."""
        return cls.of_parts(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_parts(cls, split_texts: pa.ListArray) -> Words:
        """Dictionary-encode pre-split texts, dropping empty and whitespace-only tokens."""
        encoded = split_texts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_blank = (
            pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        return cls(
            encoded.dictionary,
            codes[non_blank],
            lengths_to_offsets(non_blank)[split_texts.offsets.to_numpy()],
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_indices(self.offsets)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    hashes = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, indexed by the window's start position."""
    hashes = hash_integers(values)
    num_windows = max(len(values) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= _GOLDEN_GAMMA
        windows += hashes[offset : offset + num_windows]
    return windows
