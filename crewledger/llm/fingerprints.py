"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes ends a piece wherever it is a multiple of the block size. Boundaries are thus
content-defined, and an edit changes only the pieces it touches. Each piece contributes one signature character.
The fingerprint format is ``block size:signature:signature at twice that size:CRC-32 of the text``.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    exists,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_replace,
    sequence,
    split_part,
    substring,
    when,
)

from crewledger.functions.columns import as_column
from crewledger.llm.ragged import to_list
from crewledger.llm.tasks import apply_arrow_udf, sanitize_text
from crewledger.llm.words import hash_integers

WINDOW_BYTES = 7

# The block size is the smallest power of two for which this many blocks cover the text.
BLOCKS = 64

# Keep piece lengths within this factor of the block size, since repetitive text triggers in bursts or not at all.
BLOCK_SIZE_RATIO = 4

MAX_PIECES = BLOCKS * BLOCK_SIZE_RATIO

# Signatures must share a substring of this length, after collapsing repeated characters, to rule out chance matches.
MIN_COMMON_SUBSTRING_LENGTH = 3

_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic, bounded-length fingerprint of the full text. Null is treated as empty."""
    return apply_arrow_udf(_fingerprints, sanitize_text(text).cast("binary"), "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute fingerprint similarity as one minus the signatures' edit distance divided by the longer length.

    Returns 1 for equal fingerprints, including those of empty texts, 0 if they have no block size or no
    sufficiently long substring in common, and null if either fingerprint is null.
    """
    left, right = as_column(left), as_column(right)
    (size, fine, coarse), (other_size, other_fine, other_coarse) = _parse_fingerprint(
        left
    ), _parse_fingerprint(right)
    return (
        when(left == right, 1.0)
        .when(
            size == other_size,
            greatest(
                _signature_similarity(fine, other_fine),
                _signature_similarity(coarse, other_coarse),
            ),
        )
        .when(size == 2 * other_size, _signature_similarity(fine, other_coarse))
        .when(2 * size == other_size, _signature_similarity(coarse, other_fine))
        .when(left != right, 0.0)
    )


def fingerprint_bytes(content: bytes) -> str:
    hashes = rolling_hashes(content)
    block_size = 1 << max((len(content) - 1) // BLOCKS, 0).bit_length()
    return f"{block_size}:{_signature(hashes, block_size)}:{_signature(hashes, 2 * block_size)}:{crc32(content):08x}"


def rolling_hashes(content: bytes) -> np.ndarray:
    """Hash the sliding window of ``WINDOW_BYTES`` bytes ending at each byte, zero-padded at the start."""
    registers = np.ndarray(
        len(content), "<u8", bytes(7) + content + bytes(1), strides=(1,)
    )
    return hash_integers(registers >> 8 * (8 - WINDOW_BYTES))


def _signature(hashes: np.ndarray, block_size: int) -> str:
    triggers = [
        *(np.flatnonzero(hashes & (block_size - 1) == 0) + 1).tolist(),
        len(hashes),
    ]
    starts = []
    start = 0
    min_length = max(block_size // BLOCK_SIZE_RATIO, 1)
    while start < len(hashes):
        starts.append(start)
        start = min(
            triggers[bisect_left(triggers, start + min_length, hi=len(triggers) - 1)],
            start + block_size * BLOCK_SIZE_RATIO,
        )
    return _BASE64_ALPHABET[np.add.reduceat(hashes, starts) >> 58].tobytes().decode()


def _fingerprints(contents: pa.Array) -> pa.Array:
    return pa.array(map(fingerprint_bytes, to_list(contents)), pa.string())


def _parse_fingerprint(fingerprint: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(part_num)) for part_num in (1, 2, 3)
    )
    return block_size.cast("bigint"), fine, coarse


def _signature_similarity(left: Column, right: Column) -> Column:
    def has_common_substring(pair: Column) -> Column:
        starts = sequence(lit(1), length(pair[0]) - MIN_COMMON_SUBSTRING_LENGTH + 1)
        found = exists(
            starts,
            lambda start: pair[1].contains(
                substring(pair[0], start, MIN_COMMON_SUBSTRING_LENGTH)
            ),
        )
        return (length(pair[0]) >= MIN_COMMON_SUBSTRING_LENGTH) & found

    # The outer array binds the pair to a lambda variable, so it is not recomputed for every start position.
    collapsed_pair = array(
        array(*[regexp_replace(side, r"(.)\1+", "$1") for side in (left, right)])
    )
    similarity = 1 - levenshtein(left, right) / greatest(
        length(left), length(right), lit(1)
    )
    return when(exists(collapsed_pair, has_common_substring), similarity).otherwise(0.0)
