"""Byte-level BPE that orders merges with a bucket priority queue indexed by a hierarchical bitmap.

The symbols of a pre-token form a linked list. Each merge rank has a bucket of candidate positions, and a two-level
bitmap tracks the non-empty buckets, so find-first-set yields the next rank directly. Entries invalidated by an
adjacent merge are deleted lazily: they stay in their bucket and are skipped when popped. Runtime is therefore
near-linear in the pre-token length, whereas rescanning for the best pair is quadratic.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from crewledger.llm.ragged import from_binary, to_binary
from crewledger.llm.tasks import WordCache, apply_arrow_udf, per_worker, sanitize_text
from crewledger.llm.token_ids import ID_TYPE

# Pre-tokenization pattern for the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_SHIFT = 8
_WORD_MASK = 2**_WORD_SHIFT - 1


class RankQueue:
    """Priority queue of merge candidates, ordered by lowest rank and then leftmost position."""

    def __init__(self, ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(ranks)]
        self._words = [0] * ((ranks >> _WORD_SHIFT) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            self._words[rank >> _WORD_SHIFT] |= 1 << (rank & _WORD_MASK)
            self._summary |= 1 << (rank >> _WORD_SHIFT)
        heappush(bucket, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield (rank, position) until the queue is empty, including entries pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            word_index = (summary & -summary).bit_length() - 1
            word = words[word_index]
            lowest_bit = word & -word
            rank = word_index << _WORD_SHIFT | lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                words[word_index] = word ^ lowest_bit
                if word == lowest_bit:
                    self._summary = summary & (summary - 1)
            yield rank, position


def merge_bytes(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Return the token ids of one pre-token. ``queue`` is empty on entry and exit, so it can be reused."""
    get_rank = ranks.get
    push = queue.push
    size = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # Symbols are indexed by their start offset; ``pair_ranks`` holds the rank of merging each with the next symbol.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size - 1))
    pair_ranks = [get_rank(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            push(rank, start)
    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        right = next_start[start]
        end = next_start[start] = next_start[right]
        pair_ranks[start] = pair_ranks[right] = None
        if end < size:
            prev_start[end] = start
            pair_ranks[start] = rank = get_rank(piece[start : next_start[end]])
            if rank is not None:
                push(rank, start)
        if start:
            left = prev_start[start]
            pair_ranks[left] = rank = get_rank(piece[left:end])
            if rank is not None:
                push(rank, left)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


@dataclass(frozen=True)
class ByteBpe:
    """Column functions for a BPE vocabulary, defined by the contents of a rank file and a split pattern.

    Each row is encoded independently, without truncation or special tokens. Null is treated as empty when
    encoding and decoding.
    """

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with one Base64 token and rank per line. Its contents ship to executors with the tasks."""
        return cls(Path(path).read_bytes(), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, packed as described in ``token_ids``."""
        return apply_arrow_udf(
            lambda texts: per_worker(_Codec, self).encode(texts),
            sanitize_text(text),
            "binary",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. An out-of-vocabulary id raises an error."""
        return apply_arrow_udf(
            lambda rows: per_worker(_Codec, self).decode(rows),
            coalesce(ids, lit(b"")),
            "binary",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF call, returning a struct of the ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            codec = per_worker(_Codec, self)
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return apply_arrow_udf(
            encode_and_decode, sanitize_text(text), "ids binary, decoded binary"
        )


class _Codec:
    def __init__(self, vocabulary: ByteBpe):
        lines = (line.split() for line in vocabulary.rank_file.splitlines() if line)
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._split = regex.compile(vocabulary.pattern).findall
        self._piece_ids = WordCache(
            partial(_packed_ids, ranks, RankQueue(len(self._tokens)))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        row_pieces = pa.array(
            [self._split(text, concurrent=False) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        pieces = row_pieces.flatten().dictionary_encode()
        piece_ids = pa.array(self._piece_ids(pieces.dictionary), pa.binary())
        return _concat_parts_by_row(
            piece_ids.take(pieces.indices), row_pieces.offsets.to_numpy()
        )

    def decode(self, rows: pa.Array) -> pa.Array:
        ids, offsets = from_binary(rows, ID_TYPE)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return _concat_parts_by_row(tokens, offsets)


def _packed_ids(
    ranks: Mapping[bytes, int], queue: RankQueue, pieces: list[str]
) -> Iterator[bytes]:
    for piece in pieces:
        ids = merge_bytes(piece.encode(), ranks, queue)
        yield pack(f"<{len(ids)}I", *ids)


def _concat_parts_by_row(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    content, part_offsets = from_binary(parts)
    return to_binary(content, part_offsets[offsets])
