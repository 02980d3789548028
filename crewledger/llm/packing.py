"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its squared piece lengths).
Pieces are placed longest first. Each goes to the best-fitting sequence with enough capacity in all three dimensions,
using the measures from Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

Pieces are hash-partitioned into pools that are packed independently. Each pool has the same length distribution as
the corpus, so partitioning costs about one partially filled sequence per pool.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from crewledger.llm.tasks import prepare_workers
from crewledger.llm.token_ids import ID_TYPE, DocumentTokenizer
from crewledger.operators.sizing import get_shuffle_partitions

POOL_DOCUMENTS = 16_384


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the best-fit heuristic.

    ``attention`` is a fraction of the cost of a single full-length piece. A piece that exceeds this limit by itself
    gets its own sequence. ``weights`` apply to tokens, documents and attention, each normalized by its capacity.
    The ``norm`` measure picks the sequence left with the least remaining capacity. The ``dot`` measure picks the one
    whose remaining capacity has the highest cosine similarity to the piece's demand.
    """

    tokens: int = 4096
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    measure: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention, self.weights[0]) <= 0:
            raise ValueError(
                f"{self} needs positive capacities and a weight for tokens"
            )
        if self.measure not in ("norm", "dot"):
            raise ValueError(f"the measure must be norm or dot, not {self.measure}")


class OpenSequences:
    """Tracks the sequences in one pool that have remaining capacity."""

    def __init__(self, capacity: SequenceCapacity):
        self._measure = capacity.measure
        self._empty = np.array(
            [
                capacity.tokens,
                capacity.documents,
                capacity.attention * capacity.tokens**2,
            ],
            float,
        )
        self._scale = np.array(capacity.weights) / self._empty
        self._room = np.zeros((3, 64))
        self._numbers: list[int] = []
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence number and the piece's offset in it."""
        demand = np.array([length, 1, length**2], float)
        slot = self._best_slot(demand)
        remaining = self._room[:, slot]
        placement = self._numbers[slot], int(self._empty[0] - remaining[0])
        remaining -= demand
        if remaining.min() < 1:
            remaining[:] = self._room[:, len(self._numbers) - 1]
            self._numbers[slot] = self._numbers[-1]
            self._numbers.pop()
        return placement

    def _best_slot(self, demand: np.ndarray) -> int:
        # Sequences at the document limit are already closed, so only tokens and attention need checking.
        tokens, _, attention = self._room[:, : len(self._numbers)]
        slots = np.flatnonzero((tokens >= demand[0]) & (attention >= demand[2]))
        if len(slots) == 0:
            return self._new_slot()
        remaining = self._room[:, slots]
        weights = self._scale**2
        if self._measure == "norm":
            return slots[(weights @ (remaining - demand[:, None]) ** 2).argmin()]
        return slots[
            ((weights * demand) @ remaining / np.sqrt(weights @ remaining**2)).argmax()
        ]

    def _new_slot(self) -> int:
        slot = len(self._numbers)
        if slot == self._room.shape[1]:
            self._room = np.hstack([self._room, self._room])
        self._room[:, slot] = self._empty
        self._numbers.append(self._started)
        self._started += 1
        return slot


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: SequenceCapacity = SequenceCapacity(),
    carried: Mapping[str, Column] | None = None,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are split, into full-length pieces and a remainder. ``carried`` defines
    columns to derive from a piece's ``ids`` and return instead, which avoids shuffling the token ids.

    Null or empty text yields a piece containing only the end token. All rows are packed, including those with null
    or duplicate ids. Ties in length are broken by id, so the result is independent of input partitioning.
    Empty input returns no rows, and extra columns are ignored.
    """
    prepare_workers()
    num_pools = max(1, ceil(documents.count() / pool_documents))
    carried = {"ids": col("ids")} if carried is None else carried
    pieces = _split_into_pieces(
        documents.select("doc_id", tokenizer.ids("text").alias("ids")), capacity.tokens
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        *[column.alias(name) for name, column in carried.items()],
        xxhash64("doc_id", "piece", "ids").alias("_draw"),
    )
    return (
        pieces.withColumn("_pool", pmod("_draw", lit(num_pools)).cast("int"))
        .repartitionById(min(num_pools, get_shuffle_partitions(documents)), "_pool")
        .sortWithinPartitions("_pool", desc("length"), "doc_id", "piece", "_draw")
        .withColumn("_place", _assign_placements(capacity, "_pool", "length"))
        .select(*pieces.drop("_draw").columns, "_place.*")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces in order."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(tokenized: DataFrame, max_tokens: int) -> DataFrame:
    max_bytes = max_tokens * ID_TYPE.itemsize
    starts = sequence(lit(1), F.length("ids"), lit(max_bytes))
    pieces = transform(starts, lambda start: substring("ids", start, max_bytes))
    return tokenized.select(
        "doc_id", posexplode(pieces).alias("piece", "ids")
    ).withColumns(
        {
            "start": col("piece").cast("bigint") * max_tokens,
            "length": (F.length("ids") / ID_TYPE.itemsize).cast("bigint"),
        }
    )


def _assign_placements(
    capacity: SequenceCapacity, pool_col: str, length_col: str
) -> Column:
    """Assign each piece a ``sequence_id`` and ``offset`` using an Arrow UDF.

    Only pool ids and lengths are sent to Python. Rows arrive sorted, so the UDF only holds one pool's open sequences.
    """

    def place_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_pool, sequences = None, None
        for pool_ids, lengths in batches:
            placements = []
            for pool_id, length in zip(pool_ids.to_pylist(), lengths.to_pylist()):
                if pool_id != current_pool:
                    current_pool = pool_id
                    sequences = OpenSequences(capacity)
                sequence_number, offset = sequences.place(length)
                placements.append(
                    {"sequence_id": pool_id << 32 | sequence_number, "offset": offset}
                )
            yield pa.array(placements)

    # Each placement depends on the preceding rows, so Spark must not filter or reorder them ahead of the UDF.
    return arrow_udf(
        place_pieces, "sequence_id bigint, offset bigint"
    ).asNondeterministic()(pool_col, length_col)
