"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many distinct shingles as words, so one row per shingle would be many times the corpus size.
Instead, texts are partitioned into chunks and shingles into buckets. Each chunk sends each bucket one packed request
listing its shingles and their counts in the chunk, and the bucket responds with their IDF in the same order. This
limits skew: even a shingle that occurs in a third of all texts adds only one entry per chunk to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from crewledger.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    concat_ranges,
    run_offsets,
    to_binary,
    to_list,
)
from crewledger.llm.tasks import SLICE_BYTES, per_worker, prepare_workers
from crewledger.llm.words import Words, hash_integers, window_hashes
from crewledger.operators.sizing import get_shuffle_partitions

# The high bits of a shingle's 64-bit hash determine its bucket, so the low six bytes identify it within the bucket.
_KEY_BYTES = 6

_DIGEST_CACHE_SIZE = 100_000

# A chunk is several times smaller than a typical shuffle partition.
_TASKS_PER_PARTITION = 8


@dataclass(frozen=True)
class WeightedShingles:
    """One entry per distinct shingle of each text in ``digests``. ``shared`` flags those also found in other texts."""

    digests: pa.Array
    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    shared: np.ndarray


def map_weighted_shingles(
    texts: DataFrame,
    n_texts: int,
    n_chunks: int,
    width: int,
    idf_floor: float,
    func: Callable[[WeightedShingles], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the weighted shingles of each chunk of distinct ``texts`` (columns ``digest`` and ``text``).

    Texts are lowercased and split on whitespace. A text with fewer than ``width`` words forms a single shingle. Each
    weight is the shingle's count in the text times its IDF, ln((1 + n_texts) / number of distinct texts containing
    the shingle), with the IDF rescaled to lie between ``idf_floor`` and 1.
    """
    prepare_workers()

    def build_requests(chunk: pa.Table) -> pa.Table:
        return _build_idf_requests(chunk, width, n_chunks)

    def build_responses(bucket: pa.Table) -> pa.Table:
        return _build_idf_responses(bucket, n_texts, idf_floor)

    def apply_weights(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        digests, text_idx, hashes, counts = _shingles(chunk, width)
        idf = np.repeat(
            from_binary(responses.sort_by("bucket")["idf"], np.float32)[0],
            np.diff(run_offsets(hashes)),
        )
        return func(
            WeightedShingles(
                digests,
                text_idx,
                hashes,
                counts.astype(np.float32) * idf,
                shared=idf < 1,
            )
        )

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Partition directly by group id. Groups are equally sized, and hash partitioning would skew the tasks."""
        n_partitions = min(
            n_chunks, _TASKS_PER_PARTITION * get_shuffle_partitions(texts)
        )
        return df.repartitionById(n_partitions, id_col).groupBy(id_col)

    hashed = (
        texts.select("digest", "text")
        .mapInArrow(partial(_hashed_words, width), "digest binary, words binary")
        .withColumn("chunk", pmod(xxhash64("digest"), lit(n_chunks)).cast("int"))
    )
    # Both consumers of the chunks share one shuffle through Spark's exchange reuse.
    by_chunk = repartition_and_group(hashed, "chunk")
    requests = by_chunk.applyInArrow(
        build_requests, "bucket int, asker int, keys binary, counts binary"
    )
    responses = repartition_and_group(requests, "bucket").applyInArrow(
        build_responses, "bucket int, asker int, idf binary"
    )
    return by_chunk.cogroup(repartition_and_group(responses, "asker")).applyInArrow(
        apply_weights, schema
    )


def _hashed_words(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as 32-bit word hashes, with best-effort deduplication by digest within the task."""
    # Free any words still cached by an earlier operator, since the following steps need the memory.
    per_worker.cache_clear()
    seen: set[bytes] = set()

    def is_new(digest: bytes) -> bool:
        is_duplicate = digest in seen
        seen.add(digest)
        return not is_duplicate

    for batch in batches:
        if len(seen) > _DIGEST_CACHE_SIZE:
            seen.clear()
        for row_slice in iter_row_slices(from_binary(batch["text"])[1], SLICE_BYTES):
            rows = batch[row_slice].filter(
                list(map(is_new, to_list(batch["digest"][row_slice])))
            )
            words = Words.of(rows["text"])
            data, bounds = from_binary(pc.utf8_lower(words.vocabulary))
            byte_hashes = hash_integers(
                concat_ranges(np.zeros(len(bounds) - 1, np.int64), np.diff(bounds)) << 8
                | data
            )
            word_hashes = np.diff(
                np.append(np.uint64(0), np.cumsum(byte_hashes))[bounds]
            ).astype(np.uint32)
            lengths = np.diff(words.offsets)
            offsets = lengths_to_offsets(np.maximum(lengths, width))
            padded = np.zeros(offsets[-1], np.uint32)
            padded[concat_ranges(offsets[:-1], lengths)] = word_hashes[words.codes]
            yield pa.record_batch(
                {"digest": rows["digest"], "words": to_binary(padded, offsets)}
            )


def _shingles(
    chunk: pa.Table, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct digests, plus the text index, hash and count of each shingle, sorted by hash."""
    digests = pc.unique(chunk["digest"])
    words, offsets = from_binary(
        chunk["words"].take(pc.index_in(digests, chunk["digest"])), np.uint32
    )
    lengths = np.diff(offsets) - width + 1
    hashes = hash_integers(
        window_hashes(words, width)[concat_ranges(offsets[:-1], lengths)]
    )
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_idx = offsets_to_row_indices(lengths_to_offsets(lengths)).astype(np.int32)[
        order
    ]
    runs = run_offsets(hashes + hash_integers(text_idx))
    return digests, text_idx[runs[:-1]], hashes[runs[:-1]], np.diff(runs)


def _build_idf_requests(chunk: pa.Table, width: int, n_buckets: int) -> pa.Table:
    hashes = _shingles(chunk, width)[2]
    runs = run_offsets(hashes)
    distinct = hashes[runs[:-1]].astype("<u8")
    bucket_ids = ((distinct >> 32) * n_buckets >> 32).astype(np.int32)
    offsets = run_offsets(bucket_ids)
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "asker": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
            "keys": to_binary(
                distinct.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel(),
                offsets * _KEY_BYTES,
            ),
            "counts": to_binary(np.diff(runs).astype(np.uint32), offsets),
        }
    )


def _build_idf_responses(bucket: pa.Table, n_texts: int, idf_floor: float) -> pa.Table:
    counts, offsets = from_binary(bucket["counts"], np.uint32)
    keys = np.zeros(len(counts), "<u8")
    keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES] = from_binary(bucket["keys"])[
        0
    ].reshape(-1, _KEY_BYTES)
    shingle_idx = np.unique(keys, return_inverse=True)[1]
    idf = _idf(np.bincount(shingle_idx, counts), n_texts, idf_floor)[shingle_idx]
    return bucket.select(["bucket", "asker"]).append_column(
        "idf", to_binary(idf, offsets)
    )


def _idf(doc_frequency: np.ndarray, n_texts: int, floor: float) -> np.ndarray:
    return (1 - (1 - floor) * np.log(doc_frequency) / np.log(1 + n_texts)).astype(
        np.float32
    )
