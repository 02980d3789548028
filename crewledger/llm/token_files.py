"""Store a corpus as one token ID stream in ascending ``doc_id`` order, using patched frame-of-reference blocks.

Under the output folder, ``segments`` has one file per shard. A segment holds consecutive whole documents: their token
IDs encoded with ``patched_blocks``, the block offsets, and each document's ID and length. ``shards`` holds each shard's
offset in the stream. It is written last, so a folder without it is incomplete and cannot be read. Uncompressed Parquet
is only a container format that lets Spark commit each task's file exactly once on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from crewledger.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    iter_row_slices,
    to_binary,
)
from crewledger.llm.tasks import SLICE_BYTES, prepare_workers, sanitize_text
from crewledger.llm.token_ids import ID_TYPE, DocumentTokenizer

_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "block_starts": pa.binary(),
        "blocks": pa.binary(),
    }
)

# By default, Parquet checks the row group size only every 100 rows, which is too infrequent for rows this large.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    percentile: float = 90,
) -> None:
    """Tokenize the ``text`` column and write the token stream to ``folder``, which must not already contain one.

    Null text produces only the end-of-document token. Null ``doc_id`` values sort first. Rows with duplicate IDs are
    all written, ordered by text hash. Empty input produces an empty stream, and extra columns are ignored.
    """
    prepare_workers()
    sort_keys = ["doc_id", "text_hash", "origin"]
    (
        documents.select(col("doc_id").cast("bigint"), "text")
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text("text").alias("text"))
        .mapInArrow(
            partial(_encode_segments, tokenizer, percentile),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
        .write.options(**_FILE_OPTIONS)
        .parquet(f"{folder}/segments")
    )
    shards = (
        _read_segments(documents.sparkSession, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    # The unpartitioned window is safe because there is only one row per shard.
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shards.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, stream offset (``start``), ``n_tokens`` and ``ids``."""
    output_schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_segments_with_offsets(spark, folder).mapInArrow(
        _decode_documents, output_schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Return the token ``ids`` in the range ``[start, end)`` as chunks, each with its own ``start`` offset.

    Only the blocks that overlap the range are decoded.
    """
    first = greatest("start", lit(start))
    last = least(col("start") + col("n_tokens"), lit(end))
    segments = (
        _read_segments_with_offsets(spark, folder)
        .withColumns({"first": first, "last": last})
        .where(first < last)
    )
    return segments.mapInArrow(_decode_ranges, "start bigint, ids binary")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{folder}/segments"
    )


def _read_segments_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    prepare_workers()
    # Small enough to broadcast: there is at most one shard per shuffle partition of the write job.
    segments = _read_segments(spark, folder).join(
        broadcast(spark.read.parquet(f"{folder}/shards")), "shard"
    )
    return segments.withColumn("start", col("shard_start") + col("start_in_shard"))


def _encode_segments(
    tokenizer: DocumentTokenizer, percentile: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for row_slice in iter_row_slices(from_binary(batch["text"])[1], SLICE_BYTES):
            ids, offsets = from_binary(
                tokenizer.encode(batch["text"][row_slice]), ID_TYPE
            )
            blocks, block_starts = encode_blocks(ids, percentile)
            segment = {
                "shard": shard,
                "start_in_shard": tokens_written,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                "doc_lengths": np.diff(offsets),
                "block_starts": block_starts.astype("<u4").tobytes(),
                "blocks": blocks.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
            tokens_written += len(ids)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _decode_id_range(segment: dict, start: int, end: int) -> np.ndarray:
    block_starts = np.frombuffer(segment["block_starts"], "<u4")[
        start // BLOCK_SIZE : (end + BLOCK_SIZE - 1) // BLOCK_SIZE
    ]
    return decode_blocks(np.frombuffer(segment["blocks"], np.uint8), block_starts)[
        start % BLOCK_SIZE :
    ][: end - start]


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in _rows(batches):
        offsets = lengths_to_offsets(segment["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(
                    _decode_id_range(segment, 0, segment["n_tokens"]), offsets
                ),
            }
        )


def _decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in _rows(batches):
        ids = _decode_id_range(
            segment,
            segment["first"] - segment["start"],
            segment["last"] - segment["start"],
        )
        yield pa.record_batch({"start": [segment["first"]], "ids": [ids.tobytes()]})
