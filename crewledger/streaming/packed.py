"""Exact streaming deduplication that stores seen IDs as sorted sets instead of one state row per ID.

UDFs are nested so that Spark serializes them by value and executors do not need this library installed.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    lit,
    pmod,
    split,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Each group's IDs are hash-partitioned across this many state rows. Changing it invalidates existing checkpoints.
NUM_SHARDS = 8

# Limit task memory by capping the rows buffered at a time and the IDs per output row.
_MAX_BUFFERED_ROWS = 500_000
_MAX_IDS_PER_LIST = 128


def deduplicate_ids(
    stream_df: DataFrame, keys: list[str], packed_by: list[str]
) -> DataFrame:
    """Deduplicate a stream on ``keys``. The last key must be a non-null integer ID; the others form its label.

    ``packed_by`` is a subset of the label columns. IDs with the same values in it share ``NUM_SHARDS`` state rows,
    and a batch loads only the state rows for its own IDs. IDs may have any value and arrive in any order.
    """
    *label_cols, id_col = keys
    shard = pmod(xxhash64("_id"), lit(NUM_SHARDS))
    ids_df = stream_df.select(
        *label_cols, col(id_col).cast("long").alias("_id")
    ).withColumn("_shard", shard)
    # Hex-encode labels, because very early dates and malformed strings do not round-trip through Python.
    encoded_label = array_join(
        array(*[F.hex(col(name).cast("string")) for name in label_cols]), ",", "null"
    )
    id_lists_df = _preaggregate_ids(ids_df).select(
        xxhash64(*packed_by, "_shard").alias("pack"),
        encoded_label.alias("label"),
        "_ids",
    )

    label_parts = split("label", ",")
    column_types = {field.name: field.dataType for field in stream_df.schema}
    return (
        _filter_new_ids(id_lists_df)
        .withColumns(
            {
                name: unhex(label_parts[i]).cast("string").cast(column_types[name])
                for i, name in enumerate(label_cols)
            }
        )
        .select(*label_cols, explode("_ids").alias(id_col))
        .withColumn(id_col, col(id_col).cast(column_types[id_col]))
    )


def _preaggregate_ids(ids_df: DataFrame) -> DataFrame:
    """Collect distinct IDs, grouped by all other columns. Runs map-side, which also reduces skew from duplicates."""
    group_cols = ids_df.drop("_id").columns

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first_batch in batches:
            buffer = [first_batch]
            row_count = first_batch.num_rows
            while (
                row_count < _MAX_BUFFERED_ROWS
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                row_count += batch.num_rows
            id_lists = (
                pa.Table.from_batches(buffer)
                .group_by(group_cols, use_threads=False)
                .aggregate([("_id", "distinct")])
            )
            yield from id_lists.select(group_cols).append_column(
                "_ids", id_lists["_id_distinct"]
            ).to_batches()

    return ids_df.mapInArrow(
        aggregate_partition,
        ids_df.select(*group_cols, lit(None).cast("array<long>").alias("_ids")).schema,
    )


def _filter_new_ids(id_lists_df: DataFrame) -> DataFrame:
    """Return the unseen IDs for each label. Group state holds each label's sorted IDs, delta-encoded and compressed."""

    def deduplicate_group(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming_ids, seen_ids, output_rows = defaultdict(list), {}, []
        for pdf in pdf_iter:
            for label, ids in zip(pdf["label"], pdf["_ids"]):
                incoming_ids[label].append(ids)
        if state.exists:
            labels, sizes, deltas = state.get
            stored_ids = np.frombuffer(zlib.decompress(deltas), "<i8").cumsum()
            seen_ids = dict(zip(labels, np.split(stored_ids, np.cumsum(sizes))))

        for label, chunks in incoming_ids.items():
            new_ids = np.sort(pd.unique(np.concatenate(chunks)))
            if label in seen_ids:
                new_ids = np.setdiff1d(new_ids, seen_ids[label], assume_unique=True)
                seen_ids[label] = np.insert(
                    seen_ids[label], np.searchsorted(seen_ids[label], new_ids), new_ids
                )
            else:
                seen_ids[label] = new_ids
            output_rows += [
                (label, new_ids[start : start + _MAX_IDS_PER_LIST])
                for start in range(0, len(new_ids), _MAX_IDS_PER_LIST)
            ]

        if output_rows:
            # A delta that overflows int64 wraps around; the cumsum above wraps it back when decoding.
            deltas = np.diff(np.concatenate(list(seen_ids.values())), prepend=0).astype(
                "<i8"
            )
            state.update(
                (
                    list(seen_ids),
                    [len(ids) for ids in seen_ids.values()],
                    zlib.compress(deltas, 1),
                )
            )
            yield pd.DataFrame(output_rows, columns=["label", "_ids"])

    return id_lists_df.groupBy("pack").applyInPandasWithState(
        deduplicate_group,
        "label string, _ids array<long>",
        "labels array<string>, sizes array<long>, gaps binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
