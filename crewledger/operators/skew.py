"""Hot key detection and salting for skewed data."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property
from math import ceil
from typing import TypedDict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    grouping_id,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from crewledger.functions.columns import Keys, all_of, key_list, zero_if_null
from crewledger.operators.sizing import (
    UNKNOWN_BYTES,
    get_broadcast_threshold,
    estimate_input_bytes,
    is_large,
    get_shuffle_partitions,
)
from crewledger.storage.files import SharedPath

# About 1,000 stored rows, so a key that would fill half a partition is sampled several hundred times.
SAMPLE_BYTES_PER_PARTITION = 32 * 2**10

# Salt buckets hash to arbitrary partitions, so keep them small enough to balance the load.
SALT_BUCKETS_PER_PARTITION = 8

_SALT_BUCKETS = "_pieces"

# Spark's default formats would truncate timestamps to milliseconds.
_JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class _HotKeyListing(TypedDict):
    """The key schema and the salt bucket count per key. Keys are JSON, as Python cannot represent every date."""

    key_type: dict
    pieces: dict[str, int]


class HotKeys:
    """The keys of ``rows`` that would each fill at least half a shuffle partition. Null counts as a key.

    Keys are detected lazily from a sample, and detection is skipped for small or streaming input. There are at most
    two per shuffle partition, which bounds the data collected and broadcast. The object is truthy if any are found.
    Sampling affects only how rows are distributed across tasks, never a job's results.

    Sample a stored table where possible, so that only its key columns are read. If the key comes from a join, pass
    that join as ``through`` to apply it to the sample only.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Keys,
        through: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._rows = rows
        self._keys = key_list(keys)
        self._through = through
        self._names = [f"_hot_key_{i}" for i in range(len(self._keys))]

    def __bool__(self) -> bool:
        return self._listing is not None

    def pinned(self, directory: SharedPath, filename: str) -> HotKeys:
        """Load the hot keys from a file, writing it on first use. Streaming state requires stable salts."""
        if not (directory / filename).exists():
            directory.create_text(filename, json.dumps(self._listing))
        pinned_keys = HotKeys(self._rows, self._keys)
        pinned_keys._listing = json.loads((directory / filename).read_text())
        return pinned_keys

    def scatter(self, rows: DataFrame, keys: Keys, salt_col: str) -> DataFrame:
        """Add ``salt_col``: the row's salt bucket for a hot key, and 0 otherwise.

        The bucket is a hash of the row's values and its input partition ID. This also spreads exact duplicates, and
        a task retried after executor loss assigns every row to the same bucket as before.
        """
        hashable_cols = [
            name for name, data_type in rows.dtypes if "map<" not in data_type
        ]
        bucket = (
            pmod(F.hash(spark_partition_id(), *hashable_cols), col(_SALT_BUCKETS)) + 1
        )
        return self._join(rows, keys, "left").select(
            *rows.columns, zero_if_null(bucket).alias(salt_col)
        )

    def replicate(self, rows: DataFrame, keys: Keys, salt_col: str) -> DataFrame:
        """Replicate hot key rows once per salt bucket, to match ``scatter`` on the other side of a join."""
        buckets = coalesce(sequence(lit(1), _SALT_BUCKETS), array(lit(0)))
        return self._join(rows, keys, "left").select(
            *rows.columns, explode(buckets).alias(salt_col)
        )

    def split(self, rows: DataFrame, keys: Keys) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and the rest."""
        return self._join(rows, keys, "left_semi"), self._join(rows, keys, "left_anti")

    def _join(self, rows: DataFrame, keys: Keys, how: str) -> DataFrame:
        key_pairs = zip(key_list(keys), self._names, strict=True)
        return rows.join(
            broadcast(self._found),
            all_of(col(key).eqNullSafe(col(hot_key)) for key, hot_key in key_pairs),
            how,
        )

    @cached_property
    def _found(self) -> DataFrame:
        """A DataFrame of the hot keys and their salt bucket counts."""
        entry_schema = (
            StructType()
            .add("key", StructType.fromJson(self._listing["key_type"]))
            .add(_SALT_BUCKETS, "integer")
        )
        entries = ",".join(
            f'{{"key":{key},"{_SALT_BUCKETS}":{count}}}'
            for key, count in self._listing["pieces"].items()
        )
        parsed = from_json(lit(f"[{entries}]"), ArrayType(entry_schema), _JSON_TIMES)
        return (
            self._rows.sparkSession.range(1, numPartitions=1)
            .select(inline(parsed))
            .select("key.*", _SALT_BUCKETS)
        )

    @cached_property
    def _listing(self) -> _HotKeyListing | None:
        if self._rows.isStreaming or not is_large(self._rows):
            return None
        input_bytes = max(estimate_input_bytes(self._rows), 1)
        num_partitions = get_shuffle_partitions(self._rows)
        fraction = (
            1.0
            if input_bytes == UNKNOWN_BYTES
            else min(1.0, num_partitions * SAMPLE_BYTES_PER_PARTITION / input_bytes)
        )
        sample_df = (
            self._through(self._rows.sample(fraction, seed=0))
            .select(*self._keys)
            .toDF(*self._names)
        )
        count_rows = _count_total_and_top_keys(sample_df, 2 * num_partitions)
        total, *counts = [row["count"] for row in count_rows] or [0]
        hot_threshold = max(2, total * 0.5 / num_partitions)
        bucket_counts = [
            min(n, ceil(n / total * num_partitions * SALT_BUCKETS_PER_PARTITION))
            for n in counts
            if n >= hot_threshold
        ]
        # A key whose rows are small enough to broadcast also fits in a single task.
        if not bucket_counts or counts[
            0
        ] / total * input_bytes <= get_broadcast_threshold(self._rows):
            return None
        buckets_by_key = {
            row["key"]: count for row, count in zip(count_rows[1:], bucket_counts)
        }
        return _HotKeyListing(
            key_type=sample_df.schema.jsonValue(), pieces=buckets_by_key
        )


def _count_total_and_top_keys(keys: DataFrame, limit: int) -> list[Row]:
    """Collect a row with the total ``count``, followed by the most frequent ``key`` values and their counts."""
    return (
        keys.groupingSets([keys.columns, []], *keys.columns)
        .agg(F.count("*").alias("count"), grouping_id().alias("is_total"))
        .orderBy(desc("is_total"), desc("count"))
        .limit(limit + 1)
        .select(to_json(struct(*keys.columns), _JSON_TIMES).alias("key"), "count")
        .collect()
    )
