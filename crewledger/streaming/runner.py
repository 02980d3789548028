"""Write streaming micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, struct

from crewledger.functions.columns import Keys, key_list
from crewledger.storage.scratch import batch_scratch
from crewledger.storage.store import Store, create_empty_table, open_store
from crewledger.streaming.packed import deduplicate_ids

CHECKPOINT_DIR = "_checkpoints"


@dataclass(frozen=True)
class TriggerConfig:
    """Max files per source per batch, and an optional trigger interval (e.g. ``"1 minute"``) to keep running."""

    max_files: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_foreach_batch(
    stream_df: DataFrame,
    table_name: str,
    process_batch: Callable[[Store, DataFrame], object],
    output: str | None,
    trigger_config: TriggerConfig,
    output_mode: str = "update",
) -> DataFrame:
    """Update the store with ``process_batch`` for each micro-batch, and return the table once the query stops.

    The batch ID is committed atomically with the batch's changes, so replaying a batch after a restart is
    idempotent. Spark's checkpoint is stored in the same folder and must be kept together with the store.
    """
    spark = stream_df.sparkSession
    last_batch_key = f"{table_name}_last_batch"
    store = open_store(spark, output)
    checkpoint = store.root / CHECKPOINT_DIR / table_name
    if last_batch_key in store.notes and not checkpoint.exists():
        raise RuntimeError(
            f"{checkpoint} is gone, so new batches cannot be told from old ones; use a new folder"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            # Spark commits its state store only if the batch is evaluated, so write it to the noop sink.
            batch.write.format("noop").mode("append").save()
            return
        with batch_scratch(spark):
            process_batch(store, batch)
        store.notes[last_batch_key] = batch_id
        store.commit()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", str(checkpoint)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    # Reopen the store to discard any uncommitted changes from an interrupted batch.
    store = Store(spark, str(store.root))
    if table_name not in store:
        process_batch(store, create_empty_table(spark, stream_df.schema))
        store.commit()
    return store.read(table_name)


def deduplicate_stream(
    stream_df: DataFrame, keys: Keys, packed_by: Keys = ()
) -> DataFrame:
    """Deduplicate a stream on ``keys``, however late duplicates arrive. Rows with the same key must be identical.

    Spark does no map-side deduplication for streams. Rows are therefore first deduplicated per input partition,
    so that a heavily duplicated row is spread across tasks instead of overloading one.

    This costs two state rows per key. If rows contain only key columns and the last key is a non-null integer ID,
    setting ``packed_by`` to a subset of the other keys, such as a date, reduces the state to a few bytes per row.
    """
    keys = key_list(keys)
    if packed_by:
        return deduplicate_ids(stream_df, keys, key_list(packed_by))
    partition_deduped_df = stream_df.withColumn(
        "_origin", spark_partition_id()
    ).dropDuplicates([*keys, "_origin"])
    return partition_deduped_df.drop("_origin").dropDuplicates(keys)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams so that they share one checkpoint. Use ``demultiplex_batch`` to separate them again."""
    struct_dfs = [
        stream_df.select(struct(*stream_df.columns).alias(name))
        for name, stream_df in streams.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_dfs,
    )


def demultiplex_batch(batch: DataFrame, stream_name: str) -> DataFrame:
    return batch.where(col(stream_name).isNotNull()).select(f"{stream_name}.*")
