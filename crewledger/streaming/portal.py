"""Streaming tables built from portal logs and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, stack, when

from crewledger.functions.dates import calendar_date, month_start
from crewledger.plans.portal import compute_presence_flags
from crewledger.sources.extract import Source, open_validated_extract
from crewledger.storage.scratch import materialize
from crewledger.storage.store import Store
from crewledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    run_foreach_batch,
)

PRESENCE_TABLE = "presence_flags"
INTAKE_TABLE = "portal_invoices"
DAILY_ACTIVITY_TABLE = "daily_activity"

_DAILY_ACTIVITY_KEY = ["log_day", "log_name"]


def stream_presence_flags(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the master table's portal presence flags. State is one row per freelancer, regardless of log size."""

    def upsert_batch(store: Store, batch: DataFrame) -> None:
        store.upsert(PRESENCE_TABLE, batch, "freelancer_id")

    log_df = open_validated_extract(spark, source).stream("portal_log", pace.max_files)
    return run_foreach_batch(
        compute_presence_flags(log_df), PRESENCE_TABLE, upsert_batch, output, pace
    )


def stream_invoice_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each portal invoice once, despite duplicate or late delivery, partitioned by creation month."""

    def append_batch(store: Store, batch: DataFrame) -> None:
        # The streaming session disables adaptive query execution (AQE), which is needed to split a skewed month.
        store.append(
            INTAKE_TABLE, materialize(batch, spark), partition_by="created_month"
        )

    raw_df = open_validated_extract(spark, source).stream(
        "portal_invoices", pace.max_files
    )
    invoices_df = deduplicate_stream(raw_df, "portal_invoice_id")
    return run_foreach_batch(
        invoices_df.withColumn("created_month", month_start("created_date")),
        INTAKE_TABLE,
        append_batch,
        output,
        pace,
    )


def stream_daily_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain exact daily counts of distinct entries and freelancers per log. Late rows count toward their event date."""
    kind = col("kind")
    entry_kind = when(col("freelancer_id").isNull(), "anonymous entry").otherwise(
        "entry"
    )
    events_df = (
        open_validated_extract(spark, source)
        .stream("portal_log", pace.max_files)
        .withColumn("log_day", calendar_date("created_date"))
        .select(
            *_DAILY_ACTIVITY_KEY,
            stack(lit(2), entry_kind, "log_id", lit("visit"), "freelancer_id").alias(
                "kind", "id"
            ),
        )
        .where(col("log_day").isNotNull() & col("id").isNotNull())
    )
    # Distinct counts are not additive across batches, so deduplicate entries and visits before counting.
    counts_df = (
        deduplicate_stream(events_df, events_df.columns, packed_by="log_day")
        .groupBy(*_DAILY_ACTIVITY_KEY)
        .agg(
            count_if(kind != "visit").alias("entries"),
            count_if(kind == "visit").alias("freelancers"),
            count_if(kind == "anonymous entry").alias("entries_without_freelancer"),
        )
    )
    return run_foreach_batch(
        counts_df,
        DAILY_ACTIVITY_TABLE,
        lambda store, batch: store.upsert(
            DAILY_ACTIVITY_TABLE, batch, _DAILY_ACTIVITY_KEY
        ),
        output,
        pace,
    )
