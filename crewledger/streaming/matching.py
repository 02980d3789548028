"""Streaming reconciliation of portal and ERP invoices, regardless of arrival order.

State from earlier batches is kept in Spark's state store and looked up by key, so a batch does not scan
historical data. The supplier mapping is read from the portal log as a static table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    make_dt_interval,
    struct,
)

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import timestamp_literal
from crewledger.operators.incremental import filter_by_batch_keys
from crewledger.operators.joins import fanout_join, lookup_join
from crewledger.plans.invoices import (
    MATCH_KEY,
    get_hot_erp_keys,
    hot_portal_keys,
    is_reconcilable,
    is_submitted,
    get_matchable_erp_rows,
    with_mapped_supplier,
)
from crewledger.sources.extract import Source, open_validated_extract
from crewledger.storage.scratch import materialize, materialize_with_metrics
from crewledger.storage.store import Store, open_store
from crewledger.streaming.runner import (
    CHECKPOINT_DIR,
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    run_foreach_batch,
    multiplex_streams,
    demultiplex_batch,
)

MATCHES_TABLE = "invoice_matches"

ALERTS_TABLE = "unreceived_invoices"
NOT_YET_DUE_TABLE = "unreceived_invoices_not_yet_due"
WATERMARK_TABLE = "unreceived_invoices_clock"

_PORTAL_INVOICE_KEY = "portal_invoice_id"


def stream_invoice_matching(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Record each match between a portal invoice and an active ERP row once, as soon as both have arrived.

    Hot join keys are detected in the source files on the first run and stay salted for the lifetime of the output.
    """
    extract = open_validated_extract(spark, source)
    output_dir = open_store(spark, output).root
    portal_df = extract.stream("portal_invoices", pace.max_files).select(
        _PORTAL_INVOICE_KEY, "freelancer_id", "erp_invoice_number"
    )
    invoices_df = (
        with_mapped_supplier(
            extract,
            deduplicate_stream(
                portal_df.where(all_not_null(*portal_df.columns)), _PORTAL_INVOICE_KEY
            ),
        )
        .where(all_not_null(*MATCH_KEY))
        .select(_PORTAL_INVOICE_KEY, "freelancer_id", *MATCH_KEY)
    )
    erp_df = (
        get_matchable_erp_rows(extract.stream("erp_invoices", pace.max_files))
        .where(is_reconcilable())
        .select(
            "history_key",
            *MATCH_KEY,
            col("status_code").alias("erp_status_code"),
            col("total_amount_incl_tax").alias("amount_gross"),
            col("currency_id").alias("currency"),
        )
        .dropDuplicates(["history_key"])
    )
    portal_hot_keys = hot_portal_keys(extract).pinned(
        output_dir / CHECKPOINT_DIR, f"{MATCHES_TABLE}_portal_keys.json"
    )
    erp_hot_keys = get_hot_erp_keys(extract).pinned(
        output_dir / CHECKPOINT_DIR, f"{MATCHES_TABLE}_erp_keys.json"
    )
    matches_df = (
        fanout_join(
            invoices_df, erp_df, MATCH_KEY, "inner", portal_hot_keys, erp_hot_keys
        )
        .withColumnRenamed("mapped_supplier_id", "supplier_id")
        .select(
            _PORTAL_INVOICE_KEY,
            "history_key",
            "freelancer_id",
            "supplier_id",
            "erp_status_code",
            "amount_gross",
            "currency",
        )
    )
    return run_foreach_batch(
        matches_df,
        MATCHES_TABLE,
        lambda store, batch: store.append(MATCHES_TABLE, batch),
        str(output_dir),
        pace,
        "append",
    )


def stream_unreceived_invoice_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    hours: int = 168,
) -> DataFrame:
    """Maintain alerts for submitted invoices that the ERP did not receive within ``hours`` of their creation.

    Deadlines are checked against the latest portal event time, so replays are deterministic. A receipt dated after
    the deadline is recorded on the alert, while a late-arriving receipt that met the deadline retracts the alert.
    """
    extract = open_validated_extract(spark, source)
    portal_df = (
        extract.stream("portal_invoices", pace.max_files)
        .where(col("created_date").isNotNull())
        .select(
            _PORTAL_INVOICE_KEY,
            "freelancer_id",
            "erp_invoice_number",
            "created_date",
            "is_draft",
        )
        .withColumn(
            "deadline", col("created_date") + make_dt_interval(hours=lit(hours))
        )
    )
    invoices_df = with_mapped_supplier(extract, portal_df).select(
        *portal_df.columns, "mapped_supplier_id"
    )
    erp_df = get_matchable_erp_rows(
        extract.stream("erp_invoices", pace.max_files)
    ).where(col("received_date").isNotNull())
    multiplexed_df = multiplex_streams(
        invoices=deduplicate_stream(invoices_df, _PORTAL_INVOICE_KEY),
        receipts=_get_first_receipts(invoices_df, erp_df),
    )
    return run_foreach_batch(
        multiplexed_df, ALERTS_TABLE, _update_alerts, output, pace
    ).select(_PORTAL_INVOICE_KEY, "freelancer_id", "deadline", "first_received")


def _get_first_receipts(invoices_df: DataFrame, erp_df: DataFrame) -> DataFrame:
    """Return the earliest receipt so far for each join key on either side of a batch, with an ``is_new`` flag."""
    batch_time = current_timestamp()
    return (
        erp_df.select(
            *MATCH_KEY,
            struct("received_date", batch_time.alias("seen")).alias("receipt"),
        )
        .unionByName(
            invoices_df.where(all_not_null(*MATCH_KEY)).select(*MATCH_KEY, "deadline"),
            allowMissingColumns=True,
        )
        .groupBy(*MATCH_KEY)
        .agg(F.min("receipt").alias("first"), F.min("deadline").alias("first_deadline"))
        .where(col("first").isNotNull())
        .withColumn("is_new", col("first.seen") == batch_time)
        .select(*MATCH_KEY, "first.received_date", "first_deadline", "is_new")
    )


def _update_alerts(store: Store, batch: DataFrame) -> None:
    """Update alerts incrementally, evaluating only new or not-yet-due invoices and alerts with a new receipt.

    Invoices received on time can never trigger an alert, so they are no longer tracked.
    """
    prev_watermark = timestamp_literal(store.notes.get(WATERMARK_TABLE, "0001-01-01"))
    deadline = col("deadline")
    first_received_col = "first_received"
    batch, metrics = materialize_with_metrics(
        batch,
        now=greatest(F.max("invoices.created_date"), prev_watermark).cast("string"),
    )
    store.notes[WATERMARK_TABLE] = metrics["now"]
    receipts_df = demultiplex_batch(batch, "receipts")
    is_due = deadline < timestamp_literal(metrics["now"])

    incoming_df = (
        demultiplex_batch(batch, "invoices")
        .where(is_submitted())
        .select(
            _PORTAL_INVOICE_KEY,
            "freelancer_id",
            *MATCH_KEY,
            deadline,
            lit(None).cast("timestamp_ntz").alias(first_received_col),
        )
    )
    late_receipts_df = receipts_df.where(
        col("is_new") & (col("first_deadline") < prev_watermark)
    )
    affected_alerts_df = filter_by_batch_keys(
        store.read_or_empty(ALERTS_TABLE, incoming_df), late_receipts_df, MATCH_KEY
    )
    unreceived_df = materialize(
        incoming_df.unionByName(store.read_or_empty(NOT_YET_DUE_TABLE, incoming_df))
        .unionByName(affected_alerts_df)
        .transform(lookup_join, receipts_df, MATCH_KEY)
        .withColumn(first_received_col, least(first_received_col, "received_date"))
        .where(col(first_received_col).isNull() | (col(first_received_col) > deadline))
        .select(*incoming_df.columns)
    )
    store.replace(NOT_YET_DUE_TABLE, unreceived_df.where(~is_due))
    store.upsert(
        ALERTS_TABLE,
        unreceived_df.where(is_due),
        _PORTAL_INVOICE_KEY,
        replaced=affected_alerts_df,
    )
