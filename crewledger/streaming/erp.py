"""Maintain a current-state table of ERP invoices from a stream of invoice versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from crewledger.operators.incremental import read_stored_matches
from crewledger.plans.invoices import VERSION_ORDER
from crewledger.sources.extract import Source, open_validated_extract
from crewledger.storage.store import Store
from crewledger.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_foreach_batch

CURRENT_STATE_TABLE = "erp_current_state"
QUARANTINE_TABLE = "erp_versions_without_invoice"

STATE_COLUMNS = (
    "history_key",
    "supplier_id",
    "status_code",
    "total_amount_incl_tax",
    "currency_id",
    "due_date",
    "payment_date",
    "valid_from",
)


def stream_erp_current_state(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest version and the version count for each ERP invoice.

    Late-arriving older versions are counted but do not overwrite newer ones. Rows with no invoice ID are quarantined.
    """
    versions_df = open_validated_extract(spark, source).stream(
        "erp_invoices", pace.max_files
    )
    return run_foreach_batch(
        versions_df, CURRENT_STATE_TABLE, _upsert_invoice_state, output, pace
    )


def _upsert_invoice_state(store: Store, batch: DataFrame) -> None:
    store.append(QUARANTINE_TABLE, batch.where(col("invoice_id").isNull()))
    incoming_df = batch.where(col("invoice_id").isNotNull()).select(
        "invoice_id", *STATE_COLUMNS, lit(1).cast("long").alias("versions")
    )
    existing_df = read_stored_matches(
        store, CURRENT_STATE_TABLE, incoming_df, "invoice_id"
    )
    latest_version = max_by(struct(*STATE_COLUMNS), struct(*VERSION_ORDER))
    updates_df = (
        incoming_df.unionByName(existing_df)
        .groupBy("invoice_id")
        .agg(latest_version.alias("latest"), F.sum("versions").alias("versions"))
        .select("invoice_id", "latest.*", "versions")
    )
    store.upsert(CURRENT_STATE_TABLE, updates_df, "invoice_id", replaced=existing_df)
