"""Reconciliation of portal invoices against ERP records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import timestamp_literal
from crewledger.functions.text import collation_key
from crewledger.operators.joins import active_or_unmatched, fanout_join, lookup_join
from crewledger.operators.ranking import latest_per_key
from crewledger.operators.sizing import shared
from crewledger.operators.skew import HotKeys
from crewledger.plans.invoices import (
    MATCH_KEY,
    VERSION_ORDER,
    hot_portal_keys,
    is_reconcilable,
    get_mapped_invoices,
    get_matchable_erp_rows,
    with_mapped_supplier,
)
from crewledger.plans.lookups import get_status_lookup
from crewledger.sources.extract import Extract, Source, open_extract

DEFAULT_PERIOD_CLOSE = "2025-07-01"

# Event time column of each table that grows over time.
EVENT_TIME_COLUMNS = {
    "portal_invoices": "created_date",
    "portal_log": "created_date",
    "erp_invoices": "valid_from",
}

RECONCILIATION_COLUMNS = (
    "erp_invoice_number",
    "portal_invoice_id",
    "erp_technical_invoice_id",
    "freelancer_id",
    "mapped_supplier_id",
    "erp_actual_supplier_id",
    "supplier_sync_date",
    "supplier_last_update",
    "erp_invoice_code",
    "portal_status_id",
    "erp_status_code",
    "erp_status_label",
    "rejection_reason",
    "amount_net",
    "amount_gross",
    "currency",
    "portal_invoice_date",
    "portal_created_date",
    "erp_received_date",
    "erp_due_date",
    "erp_payment_date",
    "is_draft",
    "is_erp_record_active",
)

# The match key, with the invoice number normalized for comparison.
_JOIN_KEY = ["mapped_supplier_id", "number_key"]

# Source columns that are renamed in the output to distinguish portal fields from ERP fields.
_PORTAL_COLUMN_RENAMES = {
    "status_code": "portal_status_id",
    "invoice_date": "portal_invoice_date",
    "created_date": "portal_created_date",
}
_ERP_COLUMN_RENAMES = {
    "supplier_id": "erp_actual_supplier_id",
    "invoice_code": "erp_invoice_code",
    "status_code": "erp_status_code",
    "total_amount_excl_tax": "amount_net",
    "total_amount_incl_tax": "amount_gross",
    "currency_id": "currency",
    "received_date": "erp_received_date",
    "due_date": "erp_due_date",
    "payment_date": "erp_payment_date",
    "active": "is_erp_record_active",
}


def build_reconciliation_rows(
    extract: Extract, normalize_number: Callable[[str], Column] = col
) -> DataFrame:
    """Join each portal row to its active ERP records, leaving the ERP columns null if it has no ERP record.

    Invoices that match only superseded ERP versions are excluded; ``vanished_invoices`` lists those.
    ``normalize_number`` normalizes the invoice numbers on both sides before they are compared.
    """
    portal_df = extract["portal_invoices"]
    keyed_df = portal_df.withColumn(
        "number_key", normalize_number("erp_invoice_number")
    )
    hot_keys = HotKeys(
        keyed_df,
        _JOIN_KEY,
        through=lambda sample_df: with_mapped_supplier(extract, sample_df),
    )
    return with_erp_records(
        extract, with_mapped_supplier(extract, portal_df), normalize_number, hot_keys
    )


def with_erp_records(
    extract: Extract,
    portal_df: DataFrame,
    normalize_number: Callable[[str], Column] = col,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply the ``build_reconciliation_rows`` join to portal rows that already have their mapped supplier."""
    erp_df = get_matchable_erp_rows(extract["erp_invoices"]).withColumn(
        "number_key", normalize_number("supplier_invoice_number")
    )
    reconcilable_df = erp_df.where(is_reconcilable()).select(
        *_JOIN_KEY, "invoice_id", "rejection_reason", *_ERP_COLUMN_RENAMES
    )
    # Most versions are superseded and only show that a key exists, so reduce them to one narrow row per key.
    superseded_df = (
        erp_df.where(~is_reconcilable())
        .groupBy(*_JOIN_KEY)
        .agg(F.min("invoice_id").alias("invoice_id"))
    )
    history_df = reconcilable_df.withColumnsRenamed(_ERP_COLUMN_RENAMES).unionByName(
        superseded_df, allowMissingColumns=True
    )
    return (
        portal_df.withColumnsRenamed(_PORTAL_COLUMN_RENAMES)
        .withColumn("number_key", normalize_number("erp_invoice_number"))
        .transform(
            fanout_join,
            history_df,
            _JOIN_KEY,
            hot=hot,
            crowded=HotKeys(reconcilable_df, _JOIN_KEY),
        )
        .transform(active_or_unmatched, "is_erp_record_active", "invoice_id")
        .transform(lookup_join, get_status_lookup(extract), "erp_status_code")
        .select(*RECONCILIATION_COLUMNS)
    )


def invoice_reconciliation_collated(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile invoices ignoring case and trailing spaces in invoice numbers, like a case-insensitive database."""
    return build_reconciliation_rows(open_extract(spark, source), collation_key)


def filter_extract_before(extract: Extract, close: str | date) -> Extract:
    """Filter the extract's portal and ERP tables to rows with an event time before ``close``."""
    return extract.with_tables(
        **{
            table: extract[table].where(col(time_col) < timestamp_literal(close))
            for table, time_col in EVENT_TIME_COLUMNS.items()
        }
    )


def get_latest_versions(extract: Extract) -> DataFrame:
    """Return each ERP invoice's latest version by time. Unlike the active flag, this also works for past snapshots."""
    return latest_per_key(
        extract["erp_invoices"].where(all_not_null("invoice_id")),
        "invoice_id",
        VERSION_ORDER,
    )


def invoice_reconciliation_as_of(
    spark: SparkSession, source: Source, close: str | date = DEFAULT_PERIOD_CLOSE
) -> DataFrame:
    """Rebuild the point-in-time reconciliation for a period close from the rows dated before it."""
    snapshot = filter_extract_before(open_extract(spark, source), close)
    latest_erp_df = get_matchable_erp_rows(get_latest_versions(snapshot)).select(
        *MATCH_KEY,
        "invoice_id",
        col("status_code").alias("erp_status_code"),
        col("total_amount_incl_tax").alias("amount_gross"),
        col("currency_id").alias("currency"),
        "payment_date",
    )
    return fanout_join(
        get_mapped_invoices(snapshot),
        shared(latest_erp_df),
        MATCH_KEY,
        hot=hot_portal_keys(snapshot),
    ).select(
        "portal_invoice_id",
        "invoice_id",
        "freelancer_id",
        "mapped_supplier_id",
        "erp_status_code",
        "amount_gross",
        "currency",
        "payment_date",
    )
