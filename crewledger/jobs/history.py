"""Maintain SCD Type 2 history tables from batches that may contain late-arriving or duplicate versions.

A batch only affects the invoices or freelancers that have a new version in it: their stored versions are read back,
sorted together with the new ones, and written in a single upsert. Merges are idempotent. Tables and the high-water
mark are committed atomically, so an interrupted run loses no data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, struct

from crewledger.functions.columns import all_not_null, is_distinct_from, flag
from crewledger.operators.incremental import append_new_rows, read_stored_matches
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import (
    lead_struct,
    group_sum,
    build_ordered_groups,
    position,
    lag_struct,
)
from crewledger.operators.sizing import shared
from crewledger.operators.skew import HotKeys
from crewledger.plans.invoices import VERSION_ORDER
from crewledger.plans.scope import PROFILE_ORDER, TRACKED_ATTRIBUTES
from crewledger.sources.extract import Source, open_validated_extract
from crewledger.storage.scratch import batch_scratch
from crewledger.storage.store import Store, open_store

log = logging.getLogger(__name__)

ERP_HISTORY = "erp_history"
ERP_QUARANTINE = "erp_history_quarantine"
PROFILE_VERSIONS = "profile_versions"
WORKER_DIMENSION = "worker_dimension"
PROFILE_QUARANTINE = "worker_dimension_quarantine"

DEFAULT_BATCHES = 3

# Columns returned by the ERP history merge. The stored table also keeps all other source columns.
ERP_TIMELINE = (
    "history_key",
    "invoice_id",
    "version_no",
    "status_code",
    "total_amount_incl_tax",
    "valid_from",
    "valid_to",
    "active",
)


def merge_erp_versions(store: Store, batch: DataFrame) -> None:
    """Merge ERP invoice versions into the history. The latest version is marked active, ignoring the source flag."""
    append_new_rows(
        store, ERP_QUARANTINE, batch.where(col("invoice_id").isNull()), "history_key"
    )
    incoming_df = batch.where(all_not_null("invoice_id")).drop("active")
    stored_df = read_stored_matches(store, ERP_HISTORY, incoming_df, "invoice_id")
    hot = HotKeys(incoming_df.unionByName(stored_df), "invoice_id")
    new_df = shared(incoming_df.join(stored_df, "history_key", "left_anti"))
    affected_df = _get_affected_versions(stored_df, new_df, "invoice_id", hot)
    history_df = (
        build_ordered_groups(
            affected_df.unionByName(new_df), "invoice_id", VERSION_ORDER, hot
        )
        .scan(position=position(), next=lead_struct("valid_from"))
        .rows()
        .select(
            *incoming_df.columns,
            col("position").cast("int").alias("version_no"),
            col("next.valid_from").alias("valid_to"),
            flag(col("next").isNull()).alias("active"),
        )
    )
    store.upsert(ERP_HISTORY, history_df, "invoice_id", replaced=affected_df)


def erp_history_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the ERP invoice history: close superseded versions and insert late-arriving ones in order."""
    store = open_store(spark, output)
    _merge_new_rows(
        store,
        open_validated_extract(spark, source)["erp_invoices"],
        "history_key",
        batches,
        merge_erp_versions,
    )
    return store.read(ERP_HISTORY).select(*ERP_TIMELINE)


def merge_profile_versions(store: Store, batch: DataFrame) -> None:
    """Merge profile versions into the worker dimension.

    A late-arriving version can split a validity period or move its start, so the versions are stored in a separate
    table and used to recompute the periods of every affected freelancer.
    """
    is_valid = all_not_null("freelancer_id", "active_start_time")
    append_new_rows(store, PROFILE_QUARANTINE, batch.where(~is_valid), "system_key")
    incoming_df = batch.where(is_valid).select(
        "freelancer_id", *PROFILE_ORDER, *TRACKED_ATTRIBUTES
    )
    stored_df = read_stored_matches(
        store, PROFILE_VERSIONS, incoming_df, "freelancer_id"
    )
    new_df = store.append(
        PROFILE_VERSIONS, incoming_df.join(stored_df, "system_key", "left_anti")
    )
    hot = HotKeys(stored_df.unionByName(new_df), "freelancer_id")
    affected_df = _get_affected_versions(stored_df, new_df, "freelancer_id", hot)
    store.upsert(
        WORKER_DIMENSION,
        _collapse_unchanged_versions(affected_df.unionByName(new_df), hot),
        "freelancer_id",
        replaced=affected_df,
    )


def profile_history_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the worker dimension, opening a new validity period only when a tracked attribute changes."""
    store = open_store(spark, output)
    _merge_new_rows(
        store,
        open_validated_extract(spark, source)["worker_profiles"],
        "system_key",
        batches,
        merge_profile_versions,
    )
    return store.read(WORKER_DIMENSION)


def _get_affected_versions(
    stored_df: DataFrame, new_df: DataFrame, key: str, hot: HotKeys
) -> DataFrame:
    """Return the stored versions of every key that has a new version."""
    return lookup_join(stored_df, new_df.select(key).distinct(), key, "left_semi", hot)


def _collapse_unchanged_versions(versions_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Collapse consecutive versions with identical tracked attributes into one row."""
    return (
        build_ordered_groups(versions_df, "freelancer_id", PROFILE_ORDER, hot)
        .scan(
            position=position(),
            total=group_sum(lit(1)),
            before=lag_struct(*TRACKED_ATTRIBUTES),
        )
        .where(is_distinct_from("before", struct(*TRACKED_ATTRIBUTES)))
        .scan(next=lead_struct("active_start_time", "position"))
        .rows()
        .select(
            "system_key",
            "freelancer_id",
            *TRACKED_ATTRIBUTES,
            col("active_start_time").alias("valid_from"),
            col("next.active_start_time").alias("valid_to"),
            (coalesce("next.position", col("total") + 1) - col("position")).alias(
                "versions"
            ),
            flag(col("next").isNull()).alias("is_current"),
        )
    )


def _merge_new_rows(
    store: Store,
    df: DataFrame,
    key: str,
    batches: int,
    merge_fn: Callable[[Store, DataFrame], None],
) -> None:
    """Merge the rows above the high-water mark of ``key`` in roughly equal batches, committing after each."""
    watermark_key = f"last_merged_{key}"

    def get_pending_rows() -> DataFrame:
        return (
            df
            if store.notes.get(watermark_key) is None
            else df.where(col(key) > store.notes[watermark_key])
        )

    quantiles = [i / batches for i in range(batches)]
    lower_bounds, max_key = (
        get_pending_rows()
        .agg(percentile_approx(key, quantiles, 100), F.max(key))
        .first()
    )
    if max_key is None and watermark_key in store.notes:
        return
    # An empty source still produces one batch, which creates the empty tables.
    for upper_bound in [*(lower_bounds or [])[1:], max_key]:
        with batch_scratch(store.spark):
            merge_fn(store, get_pending_rows().where(col(key) <= lit(upper_bound)))
        store.notes[watermark_key] = upper_bound
        store.commit()
        log.info("merged up to %s %s", key, upper_bound)
