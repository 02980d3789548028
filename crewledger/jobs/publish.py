"""Publish the reporting tables, individually or in a full refresh."""

from __future__ import annotations

import logging
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from crewledger.functions.columns import all_not_null
from crewledger.operators.grain import find_grain_violations
from crewledger.operators.joins import lookup_join
from crewledger.operators.ranking import sort_globally
from crewledger.operators.sizing import shared
from crewledger.plans.master import build_feature_rows, build_master_rows, with_features
from crewledger.plans.reconciliation import build_reconciliation_rows
from crewledger.plans.scope import DEFAULT_SCOPE, Scope
from crewledger.session import run_concurrently
from crewledger.sources.extract import Source, open_validated_extract
from crewledger.sources.schemas import CORE_TABLES
from crewledger.storage.scratch import materialize
from crewledger.storage.store import Store, open_store

log = logging.getLogger(__name__)

MASTER = "freelancer_master"
FEATURES = "profile_features"
RECONCILIATION = "invoice_reconciliation"
ENRICHED = "enriched_master"
ENRICHED_QUARANTINE = "enriched_master_quarantine"

# Keys in ``store.notes`` for a full refresh's progress and final row counts.
UNFINISHED_REFRESH = "unfinished_refresh"
LAST_REFRESH = "last_refresh"

SORT_KEYS = {
    MASTER: "freelancer_id",
    FEATURES: "freelancer_id",
    RECONCILIATION: "portal_invoice_id",
}


def freelancer_master(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish the in-scope freelancers with their geography, approver, recruiting record and portal flags."""
    return _publish_table(
        open_store(spark, output),
        MASTER,
        build_master_rows(open_validated_extract(spark, source), scope),
    )


def profile_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish the bank account, billing address and compliance flags of the in-scope freelancers."""
    return _publish_table(
        open_store(spark, output),
        FEATURES,
        build_feature_rows(open_validated_extract(spark, source), scope),
    )


def invoice_reconciliation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the portal invoices with the status, amounts and dates of their active ERP records."""
    return _publish_table(
        open_store(spark, output),
        RECONCILIATION,
        build_reconciliation_rows(open_validated_extract(spark, source)),
    )


def _publish_table(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table, sorted by its key, and report how many keys violate the one-row-per-key grain."""
    key = SORT_KEYS[name]
    row_count = store.replace(name, sort_globally(df, key))
    duplicate_key_count = find_grain_violations(
        store.read(name).where(all_not_null(key)), key
    ).count()
    store.notes[name] = {"row_count": row_count, "repeated_keys": duplicate_key_count}
    store.commit()
    level = logging.WARNING if duplicate_key_count else logging.INFO
    log.log(
        level,
        "%s: %d rows; %d values of %s have more than one row",
        name,
        row_count,
        duplicate_key_count,
        key,
    )
    return store.read(name)


def enriched_master(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish master and features as one wide table with exactly one row per freelancer.

    Dashboards aggregate this table, so it must not contain duplicates. All master rows with a null or duplicate
    ``freelancer_id`` go to a quarantine table that is published in the same commit.
    """
    src = open_validated_extract(spark, source)
    store = open_store(spark, output)
    master_df = materialize(build_master_rows(src, scope))
    duplicate_keys_df = shared(find_grain_violations(master_df, "freelancer_id"))
    has_null_key = col("freelancer_id").isNull()
    is_duplicate = col("row_count").isNotNull()
    reason = when(has_null_key, "no_freelancer").when(
        is_duplicate, "repeated_freelancer"
    )
    validated_df = lookup_join(master_df, duplicate_keys_df, "freelancer_id").select(
        *master_df.columns, reason.alias("reason")
    )
    row_count = store.replace(
        ENRICHED,
        with_features(src, validated_df.where(col("reason").isNull()).drop("reason")),
    )
    quarantined_count = store.replace(
        ENRICHED_QUARANTINE, validated_df.where(all_not_null("reason"))
    )
    store.notes[ENRICHED] = {"row_count": row_count, "quarantined": quarantined_count}
    store.commit()
    log.info("%s: %d rows, %d quarantined", ENRICHED, row_count, quarantined_count)
    return store.read(ENRICHED)


def full_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    delivery: str = "",
) -> DataFrame:
    """Build master, features and reconciliation from one delivery, and publish all three in one commit.

    Sources with missing columns or wrong types are rejected before anything is written. Each completed table is
    staged without being visible to readers, so a restart with the same delivery and scope resumes where it stopped.
    A delivery is identified by its file fingerprint; pass an ID in ``delivery`` if the tables are not file-based.

    Returns the row count and distinct freelancer count of each published table.
    """
    src = open_validated_extract(spark, source)
    src.check(CORE_TABLES)
    store = open_store(spark, output)
    run_id = f"{delivery or src.fingerprint(CORE_TABLES) or uuid4().hex} {scope}"
    builders = {
        MASTER: lambda: build_master_rows(src, scope),
        FEATURES: lambda: build_feature_rows(src, scope),
        RECONCILIATION: lambda: build_reconciliation_rows(src),
    }
    if store.notes.get(UNFINISHED_REFRESH, {}).get("run_id") != run_id:
        store.notes[UNFINISHED_REFRESH] = {"run_id": run_id, "row_counts": {}}
    row_counts = store.notes[UNFINISHED_REFRESH]["row_counts"]
    commit_lock = Lock()

    def stage_table(name: str) -> None:
        row_count = store.stage(name, sort_globally(builders[name](), SORT_KEYS[name]))
        with commit_lock:
            row_counts[name] = row_count
            store.commit()
        log.info("%s: %d rows staged", name, row_count)

    run_concurrently(
        spark, stage_table, [name for name in builders if name not in row_counts]
    )
    store.publish_staged()
    store.notes.update(
        {name: {"row_count": count} for name, count in row_counts.items()}
    )
    store.notes[LAST_REFRESH] = store.notes.pop(UNFINISHED_REFRESH)
    store.commit()
    return _summarize_tables(store, list(builders))


def _summarize_tables(store: Store, table_names: list[str]) -> DataFrame:
    count_aggs = [
        F.count("*").alias("row_count"),
        count_distinct("freelancer_id").alias("freelancer_count"),
    ]
    summary_dfs = [
        store.read(name).agg(lit(name).alias("output_name"), *count_aggs)
        for name in table_names
    ]
    return reduce(DataFrame.union, summary_dfs)
