"""Load the CSV export of the ERP invoice history into a typed landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, to_json

from crewledger.operators.grain import find_grain_violations
from crewledger.operators.incremental import (
    append_new_rows,
    filter_by_batch_keys,
    read_stored_matches,
)
from crewledger.operators.joins import lookup_join
from crewledger.sources.delimited import mark_malformed, read_delimited
from crewledger.sources.schemas import SCHEMAS
from crewledger.storage.scratch import materialize
from crewledger.storage.store import Store, open_store

LANDED = "erp_invoices"
QUARANTINE = "erp_export_quarantine"


def load_erp_export(
    spark: SparkSession, source: str, output: str | None = None, line_end: str = "\n"
) -> DataFrame:
    """Append the records from the CSV files in ``source`` to the typed table, and quarantine the invalid ones.

    Valid records are deduplicated by ``history_key`` and quarantined ones by their raw text, so loading the same or
    overlapping exports is idempotent. If different records share a key, all those not already loaded are
    quarantined as ``conflicting_record``. Returns the ``load_report``.
    """
    schema = SCHEMAS["erp_invoices"]
    store = open_store(spark, output)
    # Materialize because parsing is expensive and both outputs need the result.
    parsed_df = materialize(
        read_delimited(spark, source, schema, ["history_key"], line_end)
    )
    valid_df = parsed_df.where(col("problems").isNull()).select(*schema.names)
    invalid_df = parsed_df.where(col("problems").isNotNull())
    stored_df = read_stored_matches(store, LANDED, valid_df, "history_key")
    # Checking for duplicate keys shuffles only the key column, so a typical export avoids a full-row shuffle.
    if not find_grain_violations(
        valid_df.unionByName(stored_df), "history_key"
    ).isEmpty():
        new_df = materialize(valid_df.distinct().subtract(stored_df))
        duplicate_keys_df = find_grain_violations(
            new_df.unionByName(stored_df), "history_key"
        )
        valid_df, conflicting_df = (
            lookup_join(new_df, duplicate_keys_df, "history_key", how)
            for how in ("left_anti", "left_semi")
        )
        invalid_df = invalid_df.unionByName(
            mark_malformed(conflicting_df, "conflicting_record")
        )
    store.append(LANDED, valid_df)
    digest = sha2(to_json("original"), 256).alias("digest")
    append_new_rows(
        store,
        QUARANTINE,
        invalid_df.select("history_key", "problems", "original", digest).distinct(),
        "digest",
    )
    store.commit()
    return load_report(store)


def load_report(store: Store) -> DataFrame:
    """Return every ingested record with its ``load_status``. Quarantined records count as loaded once corrected."""
    stored_df = store.read(LANDED)
    quarantined_keys_df = store.read(QUARANTINE).select("history_key").distinct()
    corrected_keys_df = filter_by_batch_keys(
        stored_df.select("history_key"), quarantined_keys_df, "history_key"
    )
    unresolved_df = quarantined_keys_df.join(
        corrected_keys_df, "history_key", "left_anti"
    ).withColumn("load_status", lit("quarantined"))
    loaded_df = stored_df.select(
        "history_key",
        lit("loaded").alias("load_status"),
        *stored_df.drop("history_key").columns,
    )
    return loaded_df.unionByName(unresolved_df, allowMissingColumns=True)
