"""Validate raw portal invoices before reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from crewledger.functions.columns import all_not_null, first_matching_label
from crewledger.functions.text import is_blank
from crewledger.operators.joins import with_match_flag
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import get_hot_sender_keys, is_submitted
from crewledger.sources.extract import Extract, Source, open_validated_extract
from crewledger.storage.store import open_store

log = logging.getLogger(__name__)

ACCEPTED = "accepted_portal_invoices"
QUARANTINE = "portal_invoice_quarantine"

OK = "ok"


def invoices_with_verdicts(src: Extract) -> DataFrame:
    """Deduplicate portal invoices on all columns, adding the ``copies`` count and validation status (``verdict``)."""
    raw_df = src["portal_invoices"]
    deduped_df = raw_df.groupBy(*raw_df.columns).agg(count("*").alias("copies"))
    flagged_df = with_match_flag(
        deduped_df,
        src["worker_profiles"],
        "freelancer_id",
        "is_known",
        get_hot_sender_keys(src),
    )
    failure_conditions = {
        "no_freelancer": col("freelancer_id").isNull(),
        "unknown_freelancer": ~col("is_known"),
        "no_number": is_blank("erp_invoice_number") & is_submitted(),
        "no_date": ~all_not_null("invoice_date", "created_date"),
    }
    return flagged_df.select(
        *deduped_df.columns,
        first_matching_label(failure_conditions, OK).alias("verdict"),
    )


def portal_invoice_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the valid, deduplicated portal invoices, and quarantine the rest with their first failed check.

    Returns the validation status of every invoice in both tables. Drafts do not require an invoice number.
    """
    store = open_store(spark, output)
    validated_df = shared(invoices_with_verdicts(open_validated_extract(spark, source)))
    accepted_count = store.replace(
        ACCEPTED, validated_df.where(col("verdict") == OK).drop("verdict")
    )
    quarantined_count = store.replace(
        QUARANTINE, validated_df.where(col("verdict") != OK)
    )
    store.notes[ACCEPTED] = {
        "row_count": accepted_count,
        "quarantined": quarantined_count,
    }
    store.commit()
    log.info("%s: %d rows, %d quarantined", ACCEPTED, accepted_count, quarantined_count)
    combined_df = (
        store.read(ACCEPTED)
        .withColumn("verdict", lit(OK))
        .unionByName(store.read(QUARANTINE))
    )
    return combined_df.select(
        "portal_invoice_id", "freelancer_id", "erp_invoice_number", "copies", "verdict"
    )
