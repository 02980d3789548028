"""Audit trails of changes between consecutive versions and mismatches between systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from crewledger.functions.columns import is_distinct_from
from crewledger.functions.text import folded
from crewledger.operators.joins import fanout_join
from crewledger.operators.ordered import lag_struct
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import build_invoice_timelines
from crewledger.plans.scope import (
    TRACKED_ATTRIBUTES,
    get_active_profiles,
    build_profile_timelines,
)
from crewledger.sources.extract import Source, open_extract

LOGGED_FIELDS = (*TRACKED_ATTRIBUTES, "approver_id")
HR_FIELDS = ("approver_id", "internal_profile_id", "first_name", "last_name", "email")


def erp_amount_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return ERP versions that changed the net amount, gross amount or due date, with old and new values for each."""
    tracked_cols = ("total_amount_excl_tax", "total_amount_incl_tax", "due_date")
    return (
        build_invoice_timelines(open_extract(spark, source), *tracked_cols)
        .scan(before=lag_struct(*tracked_cols))
        .rows()
        .where(
            col("before").isNotNull()
            & is_distinct_from("before", struct(*tracked_cols))
        )
        .select(
            "history_key",
            "invoice_id",
            "valid_from",
            col("before.total_amount_excl_tax").alias("old_net"),
            col("total_amount_excl_tax").alias("new_net"),
            col("before.total_amount_incl_tax").alias("old_gross"),
            col("total_amount_incl_tax").alias("new_gross"),
            col("before.due_date").alias("old_due_date"),
            col("due_date").alias("new_due_date"),
        )
    )


def profile_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per field in ``LOGGED_FIELDS`` that changed between consecutive profile versions."""
    change_structs = [
        struct(
            lit(name).alias("field_name"),
            col("before")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in LOGGED_FIELDS
    ]
    return (
        build_profile_timelines(open_extract(spark, source), *LOGGED_FIELDS)
        .scan(before=lag_struct(*LOGGED_FIELDS))
        .rows()
        .where(col("before").isNotNull())
        .select("*", inline(array(*change_structs)))
        .where(is_distinct_from("old_value", "new_value"))
        .withColumnRenamed("active_start_time", "changed_at")
        .select(
            "system_key",
            "field_name",
            "freelancer_id",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def hr_warehouse_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``HR_FIELDS`` values that differ between HR and an active profile, ignoring case and surrounding spaces.

    The master table takes the approver's id from the profile but the name from HR, so an approver mismatch pairs one
    person's id with another's name. HR values are deduplicated per field before the join to avoid unnecessary
    fan-out for people with many HR rows.
    """
    src = open_extract(spark, source)
    string_cols = [col(name).cast("string").alias(name) for name in HR_FIELDS]
    hr_values = shared(
        src["hr_workers"]
        .unpivot("freelancer_id", string_cols, "field_name", "hr_value")
        .distinct()
    )
    return (
        get_active_profiles(src)
        .where(col("freelancer_id").isNotNull())
        .withColumnRenamed("primary_email", "email")
        .unpivot(
            ["system_key", "freelancer_id"],
            string_cols,
            "field_name",
            "warehouse_value",
        )
        .transform(fanout_join, hr_values, ["freelancer_id", "field_name"], "inner")
        .where(
            is_distinct_from("warehouse_value", "hr_value")
            & is_distinct_from(folded("warehouse_value"), folded("hr_value"))
        )
        .select(
            "system_key", "field_name", "hr_value", "freelancer_id", "warehouse_value"
        )
    )
