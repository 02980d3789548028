"""Workforce reports: freelancer headcount and the onboarding funnel from first visit to first invoice."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, sequence, when

from crewledger.functions.columns import all_not_null, flag, sum_if
from crewledger.functions.dates import (
    SECONDS_PER_DAY,
    timestamp_literal,
    month_from_number,
    month_number,
    month_start,
    seconds_between,
)
from crewledger.operators.flags import attach_flags
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import describe_values
from crewledger.operators.sizing import shared
from crewledger.plans.portal import is_log_type, compute_presence_flags
from crewledger.plans.scope import (
    DEFAULT_SCOPE,
    Scope,
    get_hot_profile_keys,
    get_freelancers_in_scope,
)
from crewledger.sources.extract import EXTRACT_DAY, Source, open_extract

# Onboarding steps in funnel order, mapped to the portal flag that marks each as completed.
FUNNEL_STEPS = {
    "terms_accepted": "is_tos_accepted",
    "documents_submitted": "are_compliance_docs_submitted",
    "supplier_requested": "is_erp_requested",
    "supplier_synced": "is_erp_synced",
    "activity_logged": "is_activity_logged",
    "invoiced": "is_invoiced",
}


def onboarding_funnel(
    spark: SparkSession, source: Source, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count in-scope freelancers per business unit who completed each of the ``FUNNEL_STEPS`` and all prior steps.

    ``invoiced_with_gaps`` counts freelancers who invoiced despite skipping a step.
    """
    src = open_extract(spark, source)
    flag_cols = list(FUNNEL_STEPS.values())
    reached_by_step = dict(
        zip(FUNNEL_STEPS, accumulate(map(col, flag_cols), least), strict=True)
    )
    return (
        get_freelancers_in_scope(src, scope)
        .select("freelancer_id", "business_unit")
        .transform(
            attach_flags,
            compute_presence_flags(src["portal_log"]),
            "freelancer_id",
            flag_cols,
            get_hot_profile_keys(src),
        )
        .groupBy("business_unit")
        .agg(
            count("*").alias("freelancers"),
            *[
                F.sum(has_reached).alias(step)
                for step, has_reached in reached_by_step.items()
            ],
            F.sum(col("is_invoiced") - reached_by_step["invoiced"]).alias(
                "invoiced_with_gaps"
            ),
        )
    )


def supplier_sync_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Report ERP sync latency and pending request counts by month of each freelancer's first supplier request."""
    is_request = is_log_type("supplier_request")
    is_sync = is_log_type("erp_supplier")
    events_df = shared(
        open_extract(spark, source)["portal_log"]
        .where((is_request | is_sync) & all_not_null("freelancer_id", "created_date"))
        .select("freelancer_id", "log_name", "created_date")
    )
    requests_df = (
        events_df.where(is_request)
        .groupBy("freelancer_id")
        .agg(F.min("created_date").alias("requested_at"))
    )
    synced_at = F.min(
        when(
            is_sync & (col("created_date") >= col("requested_at")), col("created_date")
        )
    )
    return (
        lookup_join(events_df, requests_df, "freelancer_id", "inner")
        .groupBy("freelancer_id", "requested_at")
        .agg(seconds_between("requested_at", synced_at).alias("seconds"))
        .withColumn("month_start", month_start("requested_at"))
        .transform(describe_values, "month_start", "seconds")
        .select(
            "month_start",
            col("rows").alias("requested"),
            col("values").alias("synced"),
            (col("rows") - col("values")).alias("waiting"),
            (col("median") / SECONDS_PER_DAY).alias("median_days"),
            (col("greatest").cast("double") / SECONDS_PER_DAY).alias("max_days"),
        )
    )


def monthly_headcount(
    spark: SparkSession,
    source: Source,
    first_month: str | date = "2022-01-01",
    last_month: str | date = EXTRACT_DAY,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count engaged consultants per business unit at each month start, with joiners and leavers since the last one.

    Only the scope's worker type and engagement status filters apply. A consultant with overlapping profile
    versions is counted once per business unit, but may be counted in multiple units.
    """
    is_engaged = scope.rules()["worker_type"] & scope.rules()["engagement"]
    first_index = month_number(timestamp_literal(first_month))
    last_index = month_number(timestamp_literal(last_month))
    month = col("month")
    start = col("start")
    stop = col("stop")
    intervals_df = (
        open_extract(spark, source)["worker_profiles"]
        .where(is_engaged & all_not_null("freelancer_id", "active_start_time"))
        .select(
            "freelancer_id",
            "business_unit",
            greatest(_ceil_month_index("active_start_time"), first_index).alias(
                "start"
            ),
            least(_ceil_month_index("active_end_time"), last_index + 1).alias("stop"),
        )
        .where(start < stop)
    )
    # Pre-aggregate identical intervals before exploding them into one row per month.
    return (
        _merge_intervals(intervals_df)
        .groupBy("business_unit", "start", "stop")
        .agg(count("*").alias("people"))
        .withColumn("month", explode(sequence(start, least(stop, last_index))))
        .groupBy(month_from_number(month).alias("month_start"), "business_unit")
        .agg(
            sum_if(month < stop, "people").alias("headcount"),
            sum_if(month == start, "people").alias("joined"),
            sum_if(month == stop, "people").alias("departed"),
        )
    )


def _ceil_month_index(timestamp_col: str) -> Column:
    """Return the index of the first month that starts at or after the timestamp."""
    return month_number(timestamp_col) + flag(
        col(timestamp_col) > month_start(timestamp_col).cast("timestamp_ntz")
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals per freelancer and unit. The window holds one row per start month."""
    key_cols = ["freelancer_id", "business_unit"]
    window = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(*key_cols, "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("is_new", flag(col("start") > prev_max_stop))
        .withColumn("stint", F.sum("is_new").over(window))
        .groupBy(*key_cols, "stint")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
