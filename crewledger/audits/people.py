"""Freelancer audits: scope exclusions, payment readiness, and inconsistencies between activity and profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, max_by, when

from crewledger.functions.columns import (
    all_not_null,
    all_matching_labels,
    first_matching_label,
    flag,
    zero_if_null,
)
from crewledger.functions.dates import days_between, timestamp_literal
from crewledger.functions.text import is_blank
from crewledger.operators.flags import attach_flags, pivot_presence_flags
from crewledger.operators.joins import with_match_flag
from crewledger.operators.temporal import validity_join
from crewledger.plans import lookups
from crewledger.plans.invoices import (
    deduplicate_invoices,
    get_hot_sender_keys,
    count_submitted_invoices,
    is_submitted,
)
from crewledger.plans.master import with_features
from crewledger.plans.portal import get_log_rows, presence_rules
from crewledger.plans.records import (
    join_to_freelancers,
    get_invoicing_address_links,
    filter_to_hr_workers,
)
from crewledger.plans.scope import (
    DEFAULT_SCOPE,
    Scope,
    get_active_profiles,
    get_hot_profile_keys,
    get_freelancers_in_scope,
    with_scope_attributes,
)
from crewledger.sources.extract import EXTRACT_DAY, Source, open_extract


def scope_exclusion_reasons(
    spark: SparkSession, source: Source, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return active profiles excluded from the master, with the first failed scope rule and the failure count."""
    src = open_extract(spark, source)
    failures = {name: flag(rule) == 0 for name, rule in scope.rules().items()}
    return (
        with_scope_attributes(src, get_active_profiles(src))
        .select(
            "system_key",
            "freelancer_id",
            "business_unit",
            first_matching_label(failures).alias("reason"),
            sum(flag(failure) for failure in failures.values()).alias("failed_rules"),
        )
        .where(col("failed_rules") > 0)
    )


def payment_readiness(
    spark: SparkSession, source: Source, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope freelancers with missing payment prerequisites. ``invoices_sent`` indicates the urgency."""
    src = open_extract(spark, source)
    return (
        with_missing_items(
            src, get_freelancers_in_scope(src, scope).select("freelancer_id")
        )
        .where(col("missing_count") > 0)
        .join(count_submitted_invoices(src), "freelancer_id", "left")
        .select(
            "freelancer_id",
            "missing_items",
            "missing_count",
            zero_if_null("invoices_sent").alias("invoices_sent"),
        )
    )


def with_missing_items(src: Extract, freelancers: DataFrame) -> DataFrame:
    """Add each freelancer's features, plus the names and count of their missing payment prerequisites."""
    rules = presence_rules()
    step_conditions = {
        "terms": rules["is_tos_accepted"],
        "supplier": rules["is_erp_synced"] & all_not_null("erp_supplier_id"),
    }
    step_flags = pivot_presence_flags(
        src["portal_log"].where(step_conditions["terms"] | step_conditions["supplier"]),
        "freelancer_id",
        step_conditions,
    )
    missing_conditions = {
        "terms": col("terms") == 0,
        "supplier": col("supplier") == 0,
        "iban": is_blank("iban"),
        "address": is_blank("address_line"),
        "incorporation": col("has_incorporation_doc") == 0,
        "bank_verification": col("has_bank_verification_doc") == 0,
    }
    return (
        with_features(src, freelancers)
        .transform(
            attach_flags,
            step_flags,
            "freelancer_id",
            step_conditions,
            get_hot_profile_keys(src),
        )
        .withColumn("missing_items", all_matching_labels(missing_conditions))
        .withColumn(
            "missing_count",
            sum(flag(is_missing) for is_missing in missing_conditions.values()),
        )
    )


def profile_as_of_invoice(
    spark: SparkSession, source: Source, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join each portal invoice to the profile version that was valid on its invoice date.

    If versions overlap, the one with the latest start is used. ``finding`` is ``no_version`` if none was valid,
    otherwise ``engaged`` or ``not_engaged`` based on the scope's engagement statuses.
    """
    src = open_extract(spark, source)
    profile_cols = [
        "system_key",
        "business_unit",
        "engagement_status",
        "agreement_type",
    ]
    validity_cols = ["active_start_time", "active_end_time"]
    versions = src["worker_profiles"].select(
        "freelancer_id", *validity_cols, *profile_cols
    )
    is_engaged = scope.rules()["engagement"]
    finding = (
        when(col("system_key").isNull(), "no_version")
        .when(is_engaged, "engaged")
        .otherwise("not_engaged")
    )
    return (
        deduplicate_invoices(src, "invoice_date")
        .transform(
            validity_join,
            versions,
            "freelancer_id",
            "invoice_date",
            *validity_cols,
            hot=get_hot_sender_keys(src),
        )
        .select(
            "portal_invoice_id",
            "freelancer_id",
            *profile_cols,
            finding.alias("finding"),
        )
    )


def dormant_freelancers(
    spark: SparkSession,
    source: Source,
    today: str | date = EXTRACT_DAY,
    days: int = 90,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return in-scope freelancers with no timesheet or submitted invoice for more than ``days`` days.

    These freelancers may have left. For those with no activity at all, ``idle_days`` is measured from the profile
    creation date, if known.
    """
    src = open_extract(spark, source)
    latest_activity = (
        get_log_rows(src, "timesheets")
        .unionByName(
            src["portal_invoices"].where(is_submitted()), allowMissingColumns=True
        )
        .groupBy("freelancer_id")
        .agg(F.max("created_date").alias("last_activity"))
    )
    idle_days = days_between(
        coalesce("last_activity", "profile_created_date"), timestamp_literal(today)
    )
    return (
        get_freelancers_in_scope(src, scope)
        .join(latest_activity, "freelancer_id", "left")
        .select(
            "freelancer_id",
            "business_unit",
            "last_activity",
            idle_days.alias("idle_days"),
        )
        .where(col("idle_days").isNull() | (col("idle_days") > days))
    )


def invoiced_flag_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return freelancers whose log-derived ``is_invoiced`` flag is inconsistent with the portal invoice table.

    ``finding`` is ``flag_without_invoice`` or ``invoice_without_flag``. Draft invoices are excluded.
    """
    src = open_extract(spark, source)
    finding = when(col("invoices_sent") == 0, "flag_without_invoice").otherwise(
        "invoice_without_flag"
    )
    return (
        get_log_rows(src, "invoices")
        .where(col("freelancer_id").isNotNull())
        .groupBy("freelancer_id")
        .agg(count_distinct("log_id").alias("log_entries"))
        .join(count_submitted_invoices(src), "freelancer_id", "full")
        .where(~all_not_null("log_entries", "invoices_sent"))
        .fillna(0)
        .withColumn("finding", finding)
    )


def billing_address_fallbacks(spark: SparkSession, source: Source) -> DataFrame:
    """Return workers whose latest invoicing address fails the city or country lookup, with the fallback address."""
    src = open_extract(spark, source)
    no_city = ~col("has_city")
    no_country = ~col("has_country")
    missing_fields = (
        when(no_city & no_country, "both")
        .when(no_city, "city")
        .when(no_country, "country")
    )
    cities = lookups.codes(src, lookups.CITIES, "city_code")
    countries = lookups.codes(src, lookups.COUNTRIES, "country_code")
    addresses = (
        src["addresses"]
        .transform(with_match_flag, cities, "city_code", "has_city")
        .transform(with_match_flag, countries, "country_code", "has_country")
        .select("address_id", missing_fields.alias("lacks"))
    )
    freelancer_addresses = (
        join_to_freelancers(
            src, get_invoicing_address_links(src), addresses, "address_id"
        )
        .groupBy("freelancer_id")
        .agg(
            F.max("address_id").alias("newest_address_id"),
            max_by("lacks", "address_id").alias("missing"),
            F.max(when(col("lacks").isNull(), col("address_id"))).alias(
                "used_address_id"
            ),
        )
    )
    return filter_to_hr_workers(
        src, freelancer_addresses.where(col("missing").isNotNull())
    )
