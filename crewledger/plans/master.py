"""The master table and the profile features of the audited freelancers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewledger.functions.text import full_name
from crewledger.operators.flags import attach_flags
from crewledger.operators.joins import (
    Lookup,
    fanout_join,
    join_lookup_chain,
    lookup_join,
)
from crewledger.operators.sizing import shared
from crewledger.operators.skew import HotKeys
from crewledger.plans.portal import (
    COMPLIANCE_FLAGS,
    PRESENCE_COLUMNS,
    compliance_document_flags,
    compute_presence_flags,
    presence_rules,
)
from crewledger.plans.records import latest_bank_account, latest_billing_address
from crewledger.plans.scope import (
    DEFAULT_SCOPE,
    Scope,
    get_hot_profile_keys,
    get_active_entities,
    get_profiles_in_scope,
)
from crewledger.sources.extract import Extract

MASTER_COLUMNS = (
    "system_key",
    "freelancer_id",
    "internal_profile_id",
    "primary_email",
    "first_name",
    "last_name",
    "approver_id",
    "approver_email",
    "approver_name",
    "profile_created_date",
    "active_start_time",
    "active_end_time",
    "is_active",
    "business_unit",
    "worker_type",
    "engagement_status",
    "agreement_type",
    "country_code",
    "country_name",
    "region",
    "candidate_first_name",
    "candidate_last_name",
    "personal_email",
    *PRESENCE_COLUMNS,
)

FEATURE_COLUMNS = (
    "bank_name",
    "bic",
    "iban",
    "banking_system",
    "address_line",
    "zip_code",
    "city",
    "country",
    *COMPLIANCE_FLAGS,
)


def build_master_rows(src: Extract, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Enrich in-scope profiles with their portal flags, recruiting record, approver and geography.

    The approver's name and email come from the approver in HR, who may differ from the profile's ``approver_id``.
    Duplicate HR, applicant or business unit rows fan out a freelancer; ``master_grain_violations`` reports the cause.
    """
    hr_links_df = src["hr_workers"].select(
        "freelancer_id",
        col("internal_profile_id").alias("hr_profile_id"),
        col("approver_id").alias("hr_approver_id"),
    )
    candidates_df = src["applicants"].select(
        col("internal_profile_id").alias("hr_profile_id"),
        col("first_name").alias("candidate_first_name"),
        col("last_name").alias("candidate_last_name"),
        "personal_email",
    )
    approvers_df = src["hr_workers"].select(
        col("freelancer_id").alias("hr_approver_id"),
        col("email").alias("approver_email"),
        full_name("last_name", "first_name").alias("approver_name"),
    )
    # Run the joins on freelancer_id first, so that they share one shuffle of the profiles.
    profiles_df = shared(
        get_profiles_in_scope(src, scope)
        .transform(
            attach_flags,
            compute_presence_flags(src["portal_log"]),
            "freelancer_id",
            presence_rules(),
            get_hot_profile_keys(src),
        )
        .transform(
            fanout_join, hr_links_df, "freelancer_id", hot=get_hot_profile_keys(src)
        )
    )
    return (
        profiles_df.transform(fanout_join, candidates_df, "hr_profile_id")
        .transform(
            fanout_join,
            approvers_df,
            "hr_approver_id",
            hot=HotKeys(profiles_df, "hr_approver_id"),
        )
        .transform(lookup_join, get_active_entities(src), "business_unit", "inner")
        .select(*MASTER_COLUMNS)
    )


def with_features(src: Extract, profiles_df: DataFrame) -> DataFrame:
    """Add the bank account, billing address and compliance flags to profile rows, preserving the row count."""
    hot_keys = get_hot_profile_keys(src)
    enriched_df = join_lookup_chain(
        profiles_df,
        Lookup(latest_bank_account(src.spark, src), "freelancer_id", hot=hot_keys),
        Lookup(latest_billing_address(src.spark, src), "freelancer_id", hot=hot_keys),
    )
    enriched_df = attach_flags(
        enriched_df,
        compliance_document_flags(src.spark, src),
        "freelancer_id",
        COMPLIANCE_FLAGS,
        hot_keys,
    )
    return enriched_df.select(*profiles_df.columns, *FEATURE_COLUMNS)


def build_feature_rows(src: Extract, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build one feature row per in-scope profile row."""
    return with_features(src, get_profiles_in_scope(src, scope).select("freelancer_id"))
