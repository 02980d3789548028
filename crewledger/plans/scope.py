"""Audit scope: active freelance consultants of active legal entities in the authorized business units."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crewledger.functions.columns import all_not_null, all_of, flag
from crewledger.operators.joins import lookup_join, with_match_flag
from crewledger.operators.ordered import OrderedGroups, build_ordered_groups
from crewledger.operators.ranking import latest_per_key
from crewledger.operators.skew import HotKeys
from crewledger.sources.extract import Extract, Source, open_extract

# Codes of the business units that are authorized by default.
AUTHORIZED_UNITS = (
    "EU_CZ",
    "EU_PL",
    "EU_TR",
    "EU_HR",
    "EU_FR",
    "EU_CH",
    "EU_GR",
    "EU_UK",
    "LATAM_BR",
    "LATAM_BR_CUR",
    "LATAM_BR_RIO",
    "APAC_CN",
    "APAC_WHN",
    "APAC_SGP",
    "APAC_MY",
    "APAC_VN",
    "APAC_JPN",
    "APAC_THAI",
)

UNDEFINED_AGREEMENT = "Undefined"

# Chronological sort order of profile versions, and the attributes whose change starts a new period.
PROFILE_ORDER = ["active_start_time", "system_key"]
TRACKED_ATTRIBUTES = (
    "business_unit",
    "worker_type",
    "engagement_status",
    "agreement_type",
    "employed_by",
)


@dataclass(frozen=True)
class Scope:
    """Filter criteria for the audited population. Strings must match exactly, and nulls fail every rule."""

    business_units: tuple[str, ...] = AUTHORIZED_UNITS
    worker_type: str = "Consultant"
    engagement_statuses: tuple[str, ...] = ("Active", "Offboarding", "Recruited")
    excluded_employer: str = "INTERNAL_SELF_EMP"
    agreement_type: str = "Freelance"

    def rules(self) -> dict[str, Column]:
        """Return named predicates over ``with_scope_attributes`` rows, in the order exclusions are reported."""
        return {
            "employer": col("employed_by") != self.excluded_employer,
            "worker_type": col("worker_type") == self.worker_type,
            "engagement": col("engagement_status").isin(*self.engagement_statuses),
            "entity": col("has_live_entity"),
            "hub": col("business_unit").isin(list(self.business_units)),
            "agreement": resolve_agreement_type(
                col("agreement_type"), col("latest_agreement")
            )
            == self.agreement_type,
        }


DEFAULT_SCOPE = Scope()


def resolve_agreement_type(
    profile_agreement: Column, latest_agreement: Column
) -> Column:
    """Return the profile's agreement type or, if it is undefined, the freelancer's latest defined one."""
    return when(profile_agreement == UNDEFINED_AGREEMENT, latest_agreement).otherwise(
        profile_agreement
    )


def latest_valid_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each freelancer's latest defined agreement across all profile versions, regardless of scope.

    Versions are ranked by end time, so an open-ended version (null end time) ranks below any dated one.
    Ties are broken in favor of the most recently loaded version.
    """
    profiles_df = open_extract(spark, source)["worker_profiles"]
    defined_df = profiles_df.where(col("agreement_type") != UNDEFINED_AGREEMENT)
    agreements_df = defined_df.select(
        "freelancer_id", "system_key", "agreement_type", "active_end_time"
    )
    return latest_per_key(
        agreements_df, "freelancer_id", ["active_end_time", "system_key"]
    )


def get_active_profiles(extract: Extract) -> DataFrame:
    return extract["worker_profiles"].where(col("is_active") == 1)


def get_active_entities(extract: Extract) -> DataFrame:
    """Return the country and region of active legal entities. A business unit may have several rows."""
    active_df = extract["business_units"].where(col("is_active_entity") == 1)
    return active_df.select(
        col("business_unit_code").alias("business_unit"),
        "country_code",
        "country_name",
        "region",
    )


def get_hot_profile_keys(extract: Extract) -> HotKeys:
    """Return the skewed freelancer IDs that account for a large share of all profile versions."""
    return extract.hot_keys("worker_profiles", "freelancer_id")


def build_profile_timelines(extract: Extract, *columns: str) -> OrderedGroups:
    """Group profile versions by freelancer in chronological order, keeping the given columns."""
    profiles_df = extract["worker_profiles"].where(all_not_null("freelancer_id"))
    versions_df = profiles_df.select("freelancer_id", *PROFILE_ORDER, *columns)
    return build_ordered_groups(
        versions_df,
        "freelancer_id",
        PROFILE_ORDER,
        HotKeys(versions_df, "freelancer_id"),
    )


def with_scope_attributes(extract: Extract, profiles_df: DataFrame) -> DataFrame:
    """Add the ``has_live_entity`` and ``latest_agreement`` columns used by the scope rules, without join fan-out."""
    agreements_df = latest_valid_agreement(extract.spark, extract).select(
        "freelancer_id", col("agreement_type").alias("latest_agreement")
    )
    flagged_df = with_match_flag(
        profiles_df, get_active_entities(extract), "business_unit", "has_live_entity"
    )
    return lookup_join(
        flagged_df, agreements_df, "freelancer_id", hot=get_hot_profile_keys(extract)
    )


def get_profiles_in_scope(extract: Extract, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return active profiles that pass every rule. Predicates that need no join are pushed down to the scan."""
    rules = scope.rules()
    post_join_rules = [rules.pop("entity"), rules.pop("agreement")]
    candidates_df = get_active_profiles(extract).where(all_of(rules.values()))
    return (
        with_scope_attributes(extract, candidates_df)
        .where(all_of(post_join_rules))
        .select(*candidates_df.columns)
    )


def get_freelancers_in_scope(
    extract: Extract, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the most recently loaded in-scope profile row for each audited freelancer."""
    profiles_df = get_profiles_in_scope(extract, scope).where(
        all_not_null("freelancer_id")
    )
    return latest_per_key(profiles_df, "freelancer_id", "system_key")


def master_scope(
    spark: SparkSession, source: Source, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the in-scope profile rows. ``via_fallback`` flags those that qualify only via the agreement fallback."""
    return get_profiles_in_scope(open_extract(spark, source), scope).select(
        "system_key",
        "freelancer_id",
        "business_unit",
        "engagement_status",
        "agreement_type",
        flag(col("agreement_type") == UNDEFINED_AGREEMENT).alias("via_fallback"),
    )
