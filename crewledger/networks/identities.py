"""Identity resolution: linking freelancer ids through shared attributes.

Names and attributes are keyed by ``holder``: a freelancer, or a recruiting record that HR links to several of them.
Such a record can have many freelancers and many emails, so keeping the two separate avoids a Cartesian product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from crewledger.functions.columns import all_not_null
from crewledger.functions.text import (
    alphanumeric_key,
    folded,
    null_if_empty,
    spelling_key,
)
from crewledger.operators.components import connected_components, build_star_edges
from crewledger.operators.joins import fanout_join, lookup_join
from crewledger.operators.sizing import shared
from crewledger.plans.portal import get_log_rows
from crewledger.plans.records import join_to_freelancers
from crewledger.sources.extract import Extract, Source, once_per_extract, open_extract

# Attributes that are not shared by coincidence. Address is excluded because it may be an office building.
IDENTIFYING_ATTRIBUTES = ("bank_account", "mailbox", "supplier")

_RECORD_KEY = "internal_profile_id"


def linked_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group freelancers linked directly or transitively by a bank account, personal email or supplier.

    Each group is identified by its minimum id. It may be a duplicate registration, a family, or a ring of fake
    identities; ``duplicate_person_linkage`` detects the first case.
    """
    src = open_extract(spark, source)
    # A record's emails are linked through its minimum freelancer id, and its freelancers through the record itself.
    records_with_email = (
        src["applicants"]
        .where(normalize_email("personal_email").isNotNull())
        .select(_RECORD_KEY)
        .distinct()
    )
    records = lookup_join(
        shared_records(src), records_with_email, _RECORD_KEY, "left_semi"
    )
    attributes = get_identity_attributes(src, IDENTIFYING_ATTRIBUTES).select(
        "freelancer_id", "kind", "value"
    )
    memberships = attributes.union(
        records.select("freelancer_id", lit("record"), "holder")
    )
    edges = build_star_edges(memberships, ["value", "kind"], "freelancer_id")
    return connected_components(edges, "freelancer_id", "anchor").withColumnRenamed(
        "node", "freelancer_id"
    )


def get_identity_attributes(src: Extract, kinds: Iterable[str]) -> DataFrame:
    """Return each distinct ``holder``, ``kind`` and normalized ``value``, with the holder's minimum ``freelancer_id``."""
    attribute_dfs = [
        _ATTRIBUTE_EXTRACTORS[kind](src).select(
            "holder", "freelancer_id", "value", lit(kind).alias("kind")
        )
        for kind in kinds
    ]
    return (
        reduce(DataFrame.union, attribute_dfs)
        .where(all_not_null("holder", "value"))
        .distinct()
    )


@once_per_extract
def shared_records(src: Extract) -> DataFrame:
    """Return recruiting records shared by multiple freelancers, one row per ``holder`` and ``freelancer_id``."""
    workers = (
        src["hr_workers"]
        .select(_RECORD_KEY, "freelancer_id")
        .where(all_not_null("freelancer_id"))
    )
    records = _get_record_holders(src).where("is_shared").select(_RECORD_KEY, "holder")
    return shared(lookup_join(workers, records, _RECORD_KEY, "inner").distinct())


def with_holders(src: Extract, df: DataFrame) -> DataFrame:
    """Expand each row to one row per ``holder``: the freelancer's own id and each of their shared records."""
    records = shared_records(src).select("freelancer_id", "holder")
    return with_freelancer_as_holder(df).unionByName(
        fanout_join(df, records, "freelancer_id", "inner")
    )


def with_freelancer_as_holder(df: DataFrame) -> DataFrame:
    return df.withColumn("holder", col("freelancer_id").cast("string"))


def get_linked_applicants(src: Extract) -> DataFrame:
    """Return applicant rows that HR links to a freelancer, with their ``holder`` and its minimum ``freelancer_id``."""
    return lookup_join(
        src["applicants"], _get_record_holders(src), _RECORD_KEY, "inner"
    )


def normalize_email(email: Column | str) -> Column:
    return null_if_empty(folded(email))


def _get_record_holders(src: Extract) -> DataFrame:
    min_id = F.min("freelancer_id")
    is_shared = min_id < F.max("freelancer_id")
    holder = when(is_shared, concat(lit("record "), _RECORD_KEY)).otherwise(
        min_id.cast("string")
    )
    return (
        src["hr_workers"]
        .where(all_not_null(_RECORD_KEY, "freelancer_id"))
        .groupBy(_RECORD_KEY)
        .agg(
            holder.alias("holder"),
            is_shared.alias("is_shared"),
            min_id.alias("freelancer_id"),
        )
    )


def _get_bank_accounts(src: Extract) -> DataFrame:
    accounts = src["bank_details"].select(
        "bank_information_id", alphanumeric_key("iban").alias("value")
    )
    return with_freelancer_as_holder(
        join_to_freelancers(src, src["record_links"], accounts, "bank_information_id")
    )


def _get_addresses(src: Extract) -> DataFrame:
    address_key = concat(
        spelling_key("street_line"), lit(" "), spelling_key("zip_code")
    )
    addresses = src["addresses"].select("address_id", address_key.alias("value"))
    return with_freelancer_as_holder(
        join_to_freelancers(src, src["record_links"], addresses, "address_id")
    )


def _get_personal_emails(src: Extract) -> DataFrame:
    return get_linked_applicants(src).withColumn(
        "value", normalize_email("personal_email")
    )


def _get_work_emails(src: Extract) -> DataFrame:
    profile_emails = src["worker_profiles"].select(
        "freelancer_id", normalize_email("primary_email").alias("value")
    )
    return with_freelancer_as_holder(
        profile_emails.union(
            src["hr_workers"].select("freelancer_id", normalize_email("email"))
        )
    )


def _get_suppliers(src: Extract) -> DataFrame:
    return with_freelancer_as_holder(
        get_log_rows(src, "erp_supplier").withColumn(
            "value", col("erp_supplier_id").cast("string")
        )
    )


_ATTRIBUTE_EXTRACTORS: dict[str, Callable[[Extract], DataFrame]] = {
    "bank_account": _get_bank_accounts,
    "address": _get_addresses,
    "mailbox": _get_personal_emails,
    "work_mailbox": _get_work_emails,
    "supplier": _get_suppliers,
}
