"""Audit of how results change under a case-insensitive database collation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, get, lit, when

from crewledger.functions.text import collation_key
from crewledger.operators.joins import lookup_join
from crewledger.operators.sizing import shared
from crewledger.plans import records
from crewledger.plans.portal import INCORPORATION_LABEL, get_valid_documents
from crewledger.plans.scope import (
    DEFAULT_SCOPE,
    UNDEFINED_AGREEMENT,
    Scope,
    get_profiles_in_scope,
)
from crewledger.sources.extract import Extract, Source, open_extract

_RECORD = ["record_kind", "record_id", "freelancer_id"]


def collation_audit(
    spark: SparkSession, source: Source, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the profiles, accounts, addresses and documents whose inclusion depends on the collation.

    The scope and label rules run twice: on the original tables, then after canonicalizing values that differ from a
    rule's literal only in case or trailing spaces. ``effect`` is ``gained`` for a record that passes only the second
    run and ``lost`` for one that passes only the first.
    """
    src = open_extract(spark, source)
    exact = _valid_records_by_kind(src, scope)
    collated = _valid_records_by_kind(_canonicalize_tables(src, scope), scope)

    def diff_records(*kinds: str) -> DataFrame:
        tagged_dfs = [
            valid_records[kind]
            .select(lit(kind), "*", lit(is_collated))
            .toDF(*_RECORD, "collated")
            for is_collated, valid_records in ((False, exact), (True, collated))
            for kind in kinds
        ]
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy(*_RECORD)
            .agg(
                when(bool_and("collated"), "gained")
                .when(~bool_or("collated"), "lost")
                .alias("effect")
            )
            .where(col("effect").isNotNull())
        )

    hr_worker_ids = src["hr_workers"].select("freelancer_id").distinct()
    hr_worker_diffs = lookup_join(
        shared(diff_records("account", "address")),
        hr_worker_ids,
        "freelancer_id",
        "inner",
    )
    return diff_records("profile", "document").unionByName(hr_worker_diffs)


def _valid_records_by_kind(src: Extract, scope: Scope) -> dict[str, DataFrame]:
    """Map each record kind to the record and freelancer ids of the rows that pass its rules."""
    join_specs = {
        "account": (
            records.get_invoicing_bank_links(src),
            records.get_usable_accounts(src),
            "bank_information_id",
        ),
        "address": (
            records.get_invoicing_address_links(src),
            records.get_complete_addresses(src),
            "address_id",
        ),
    }
    return {
        "profile": get_profiles_in_scope(src, scope).select(
            "system_key", "freelancer_id"
        ),
        "document": get_valid_documents(src)
        .where("is_incorporation")
        .select("log_id", "freelancer_id"),
        **{
            kind: records.join_to_freelancers(
                src, links, targets.select(key), key
            ).select(key, "freelancer_id")
            for kind, (links, targets, key) in join_specs.items()
        },
    }


def _canonicalize_tables(src: Extract, scope: Scope) -> Extract:
    literals_by_table = {
        "worker_profiles": {
            "business_unit": scope.business_units,
            "worker_type": [scope.worker_type],
            "engagement_status": scope.engagement_statuses,
            "agreement_type": [scope.agreement_type, UNDEFINED_AGREEMENT],
            "employed_by": [scope.excluded_employer],
        },
        "business_units": {"business_unit_code": scope.business_units},
        "lookups": {
            "label": [
                records.INVOICING_BANK_TYPE,
                records.INVOICING_ADDRESS_TYPE,
                INCORPORATION_LABEL,
            ]
        },
    }
    return src.with_tables(
        **{
            table: src[table].withColumns(
                {
                    column: _canonicalize_spelling(column, literals)
                    for column, literals in columns.items()
                }
            )
            for table, columns in literals_by_table.items()
        }
    )


def _canonicalize_spelling(column: str, canonical_values: Iterable[str]) -> Column:
    candidates = lit(list(canonical_values)).cast("array<string>")
    matches = F.filter(
        candidates, lambda value: collation_key(value) == collation_key(column)
    )
    return coalesce(get(matches, 0), column)
