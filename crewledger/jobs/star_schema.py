"""Star schema for the dashboards: an invoice fact table with freelancer, status and calendar dimensions.

Unlike the reconciliation, the fact table has exactly one row per portal invoice and includes each ERP amount once,
so sums never double count. Keys are strings, because no numeric value can safely be reserved for the unknown member.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from crewledger.functions.dates import calendar_date, month_start
from crewledger.operators.joins import lookup_join
from crewledger.operators.ranking import latest_per_key
from crewledger.operators.sizing import shared
from crewledger.operators.skew import HotKeys
from crewledger.plans.invoices import (
    MATCH_KEY,
    hot_portal_keys,
    is_reconcilable,
    get_mapped_invoices,
    get_matchable_erp_rows,
)
from crewledger.plans.lookups import INVOICE_STATUSES, get_code_labels
from crewledger.plans.scope import DEFAULT_SCOPE, Scope, get_freelancers_in_scope
from crewledger.session import run_concurrently
from crewledger.sources.extract import Extract, Source, open_validated_extract
from crewledger.storage.store import Store, open_store

FACTS = "fact_invoice"

# Maps each dimension to its foreign key in the fact table and the natural key it is derived from.
DIMENSIONS = {
    "dim_freelancer": ("freelancer_key", "freelancer_id"),
    "dim_status": ("status_key", "status_code"),
    "dim_calendar": ("day_key", "invoice_day"),
}

UNKNOWN = "Unknown"


class ModelIntegrityError(ValueError):
    """Raised when joining a dimension would drop or duplicate fact rows."""


def reporting_star_schema(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish the invoice fact table and its three dimensions in one commit, after checking referential integrity.

    A fact without an in-scope freelancer, a known ERP status or a date references that dimension's unknown member.
    Returns the facts joined to their dimensions, as a dashboard would query them.
    """
    src = open_validated_extract(spark, source)
    store = open_store(spark, output)
    member_dfs = {
        "dim_freelancer": get_freelancers_in_scope(src, scope).select(
            "freelancer_id", "business_unit"
        ),
        "dim_status": get_code_labels(
            src, INVOICE_STATUSES, "status_code", "status_label"
        ),
        "dim_calendar": _build_calendar(src),
    }
    facts_df = base_facts_df = shared(_build_facts(src))
    run_concurrently(
        spark,
        lambda name: store.replace(
            name, _build_dimension(member_dfs[name], *DIMENSIONS[name])
        ),
        DIMENSIONS,
    )
    for name, (key, natural_key) in DIMENSIONS.items():
        dim_keys_df = store.read(name).select(key, natural_key)
        facts_df = lookup_join(
            facts_df, dim_keys_df, natural_key, hot=HotKeys(base_facts_df, natural_key)
        )
        facts_df = facts_df.fillna(UNKNOWN, key).drop(natural_key)
    store.notes[FACTS] = {"row_count": store.replace(FACTS, facts_df)}
    check_model(store)
    store.commit()
    return read_model(store).select(
        "portal_invoice_id",
        "history_key",
        "currency",
        "amount_gross",
        "freelancer_id",
        "business_unit",
        "status_label",
        "invoice_day",
        "month_start",
    )


def read_model(store: Store) -> DataFrame:
    """Return the fact table joined to all dimensions."""
    joined_df = facts_df = store.read(FACTS)
    for name, (key, _) in DIMENSIONS.items():
        joined_df = lookup_join(
            joined_df, store.read(name), key, "inner", HotKeys(facts_df, key)
        )
    return joined_df


def check_model(store: Store) -> None:
    """Raise ``ModelIntegrityError`` unless every dimension key and foreign key matches exactly one dimension row."""

    def select_keys(table: str, dimension: str, member_count: int) -> DataFrame:
        key, _ = DIMENSIONS[dimension]
        return (
            store.read(table)
            .select(lit(dimension), key, lit(member_count))
            .toDF("dimension", "key", "members")
        )

    keys_df = reduce(
        DataFrame.union,
        [
            select_keys(name, name, 1).union(select_keys(FACTS, name, 0))
            for name in DIMENSIONS
        ],
    )
    violation = (
        keys_df.groupBy("dimension", "key")
        .agg(F.sum("members").alias("members"))
        .where("members != 1")
        .first()
    )
    if violation:
        raise ModelIntegrityError(
            f"{violation.dimension} has {violation.members} members with the key {violation.key}"
        )


def _build_facts(src: Extract) -> DataFrame:
    """Join each portal invoice to its last loaded ERP row. If several share a row, the lowest ID gets the amount."""
    invoices_df = shared(get_mapped_invoices(src, "invoice_date"))
    first_invoice_ids_df = invoices_df.groupBy(*MATCH_KEY).agg(
        F.min("portal_invoice_id").alias("carrier")
    )
    latest_erp_df = latest_per_key(
        get_matchable_erp_rows(src["erp_invoices"]).where(is_reconcilable()),
        MATCH_KEY,
        "history_key",
    )
    return lookup_join(
        invoices_df,
        latest_erp_df.join(first_invoice_ids_df, MATCH_KEY),
        MATCH_KEY,
        hot=hot_portal_keys(src),
    ).select(
        "portal_invoice_id",
        "history_key",
        col("currency_id").alias("currency"),
        when(
            col("portal_invoice_id") == col("carrier"), col("total_amount_incl_tax")
        ).alias("amount_gross"),
        "freelancer_id",
        "status_code",
        calendar_date("invoice_date").alias("invoice_day"),
    )


def _build_calendar(src: Extract) -> DataFrame:
    epoch_day = unix_date(calendar_date("invoice_date"))
    return (
        src["portal_invoices"]
        .agg(sequence(F.min(epoch_day), F.max(epoch_day)).alias("days"))
        .select(explode("days").alias("day"))
        .select(date_from_unix_date("day").alias("invoice_day"))
        .withColumn("month_start", month_start("invoice_day"))
    )


def _build_dimension(members_df: DataFrame, key: str, natural_key: str) -> DataFrame:
    dim_df = members_df.select(col(natural_key).cast("string").alias(key), "*")
    unknown_member: list[Column] = [
        lit(UNKNOWN if dtype == "string" else None).cast(dtype)
        for _, dtype in dim_df.dtypes
    ]
    return dim_df.union(
        members_df.sparkSession.range(0, 1, numPartitions=1).select(*unknown_member)
    )
