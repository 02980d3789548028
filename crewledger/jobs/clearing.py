"""One-to-one matching of portal invoices to ERP invoices (open item clearing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    stack,
    unix_date,
    when,
)

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import calendar_date
from crewledger.operators.ordered import build_ordered_groups, position
from crewledger.plans.invoices import (
    MATCH_KEY,
    get_current_invoices,
    deduplicate_claims,
    get_mapped_invoices,
    with_match_key,
)
from crewledger.sources.extract import Extract, Source, open_validated_extract
from crewledger.storage.scratch import (
    batch_scratch,
    materialize,
    materialize_with_metrics,
)
from crewledger.storage.store import open_store

CLEARED = "cleared_invoices"
OPEN_ITEMS = "uncleared_invoices"

_AMOUNT_KEY = ["mapped_supplier_id", "currency_id", "amount"]


def one_to_one_invoice_clearing(
    spark: SparkSession, source: Source, output: str | None = None, days: int = 14
) -> DataFrame:
    """Match each submitted invoice to at most one current ERP invoice, and publish the pairs and open items.

    Three rules run in order on the remaining unmatched invoices and set the ``outcome``: ``number`` (same invoice
    number and supplier), ``technical_id`` (the ERP ID stored in the portal) and ``amount`` (same amount, received
    within ``days`` of the portal entry). Unmatched invoices are labeled ``portal_only`` or ``erp_only``. The number
    of pairs matched by each rule is recorded in ``store.notes``.
    """
    src = open_validated_extract(spark, source)
    store = open_store(spark, output)
    rules = {
        "number": lambda df: _match_by_rank(df, MATCH_KEY),
        "technical_id": lambda df: _match_by_rank(df, ["technical_id"]),
        "amount": lambda df: _match_unique_candidates(df, days),
    }
    with batch_scratch(spark):
        unmatched_df, cleared_df, pair_counts = (
            materialize(_union_invoices(src)),
            None,
            {},
        )
        for name, rule in rules.items():
            pairs_df, metrics = materialize_with_metrics(
                rule(unmatched_df).withColumn("outcome", lit(name)), rows=count("*")
            )
            cleared_df, pair_counts[name] = (
                pairs_df if cleared_df is None else cleared_df.union(pairs_df)
            ), metrics["rows"]
            stacked_ids = stack(
                lit(2), lit(False), "portal_invoice_id", lit(True), "invoice_id"
            )
            matched_ids_df = pairs_df.select(stacked_ids.alias("in_erp", "id"))
            unmatched_df = materialize(
                unmatched_df.join(matched_ids_df, ["id", "in_erp"], "left_anti")
            )
        store.replace(CLEARED, cleared_df)
        in_erp = col("in_erp")
        open_items_df = unmatched_df.select(
            when(~in_erp, col("id")).alias("portal_invoice_id"),
            when(in_erp, col("id")).alias("invoice_id"),
            when(in_erp, "erp_only").otherwise("portal_only").alias("outcome"),
        )
        store.notes[CLEARED] = {
            "pairs": pair_counts,
            "open_items": store.replace(OPEN_ITEMS, open_items_df),
        }
    store.commit()
    return store.read(CLEARED).union(store.read(OPEN_ITEMS))


def _union_invoices(src: Extract) -> DataFrame:
    """Union the portal and ERP invoices into a common schema."""
    common_cols = ["currency_id", *MATCH_KEY]
    with_claims_df = get_mapped_invoices(
        src, "erp_technical_invoice_id", "created_date", submitted_only=True
    ).join(deduplicate_claims(src), "portal_invoice_id", "left")
    portal_df = with_claims_df.select(
        lit(False),
        "portal_invoice_id",
        "erp_technical_invoice_id",
        "created_date",
        "claimed_gross",
        *common_cols,
    )
    erp_df = with_match_key(get_current_invoices(src)).select(
        lit(True),
        "invoice_id",
        "invoice_id",
        "received_date",
        "total_amount_incl_tax",
        *common_cols,
    )
    return portal_df.union(erp_df).toDF(
        "in_erp", "id", "technical_id", "time", "amount", *common_cols
    )


def _match_by_rank(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rank portal and ERP invoices separately by ID within each key group, and match those of equal rank."""
    return (
        build_ordered_groups(
            df.where(all_not_null(*keys)).select(*keys, "in_erp", "id"),
            [*keys, "in_erp"],
            "id",
        )
        .scan(turn=position())
        .rows()
        .groupBy(*keys, "turn")
        .agg(
            F.max(when(~col("in_erp"), col("id"))).alias("portal_invoice_id"),
            F.max(when(col("in_erp"), col("id"))).alias("invoice_id"),
        )
        .where(all_not_null("portal_invoice_id", "invoice_id"))
        .select("portal_invoice_id", "invoice_id")
    )


def _match_unique_candidates(df: DataFrame, days: int) -> DataFrame:
    """Match equal-amount invoices that are each other's only candidate. Joins daily counts, not individual rows."""
    join_keys = [*_AMOUNT_KEY, "day"]
    daily_counts_df = (
        df.where(all_not_null(*_AMOUNT_KEY, "time"))
        .groupBy(*_AMOUNT_KEY, unix_date(calendar_date("time")).alias("day"), "in_erp")
        .agg(count("*").alias("count"), F.min("id").alias("id"))
    )
    erp_df = (
        daily_counts_df.where("in_erp")
        .select(*join_keys, "count", "id")
        .toDF(*join_keys, "receipts", "invoice_id")
    )
    portal_df = (
        daily_counts_df.where(~col("in_erp"))
        .withColumnsRenamed(
            {"day": "entry_day", "count": "entries", "id": "portal_invoice_id"}
        )
        .withColumn("day", explode(sequence("entry_day", col("entry_day") + days)))
    )
    return (
        portal_df.join(erp_df, join_keys)
        .withColumn("entries", F.sum("entries").over(Window.partitionBy(*join_keys)))
        .withColumn(
            "receipts",
            F.sum("receipts").over(Window.partitionBy(*_AMOUNT_KEY, "entry_day")),
        )
        .where((col("entries") == 1) & (col("receipts") == 1))
        .select("portal_invoice_id", "invoice_id")
    )
