"""Audits of the freelancer-to-ERP-supplier mapping, which all invoice matching depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from crewledger.functions.columns import all_not_null, flag
from crewledger.operators.joins import lookup_join, with_match_flag
from crewledger.operators.ranking import top_per_key
from crewledger.operators.sizing import shared
from crewledger.operators.skew import HotKeys
from crewledger.operators.temporal import as_of_join
from crewledger.plans.invoices import (
    MATCH_KEY,
    get_active_erp_rows,
    deduplicate_invoices,
    hot_portal_keys,
    get_matchable_erp_rows,
    get_matchable_portal_rows,
    with_mapped_supplier,
)
from crewledger.plans.portal import get_log_rows
from crewledger.sources.extract import Extract, Source, open_extract


def supplier_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Return portal invoices whose number is active in the ERP under a supplier other than the mapped one.

    The reconciliation joins on the supplier, so it cannot detect these. Common invoice numbers are shared by many
    suppliers, so each number is aggregated to its supplier count and two smallest supplier ids. If there are two,
    at least one differs from the mapped supplier.
    """
    src = open_extract(spark, source)
    number_col = "erp_invoice_number"
    erp_keys = _active_keys(src)
    suppliers_by_number = (
        top_per_key(erp_keys, number_col, ["mapped_supplier_id"], 2, "place")
        .groupBy(number_col)
        .agg(
            F.min("mapped_supplier_id").alias("first"),
            F.max("mapped_supplier_id").alias("second"),
        )
        .join(
            erp_keys.groupBy(number_col).agg(count("*").alias("suppliers")), number_col
        )
    )
    other_supplier = when(
        col("first") == col("mapped_supplier_id"), col("second")
    ).otherwise(col("first"))
    return (
        get_matchable_portal_rows(src)
        .transform(
            lookup_join,
            suppliers_by_number,
            number_col,
            "inner",
            src.hot_keys("portal_invoices", number_col),
        )
        .where(other_supplier != col("mapped_supplier_id"))
        .transform(
            with_match_flag, erp_keys, MATCH_KEY, "is_booked", hot_portal_keys(src)
        )
        .select(
            "portal_invoice_id",
            "freelancer_id",
            number_col,
            "mapped_supplier_id",
            (col("suppliers") - flag(col("is_booked"))).alias("other_suppliers"),
            other_supplier.alias("other_supplier_id"),
            flag(col("is_booked")).alias("has_own_match"),
        )
        .distinct()
    )


def supplier_mapping_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return freelancers whose mapped supplier is not their most recent one, or is shared with another freelancer."""
    mappings = shared(
        _supplier_syncs(open_extract(spark, source))
        .groupBy("freelancer_id", "erp_supplier_id")
        .agg(F.max("created_date").alias("created_date"))
        .groupBy("freelancer_id")
        .agg(
            F.max("erp_supplier_id").alias("mapped_supplier_id"),
            F.max(struct("created_date", "erp_supplier_id"))["erp_supplier_id"].alias(
                "recent_supplier_id"
            ),
            count("*").alias("supplier_count"),
        )
    )
    freelancer_counts = mappings.groupBy("mapped_supplier_id").agg(
        count("*").alias("freelancers_on_supplier")
    )
    return (
        lookup_join(mappings, freelancer_counts, "mapped_supplier_id")
        .select(*mappings.columns, "freelancers_on_supplier")
        .where(
            (col("mapped_supplier_id") != col("recent_supplier_id"))
            | (col("freelancers_on_supplier") > 1)
        )
    )


def supplier_as_of_invoice(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each invoice matches on the current supplier mapping and on the supplier as of its creation.

    Invoices that match only on the as-of supplier dropped out of the reconciliation when the supplier changed.
    """
    src = open_extract(spark, source)
    as_of_col = "as_of_supplier_id"
    syncs = shared(
        _supplier_syncs(src).select(
            "freelancer_id", "created_date", col("erp_supplier_id").alias(as_of_col)
        )
    )
    erp_keys = _active_keys(src)
    as_of_erp_keys = erp_keys.withColumnRenamed("mapped_supplier_id", as_of_col)
    hot_keys = HotKeys(
        src["portal_invoices"].unionByName(syncs, allowMissingColumns=True),
        "freelancer_id",
    )
    invoices = shared(
        deduplicate_invoices(src, "erp_invoice_number", "created_date")
        .transform(
            as_of_join,
            syncs,
            "freelancer_id",
            "created_date",
            "portal_invoice_id",
            hot_keys,
        )
        .drop("created_date")
    )
    return (
        with_mapped_supplier(
            src,
            with_match_flag(
                invoices, as_of_erp_keys, as_of_erp_keys.columns, "was_booked"
            ),
        )
        .transform(
            with_match_flag, erp_keys, MATCH_KEY, "is_booked", hot_portal_keys(src)
        )
        .select(
            "portal_invoice_id",
            "mapped_supplier_id",
            "as_of_supplier_id",
            flag(col("is_booked")).alias("matches_mapped"),
            flag(col("was_booked")).alias("matches_as_of"),
        )
    )


def _supplier_syncs(src: Extract) -> DataFrame:
    return get_log_rows(src, "erp_supplier").where(
        all_not_null("freelancer_id", "erp_supplier_id")
    )


def _active_keys(src: Extract) -> DataFrame:
    return shared(
        get_matchable_erp_rows(get_active_erp_rows(src)).select(*MATCH_KEY).distinct()
    )
