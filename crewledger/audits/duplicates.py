"""Audits for duplicate invoice submissions and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import days_between
from crewledger.functions.money import cast_to_total_type
from crewledger.functions.text import alphanumeric_key, folded, is_blank
from crewledger.operators.joins import lookup_join
from crewledger.plans.invoices import is_submitted, paid_invoices
from crewledger.sources.extract import Source, open_extract


def duplicate_portal_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices that a freelancer resubmitted under a new portal id, each paired with the earliest entry.

    Invoice numbers are compared ignoring case and surrounding spaces. Exact duplicate rows are not resubmissions.
    """
    match_keys = ["freelancer_id", "number_key"]
    submitted = (
        open_extract(spark, source)["portal_invoices"]
        .where(
            is_submitted()
            & col("freelancer_id").isNotNull()
            & ~is_blank("erp_invoice_number")
        )
        .select(
            "portal_invoice_id",
            "freelancer_id",
            "created_date",
            folded("erp_invoice_number").alias("number_key"),
        )
    )
    creation_order = struct(
        col("created_date").isNull(), "created_date", "portal_invoice_id"
    )
    originals = (
        submitted.groupBy(*match_keys)
        .agg(
            F.min(creation_order).alias("original"),
            (F.min("portal_invoice_id") < F.max("portal_invoice_id")).alias(
                "is_repeated"
            ),
        )
        .where("is_repeated")
    )
    return (
        lookup_join(submitted, originals, match_keys, "inner")
        .where(col("portal_invoice_id") != col("original.portal_invoice_id"))
        .select(
            "portal_invoice_id",
            col("original.portal_invoice_id").alias("original_invoice_id"),
            *match_keys,
            days_between("original.created_date", "created_date").alias("days_after"),
        )
        .distinct()
    )


def duplicate_erp_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate payments grouped by supplier, invoice number (ignoring punctuation), currency and amount."""
    group_keys = ["supplier_id", "number_key", "currency_id", "amount_gross"]
    return (
        paid_invoices(open_extract(spark, source))
        .withColumn("number_key", alphanumeric_key("supplier_invoice_number"))
        .withColumnRenamed("total_amount_incl_tax", "amount_gross")
        .where(all_not_null(*group_keys) & (col("amount_gross") > 0))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("payments"),
            F.min("invoice_id").alias("first_invoice_id"),
            F.max("payment_date").alias("last_payment_date"),
        )
        .where(col("payments") > 1)
        .withColumn(
            "overpaid", cast_to_total_type(col("amount_gross") * (col("payments") - 1))
        )
    )
