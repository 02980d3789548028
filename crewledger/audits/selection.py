"""Choosing ERP invoices for a closer look by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, least, lit, sha2, struct

from crewledger.functions.columns import all_not_null, safe_divide
from crewledger.functions.dates import year_of
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import describe_values
from crewledger.operators.ranking import top_per_key
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import get_current_invoices, paid_invoices
from crewledger.sources.extract import Source, open_extract


def invoice_amount_outliers(
    spark: SparkSession, source: Source, factor: int = 3, min_peers: int = 5
) -> DataFrame:
    """Invoices of more than ``factor`` times the exact median of their supplier and currency, such as an extra zero.

    The median is used because the outliers themselves would pull a mean up. Credit notes take no part.
    """
    key = ["supplier_id", "currency_id"]
    invoices = shared(
        get_current_invoices(open_extract(spark, source))
        .select("invoice_id", *key, col("total_amount_excl_tax").alias("amount_net"))
        .where(all_not_null(*key) & (col("amount_net") > 0))
    )
    usual = (
        describe_values(invoices, key, "amount_net")
        .select(
            *key,
            "low",
            "high",
            col("values").alias("peers"),
            col("median").alias("median_net"),
        )
        .where(col("peers") >= min_peers)
    )
    return (
        lookup_join(invoices, usual, key, "inner")
        .where(2 * col("amount_net") > factor * (col("low") + col("high")))
        .select(
            *invoices.columns,
            "peers",
            "median_net",
            safe_divide("amount_net", "median_net").alias("ratio"),
        )
    )


def audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 25, seed: str = "audit"
) -> DataFrame:
    """A sample of paid invoices from each currency and year of payment, with the ``weight`` to project from it.

    The invoices with the smallest SHA-256 of ``<seed>:<invoice_id>`` are drawn, so anyone can repeat the draw.
    """
    # As part of a struct, a null currency joins like any other.
    stratum = struct("currency_id", year_of("payment_date").alias("payment_year"))
    paid = shared(
        paid_invoices(open_extract(spark, source)).select(
            "invoice_id",
            col("total_amount_incl_tax").alias("amount_gross"),
            stratum.alias("stratum"),
        )
    )
    sizes = paid.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return (
        paid.withColumn(
            "ticket",
            sha2(concat(lit(f"{seed}:"), col("invoice_id").cast("string")), 256),
        )
        .transform(top_per_key, "stratum", ["ticket"], per_stratum, "draw_no")
        .join(sizes, "stratum")
        .select("invoice_id", "stratum.*", "draw_no", "amount_gross", "stratum_size")
        .withColumn(
            "weight",
            safe_divide("stratum_size", least("stratum_size", lit(per_stratum))),
        )
    )
