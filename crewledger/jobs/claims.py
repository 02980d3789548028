"""Reconciliation of amounts claimed by freelancers in the portal against amounts booked in the ERP."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim, upper, when

from crewledger.functions.columns import all_not_null, first_matching_label
from crewledger.functions.money import cast_to_total_type, total
from crewledger.operators.joins import lookup_join
from crewledger.operators.ranking import top_per_key
from crewledger.plans.invoices import (
    MATCH_KEY,
    get_current_invoices,
    deduplicate_claims,
    hot_portal_keys,
    get_mapped_invoices,
    get_matchable_erp_rows,
)
from crewledger.sources.extract import Source, open_validated_extract
from crewledger.storage.store import open_store

CLAIMS = "claimed_amounts"
CLAIM_SUMMARY = "claimed_amounts_summary"

# Differences up to and including this amount are treated as rounding errors.
TOLERANCE = Decimal("0.01")

_AMOUNTS = [
    f"{side}_{field}"
    for side in ("claimed", "booked")
    for field in ("currency", "net", "gross")
]


def claimed_amount_reconciliation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each submitted invoice's claimed and booked amounts, with the comparison result in ``verdict``.

    If several current ERP invoices match on number and supplier, the one with the smallest id is used. A summary
    table holds the invoice count and total ``gross_difference`` per claimed currency and verdict.
    """
    src = open_validated_extract(spark, source)
    store = open_store(spark, output)
    claims = (
        deduplicate_claims(src)
        .withColumn("claimed_currency", _normalized_currency())
        .drop("currency_id")
    )
    bookings = top_per_key(
        get_matchable_erp_rows(get_current_invoices(src)),
        MATCH_KEY,
        ["invoice_id"],
        1,
        "rank",
    ).select(
        *MATCH_KEY,
        "invoice_id",
        _normalized_currency().alias("booked_currency"),
        col("total_amount_excl_tax").alias("booked_net"),
        col("total_amount_incl_tax").alias("booked_gross"),
    )
    gross_difference = col("claimed_gross") - col("booked_gross")
    not_comparable = {
        "not_booked": col("invoice_id").isNull(),
        "no_claim": col("is_claimed").isNull(),
        "incomplete": ~all_not_null(*_AMOUNTS),
        "currency_differs": col("claimed_currency") != col("booked_currency"),
    }
    amount_mismatches = {
        "net_differs": F.abs(col("claimed_net") - col("booked_net")) > TOLERANCE,
        "gross_differs": F.abs(gross_difference) > TOLERANCE,
    }
    reconciled_claims = (
        get_mapped_invoices(src, submitted_only=True)
        .join(claims.withColumn("is_claimed", lit(True)), "portal_invoice_id", "left")
        .transform(lookup_join, bookings, MATCH_KEY, hot=hot_portal_keys(src))
        .select(
            "portal_invoice_id",
            "freelancer_id",
            "invoice_id",
            *_AMOUNTS,
            first_matching_label(not_comparable | amount_mismatches, "agrees").alias(
                "verdict"
            ),
            when(
                first_matching_label(not_comparable).isNull(),
                cast_to_total_type(gross_difference),
            ).alias("gross_difference"),
        )
    )
    store.notes[CLAIMS] = {"row_count": store.replace(CLAIMS, reconciled_claims)}
    aggregations = [
        count("*").alias("invoices"),
        total("gross_difference").alias("gross_difference"),
    ]
    store.replace(
        CLAIM_SUMMARY,
        store.read(CLAIMS).groupBy("claimed_currency", "verdict").agg(*aggregations),
    )
    store.commit()
    return store.read(CLAIMS)


def _normalized_currency() -> Column:
    return upper(trim("currency_id"))
