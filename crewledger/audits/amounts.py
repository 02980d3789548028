"""ERP amount audits: tax anomalies and unmatched or unrefunded credit notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, max_by, struct, when

from crewledger.functions.columns import (
    all_not_null,
    first_matching_label,
    flag,
    safe_divide,
)
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import build_ordered_groups, lag_struct, running_sum
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import get_current_invoices, with_settlement_flags
from crewledger.sources.extract import Source, open_extract


def tax_rate_deviations(
    spark: SparkSession, source: Source, min_usual: int = 3
) -> DataFrame:
    """Return invoices with invalid tax or a rate (whole percent of net) that differs from the supplier's usual rate.

    ``finding`` is ``gross_below_net``, ``tax_without_net`` or ``unusual_rate``. For credit notes, "below" means
    less negative. The usual rate is the mode per supplier and currency, with ties going to the higher rate. It is
    null unless at least ``min_usual`` invoices use it. The first two findings do not depend on it.
    """
    group_keys = ["supplier_id", "currency_id"]
    net = col("amount_net")
    gross = col("amount_gross")
    invoices = shared(
        get_current_invoices(open_extract(spark, source))
        .select(
            "invoice_id",
            *group_keys,
            col("total_amount_excl_tax").alias("amount_net"),
            col("total_amount_incl_tax").alias("amount_gross"),
        )
        .withColumn("tax_percent", floor(safe_divide(gross, net) * 100 - 99.5))
    )
    usual_rates = (
        invoices.where(all_not_null("tax_percent"))
        .groupBy(*group_keys, "tax_percent")
        .count()
        .groupBy(*group_keys)
        .agg(
            max_by("tax_percent", struct("count", "tax_percent")).alias(
                "usual_percent"
            ),
            F.max("count").alias("usual_invoices"),
        )
        .where(col("usual_invoices") >= min_usual)
    )
    finding_rules = {
        "gross_below_net": when(net < 0, gross > net).otherwise(gross < net),
        "tax_without_net": (net == 0) & (gross > 0),
        "unusual_rate": col("tax_percent") != col("usual_percent"),
    }
    return (
        lookup_join(invoices, usual_rates, group_keys)
        .select(
            *invoices.columns,
            "usual_percent",
            "usual_invoices",
            first_matching_label(finding_rules).alias("finding"),
        )
        .where(col("finding").isNotNull())
    )


def credit_note_offsets(spark: SparkSession, source: Source) -> DataFrame:
    """Match each credit note to the invoice it cancels, by supplier, currency and amount.

    The match is the latest invoice received no later than the credit note that is neither void nor already cancelled.
    ``finding`` is ``void`` if the credit note itself is void, ``no_invoice`` if there is no match, ``refund_due`` if
    the invoice was paid but the credit note is unsettled, and ``offset`` otherwise. A null ``received_date`` falls
    back to the current version's ``valid_from``.
    """
    src = open_extract(spark, source)
    match_keys = ["supplier_id", "currency_id", "amount_gross"]
    amount = col("total_amount_incl_tax")
    is_credit = col("is_credit")
    order_cols = ["received_date", "is_credit", "invoice_id"]
    documents = shared(
        with_settlement_flags(src, get_current_invoices(src))
        .withColumns({"amount_gross": F.abs(amount), "is_credit": amount < 0})
        .withColumn("received_date", coalesce("received_date", "valid_from"))
        .select(*match_keys, *order_cols, "is_paid", "is_void")
    )
    is_matchable = all_not_null(*match_keys, "received_date") & ~col("is_void")
    # Credit notes are rare, so filtering to their keys first avoids sorting most invoices.
    credit_note_keys = documents.where(is_credit).select(*match_keys).distinct()
    candidates = lookup_join(
        documents.where(is_matchable), credit_note_keys, match_keys, "inner"
    )
    # As in bracket matching, invoices and credit notes alternate at each nesting depth, so adjacent rows form a pair.
    with_open_count = (
        build_ordered_groups(candidates, match_keys, order_cols)
        .scan(open=running_sum(1 - 2 * flag(is_credit)))
        .rows()
    )
    depth_groups = build_ordered_groups(
        with_open_count.withColumn("depth", col("open") + flag(is_credit)),
        [*match_keys, "depth"],
        order_cols,
    )
    finding_rules = {
        "void": col("is_void"),
        "no_invoice": col("cancelled").isNull(),
        "refund_due": col("cancelled.is_paid") & ~col("is_paid"),
    }
    return (
        depth_groups.scan(cancelled=lag_struct("invoice_id", "is_paid"))
        .rows()
        .unionByName(documents.where(~is_matchable), allowMissingColumns=True)
        .where(is_credit)
        .select(
            col("invoice_id").alias("credit_note_id"),
            col("cancelled.invoice_id").alias("cancelled_invoice_id"),
            *match_keys,
            first_matching_label(finding_rules, "offset").alias("finding"),
        )
    )
