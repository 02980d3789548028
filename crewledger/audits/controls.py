"""Internal control audits: separation of duties, pre-payment checks and sequential invoice numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    struct,
    when,
)

from crewledger.functions.columns import all_not_null, all_matching_labels
from crewledger.functions.dates import days_between
from crewledger.functions.text import folded
from crewledger.networks.approvers import build_approver_edges
from crewledger.networks.identities import (
    IDENTIFYING_ATTRIBUTES,
    get_identity_attributes,
    with_holders,
)
from crewledger.operators.flags import pivot_flags
from crewledger.operators.joins import lookup_join, with_match_flag
from crewledger.operators.ordered import build_ordered_groups, lag_struct
from crewledger.operators.overlap import join_overlap_values
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import get_matched_erp_invoices, count_submitted_invoices
from crewledger.plans.portal import (
    compliance_rules,
    presence_rules,
    get_valid_documents,
)
from crewledger.plans.scope import DEFAULT_SCOPE, Scope, get_freelancers_in_scope
from crewledger.sources.extract import Source, open_extract
from crewledger.storage.scratch import materialize

# Maximum number of digits guaranteed to fit in a long. Any extra leading digits become part of the series.
_COUNTER_DIGITS = 18

# Reversed patterns for the suffix after a counter: no more digits, or a year from 1900 to 2099.
_NO_DIGITS = r"\D*+"
_A_YEAR = r"\D*+\d\d(?:91|02)\D++"


def approver_conflicts_of_interest(spark: SparkSession, source: Source) -> DataFrame:
    """Return people whose approver is not independent, with their submitted invoice count.

    ``conflicts`` is either ``self_approval`` or a list of the attributes shared with the approver: bank account,
    personal email address or ERP supplier.
    """
    src = open_extract(spark, source)
    approver_edges = shared(
        build_approver_edges(src).toDF("freelancer_id", "approver_id")
    )
    is_own_approver = col("freelancer_id") == col("approver_id")
    edge_endpoints = approver_edges.where(~is_own_approver).select(
        col("freelancer_id").alias("approved_id"),
        "approver_id",
        explode(array("freelancer_id", "approver_id")).alias("freelancer_id"),
    )
    identity_attributes = materialize(
        get_identity_attributes(src, IDENTIFYING_ATTRIBUTES).drop("freelancer_id")
    )
    conflict_kinds = all_matching_labels(
        {kind: bool_or(col("kind") == kind) for kind in IDENTIFYING_ATTRIBUTES}
    )
    return (
        join_overlap_values(
            shared(with_holders(src, edge_endpoints)),
            identity_attributes,
            "approved_id",
        )
        .groupBy("approved_id", "approver_id", "kind", "value")
        .agg((F.min("freelancer_id") < F.max("freelancer_id")).alias("held_by_both"))
        .where("held_by_both")
        .withColumnRenamed("approved_id", "freelancer_id")
        .groupBy("freelancer_id", "approver_id")
        .agg(conflict_kinds.alias("conflicts"))
        .union(
            approver_edges.where(is_own_approver).withColumn(
                "conflicts", lit("self_approval")
            )
        )
        .join(count_submitted_invoices(src), "freelancer_id", "left")
        .fillna({"invoices_sent": 0})
    )


def approver_coverage_gaps(
    spark: SparkSession, source: Source, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope freelancers with no available approver, with their submitted invoice count.

    ``finding`` is ``no_approver`` if the profile has no approver, ``unknown_approver`` if the approver is not in the
    warehouse, and ``approver_not_engaged`` if none of the approver's active profiles shows an engagement.
    """
    src = open_extract(spark, source)
    is_engaged = (col("is_active") == 1) & scope.rules()["engagement"]
    engagement_flags = pivot_flags(
        src["worker_profiles"], "freelancer_id", {"is_engaged": is_engaged}
    )
    finding = (
        when(col("approver_id").isNull(), "no_approver")
        .when(col("is_engaged").isNull(), "unknown_approver")
        .when(col("is_engaged") == 0, "approver_not_engaged")
    )
    return (
        shared(
            get_freelancers_in_scope(src, scope).select(
                "freelancer_id", "business_unit", "approver_id"
            )
        )
        .transform(
            lookup_join,
            engagement_flags.withColumnRenamed("freelancer_id", "approver_id"),
            "approver_id",
        )
        .select(
            "freelancer_id", "business_unit", "approver_id", finding.alias("finding")
        )
        .where(col("finding").isNotNull())
        .join(count_submitted_invoices(src), "freelancer_id", "left")
        .fillna({"invoices_sent": 0})
    )


def payments_before_clearance(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid invoices whose freelancer had not passed every compliance check by the payment date.

    ``missing_items`` lists the outstanding checks: acceptance of the ``terms``, and valid ``incorporation`` and
    ``bank_verification`` documents. Log entries without a timestamp are ignored, as they may postdate the payment.
    """
    src = open_extract(spark, source)
    checks = {"terms": presence_rules()["is_tos_accepted"], **compliance_rules()}
    terms_acceptances = src["portal_log"].where(checks["terms"]).drop("category_code")
    clearance_dates = (
        get_valid_documents(src)
        .unionByName(terms_acceptances, allowMissingColumns=True)
        .groupBy("freelancer_id")
        .agg(
            *[
                F.min(when(condition, col("created_date"))).alias(check)
                for check, condition in checks.items()
            ]
        )
    )
    paid_invoices = shared(
        get_matched_erp_invoices(src)
        .where(col("payment_date").isNotNull())
        .withColumnRenamed("total_amount_incl_tax", "amount_gross")
        .select(
            "invoice_id", "freelancer_id", "payment_date", "currency_id", "amount_gross"
        )
    )
    missing_rules = {
        check: col(check).isNull() | (days_between("payment_date", check) > 0)
        for check in checks
    }
    return (
        lookup_join(paid_invoices, clearance_dates, "freelancer_id")
        .select(
            *paid_invoices.columns,
            all_matching_labels(missing_rules).alias("missing_items"),
        )
        .where(col("missing_items") != "")
    )


def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return gaps in each freelancer's invoice numbering, which indicate invoices lost or sent outside the portal.

    Numbers share a ``series`` if they differ only in the counter (shown as #), ignoring case and surrounding spaces.
    The counter is the last group of digits, or the second-to-last if the last is a year in every number that differs
    only in that group. Drafts count as present.
    """
    reversed_number = reverse(folded("erp_invoice_number"))
    parsed_numbers = shared(
        open_extract(spark, source)["portal_invoices"]
        .where(all_not_null("freelancer_id") & col("erp_invoice_number").rlike(r"\d"))
        .select("freelancer_id", reversed_number.alias("number"))
        .select(
            "freelancer_id",
            *_parse_series_and_counter(_NO_DIGITS),
            struct(*_parse_series_and_counter(_A_YEAR)).alias("dated"),
        )
    )
    without_year_suffix = parsed_numbers.where(col("dated.counter").isNull())
    number_parts = when(col("counts_at_end"), struct("series", "counter")).otherwise(
        col("dated")
    )
    counters = (
        with_match_flag(
            parsed_numbers,
            without_year_suffix,
            ["freelancer_id", "series"],
            "counts_at_end",
        )
        .select(
            "freelancer_id",
            number_parts["series"].alias("series"),
            number_parts["counter"].alias("counter"),
        )
        .distinct()
    )
    prev_counter = col("before.counter")
    counter = col("counter")
    return (
        build_ordered_groups(counters, ["freelancer_id", "series"], "counter")
        .scan(before=lag_struct("counter"))
        .rows()
        .where(counter - prev_counter > 1)
        .select(
            "freelancer_id",
            "series",
            (prev_counter + 1).alias("first_missing"),
            (counter - 1).alias("last_missing"),
            (counter - prev_counter - 1).alias("missing_invoices"),
        )
    )


def _parse_series_and_counter(suffix_pattern: str) -> list[Column]:
    """Parse ``series`` and ``counter`` from ``number``, which is reversed so its last digits are found in one pass."""
    pattern = rf"\A({suffix_pattern})(\d{{1,{_COUNTER_DIGITS}}})"
    return [
        reverse(regexp_replace("number", pattern, "$1#")).alias("series"),
        reverse(regexp_extract("number", pattern, 2)).try_cast("long").alias("counter"),
    ]
