"""Invoice matching audits: unmatched portal and ERP invoices, their causes, and suggested matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, least, when

from crewledger.functions.columns import flag, safe_divide
from crewledger.functions.dates import days_between, month_start
from crewledger.functions.text import alphanumeric_key, is_blank
from crewledger.operators.joins import fanout_join, lookup_join, with_match_flag
from crewledger.operators.ranking import latest_per_key
from crewledger.operators.similarity import match_within_one_edit
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import (
    MATCH_KEY,
    hot_portal_keys,
    is_reconcilable,
    is_submitted,
    get_mapped_invoices,
    mapped_suppliers,
    get_matchable_erp_rows,
    get_matchable_portal_rows,
    get_unmatched_erp_invoices,
    with_match_key,
)
from crewledger.sources.extract import Extract, Source, open_extract


def invoice_match_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each portal invoice as matched, or give the reason it is unmatched.

    The first applicable outcome is used: ``matched``, ``inactive_only`` (found only in inactive ERP history),
    ``draft``, ``no_number``, ``no_supplier``, ``other_supplier`` (number booked under a different supplier),
    or ``not_in_erp``.
    """
    outcomes = _with_match_outcomes(open_extract(spark, source))
    return outcomes.select(
        "portal_invoice_id", "freelancer_id", "mapped_supplier_id", "outcome"
    )


def reconciliation_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ``invoice_match_outcomes`` by creation month to track the match rate over time."""
    return (
        _with_match_outcomes(open_extract(spark, source), "created_date")
        .groupBy(month_start("created_date").alias("month_start"), "outcome")
        .agg(
            count("*").alias("invoices"),
            count_distinct("freelancer_id").alias("freelancers"),
        )
        .withColumn(
            "invoice_share",
            safe_divide(
                "invoices", F.sum("invoices").over(Window.partitionBy("month_start"))
            ),
        )
    )


def _with_match_outcomes(src: Extract, *columns: str) -> DataFrame:
    erp_invoices = src["erp_invoices"]
    number_col = "erp_invoice_number"
    erp_keys = (
        get_matchable_erp_rows(erp_invoices)
        .groupBy(*MATCH_KEY)
        .agg(bool_or(is_reconcilable()).alias("is_shown"))
    )
    outcome = (
        when(col("is_shown"), "matched")
        .when(~col("is_shown"), "inactive_only")
        .when(~is_submitted(), "draft")
        .when(is_blank(number_col), "no_number")
        .when(col("mapped_supplier_id").isNull(), "no_supplier")
        .when(col("is_known"), "other_supplier")
        .otherwise("not_in_erp")
    )
    return (
        get_mapped_invoices(src, "is_draft", *columns)
        .transform(lookup_join, erp_keys, MATCH_KEY, hot=hot_portal_keys(src))
        .transform(
            with_match_flag,
            with_match_key(erp_invoices),
            number_col,
            "is_known",
            src.hot_keys("portal_invoices", number_col),
        )
        .withColumn("outcome", outcome)
    )


def erp_invoices_without_portal(spark: SparkSession, source: Source) -> DataFrame:
    """Return current ERP invoices with no matching portal invoice, which could be paid without a submission.

    ``supplier_is_mapped`` distinguishes freelancer invoices that bypassed the portal from other suppliers' invoices.
    """
    src = open_extract(spark, source)
    hot_supplier_keys = src.hot_keys("erp_invoices", "supplier_id")
    return (
        get_unmatched_erp_invoices(src)
        .transform(
            with_match_flag,
            mapped_suppliers(src),
            "mapped_supplier_id",
            "is_mapped",
            hot_supplier_keys,
        )
        .select(
            "invoice_id",
            "supplier_id",
            "supplier_invoice_number",
            col("total_amount_incl_tax").alias("amount_gross"),
            "currency_id",
            "payment_date",
            flag(col("is_mapped")).alias("supplier_is_mapped"),
        )
    )


def technical_id_crosscheck(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the ERP id stored on each portal invoice against its invoice number and mapped supplier."""
    src = open_extract(spark, source)
    erp_id_col = "erp_technical_invoice_id"
    is_active = col("active").eqNullSafe(1)
    # Keep each invoice's current version. If it has none, keep a placeholder row to show that the id exists.
    latest_erp_rows = (
        src["erp_invoices"]
        .where(col("invoice_id").isNotNull())
        .select(
            "history_key",
            col("invoice_id").alias(erp_id_col),
            is_active.alias("is_current"),
            when(is_active, col("supplier_invoice_number")).alias("erp_number"),
            when(is_active, col("supplier_id")).alias("erp_supplier_id"),
        )
        .transform(latest_per_key, erp_id_col, ["is_current", "history_key"])
    )
    same_number = col("erp_number") == col("erp_invoice_number")
    same_supplier = col("erp_supplier_id") == col("mapped_supplier_id")
    match_status = (
        when(col("is_current").isNull(), "unknown_id")
        .when(~col("is_current"), "no_active_row")
        .when(same_number & same_supplier, "agrees")
        .when(same_supplier, "number_differs")
        .when(same_number, "supplier_differs")
        .otherwise("both_differ")
    )
    return (
        get_mapped_invoices(src, erp_id_col)
        .where(col(erp_id_col).isNotNull())
        .transform(
            lookup_join,
            latest_erp_rows,
            erp_id_col,
            hot=src.hot_keys("portal_invoices", erp_id_col),
        )
        .select(
            "portal_invoice_id",
            erp_id_col,
            match_status.alias("verdict"),
            "erp_number",
            "erp_supplier_id",
        )
    )


def near_number_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest fuzzy matches between unmatched submitted invoices and unmatched ERP invoices of the same supplier.

    Invoice numbers are normalized to letters and digits and matched within an edit distance of one. The closest
    candidate is suggested, with ties going to the oldest. ``candidates`` indicates how ambiguous the match is.
    """
    src = open_extract(spark, source)
    erp_keys = get_matchable_erp_rows(src["erp_invoices"]).select(*MATCH_KEY).distinct()
    normalized_number = alphanumeric_key("erp_invoice_number").alias("reduced")
    unmatched_invoices = shared(
        get_matchable_portal_rows(src)
        .where(is_submitted())
        .transform(lookup_join, erp_keys, MATCH_KEY, "left_anti", hot_portal_keys(src))
        .select("portal_invoice_id", *MATCH_KEY, normalized_number)
        .distinct()
    )
    candidates = shared(
        get_unmatched_erp_invoices(src).select("invoice_id", *MATCH_KEY)
    )
    fuzzy_matches = match_within_one_edit(
        unmatched_invoices,
        candidates.select("*", normalized_number),
        "mapped_supplier_id",
        "reduced",
        "invoice_id",
    )
    # This join is not skewed: each ERP invoice can only match the few numbers within one edit of its own.
    fuzzy_matches = fuzzy_matches.join(
        candidates.selectExpr(
            "invoice_id", "erp_invoice_number AS supplier_invoice_number"
        ),
        "invoice_id",
    )
    return lookup_join(
        unmatched_invoices, fuzzy_matches, ["mapped_supplier_id", "reduced"], "inner"
    ).select(
        "portal_invoice_id",
        "invoice_id",
        "erp_invoice_number",
        "supplier_invoice_number",
        "distance",
        "candidates",
    )


def invoice_timeline_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the calendar days between each matched invoice's processing steps and flag out-of-order dates."""
    src = open_extract(spark, source)
    erp_dates = (
        get_matchable_erp_rows(src["erp_invoices"])
        .where(is_reconcilable())
        .select(*MATCH_KEY, "history_key", "received_date", "due_date", "payment_date")
    )
    return (
        get_mapped_invoices(src, "invoice_date", "created_date")
        .transform(fanout_join, erp_dates, MATCH_KEY, "inner", hot_portal_keys(src))
        .select(
            "portal_invoice_id",
            "history_key",
            "freelancer_id",
            days_between("invoice_date", "created_date").alias("days_to_entry"),
            days_between("created_date", "received_date").alias("days_to_erp"),
            days_between("received_date", "payment_date").alias("days_to_payment"),
            days_between("due_date", "payment_date").alias("days_past_due"),
        )
        .withColumn(
            "out_of_order",
            flag(least("days_to_entry", "days_to_erp", "days_to_payment") < 0),
        )
    )
