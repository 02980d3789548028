"""Portal and ERP invoices, and the join key that matches them.

A portal invoice matches the ERP rows with the same invoice number and its freelancer's mapped supplier. The number
alone is not unique, because each sender uses their own numbering scheme.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, min_by

from crewledger.functions.columns import all_not_null
from crewledger.operators.joins import lookup_join, with_match_flag
from crewledger.operators.ordered import OrderedGroups, build_ordered_groups
from crewledger.operators.ranking import latest_per_key
from crewledger.operators.sizing import shared
from crewledger.operators.skew import HotKeys
from crewledger.plans.lookups import INVOICE_STATUSES, get_code_list, codes
from crewledger.plans.portal import supplier_mapping
from crewledger.sources.extract import Extract, once_per_extract

MATCH_KEY = ["mapped_supplier_id", "erp_invoice_number"]

# Chronological sort order of an ERP invoice's versions. Load order breaks ties between equal timestamps.
VERSION_ORDER = ["valid_from", "history_key"]

# Labels of the ERP statuses with no further payment due: the invoice is either paid or void.
PAID_STATUS = "Paid"
VOID_STATUSES = ("Rejected", "Cancelled")
CLOSED_STATUSES = (PAID_STATUS, *VOID_STATUSES)


def is_submitted() -> Column:
    """Return a predicate for portal invoices not flagged as drafts. A null flag counts as submitted."""
    return ~col("is_draft").eqNullSafe(1)


def is_reconcilable() -> Column:
    """Return a predicate for ERP rows included in the reconciliation: active versions and rows with no invoice ID."""
    return col("active").eqNullSafe(1) | col("invoice_id").isNull()


def deduplicate_invoices(
    src: Extract, *columns: str, submitted_only: bool = False
) -> DataFrame:
    """Return distinct portal invoices with their invoice ID, freelancer ID and the given columns."""
    invoices_df = (
        src["portal_invoices"].where(is_submitted())
        if submitted_only
        else src["portal_invoices"]
    )
    return invoices_df.select("portal_invoice_id", "freelancer_id", *columns).distinct()


def deduplicate_claims(src: Extract) -> DataFrame:
    return src["portal_claims"].dropDuplicates(["portal_invoice_id"])


def count_submitted_invoices(src: Extract) -> DataFrame:
    """Count submitted invoices per freelancer, omitting freelancers with none."""
    submitted_df = deduplicate_invoices(src, submitted_only=True).where(
        all_not_null("freelancer_id")
    )
    return submitted_df.groupBy("freelancer_id").agg(count("*").alias("invoices_sent"))


def get_hot_sender_keys(src: Extract) -> HotKeys:
    """Return the hot freelancer keys in the portal invoices, such as high-volume agencies."""
    return src.hot_keys("portal_invoices", "freelancer_id")


@once_per_extract
def hot_portal_keys(src: Extract) -> HotKeys:
    """Return the hot match keys in the portal invoices, such as an agency's placeholder invoice number."""
    return HotKeys(
        src["portal_invoices"],
        MATCH_KEY,
        through=lambda sample_df: with_mapped_supplier(src, sample_df),
    )


def get_hot_erp_keys(src: Extract) -> HotKeys:
    """Return the hot match keys in the ERP rows."""
    return src.hot_keys("erp_invoices", "supplier_id", "supplier_invoice_number")


@once_per_extract
def mapped_suppliers(src: Extract) -> DataFrame:
    """Return the ``supplier_mapping`` for non-null freelancer IDs, with columns renamed for joining to invoices."""
    return shared(
        supplier_mapping(src.spark, src)
        .where(all_not_null("freelancer_id"))
        .select(
            "freelancer_id",
            col("supplier_id").alias("mapped_supplier_id"),
            col("erp_created_date").alias("supplier_sync_date"),
            col("erp_updated_date").alias("supplier_last_update"),
        )
    )


def with_mapped_supplier(src: Extract, invoices_df: DataFrame) -> DataFrame:
    """Add ``mapped_supplier_id`` and the supplier's sync and update dates, which are null for unmapped freelancers."""
    return lookup_join(
        invoices_df,
        mapped_suppliers(src),
        "freelancer_id",
        hot=get_hot_sender_keys(src),
    )


def get_mapped_invoices(
    src: Extract, *columns: str, submitted_only: bool = False
) -> DataFrame:
    """Return the result of ``deduplicate_invoices`` with both match key columns."""
    invoices_df = deduplicate_invoices(
        src, "erp_invoice_number", *columns, submitted_only=submitted_only
    )
    return with_mapped_supplier(src, invoices_df).select(
        *invoices_df.columns, "mapped_supplier_id"
    )


def get_matchable_portal_rows(src: Extract) -> DataFrame:
    """Return portal rows with their match key, dropping rows where it is incomplete. Duplicates are kept."""
    invoices_df = src["portal_invoices"].where(
        all_not_null("freelancer_id", "erp_invoice_number")
    )
    return with_mapped_supplier(src, invoices_df).where(
        all_not_null("mapped_supplier_id")
    )


def with_match_key(erp_df: DataFrame) -> DataFrame:
    """Add the match key to ERP rows, using the portal-side column names."""
    return erp_df.withColumns(
        {
            "mapped_supplier_id": col("supplier_id"),
            "erp_invoice_number": col("supplier_invoice_number"),
        }
    )


def get_matchable_erp_rows(erp_df: DataFrame) -> DataFrame:
    """Return ERP rows with their match key, dropping rows where it is incomplete."""
    return with_match_key(erp_df).where(all_not_null(*MATCH_KEY))


def get_active_erp_rows(src: Extract) -> DataFrame:
    return src["erp_invoices"].where(col("active") == 1)


def get_current_invoices(src: Extract, **derived_cols: Column) -> DataFrame:
    """Return the active version of each ERP invoice, taking the most recently loaded if several are active.

    ``derived_cols`` are computed before the shuffle, so that long text columns need not be shuffled.
    """
    active_df = get_active_erp_rows(src).where(all_not_null("invoice_id"))
    return latest_per_key(
        active_df.withColumns(derived_cols), "invoice_id", "history_key"
    )


def paid_invoices(src: Extract) -> DataFrame:
    return get_current_invoices(src).where(all_not_null("payment_date"))


def build_invoice_timelines(src: Extract, *columns: str) -> OrderedGroups:
    """Group each ERP invoice's versions in chronological order, with the given columns."""
    versions_df = (
        src["erp_invoices"]
        .where(all_not_null("invoice_id"))
        .select("invoice_id", *VERSION_ORDER, *columns)
    )
    return build_ordered_groups(
        versions_df, "invoice_id", VERSION_ORDER, HotKeys(versions_df, "invoice_id")
    )


def get_matched_erp_invoices(src: Extract) -> DataFrame:
    """Return the current ERP invoices that match a portal invoice, each with the freelancer who submitted it first."""
    first_sender = min_by("freelancer_id", "portal_invoice_id").alias("freelancer_id")
    senders_df = get_matchable_portal_rows(src).groupBy(*MATCH_KEY).agg(first_sender)
    return lookup_join(
        get_matchable_erp_rows(get_current_invoices(src)),
        senders_df,
        MATCH_KEY,
        "inner",
        get_hot_erp_keys(src),
    )


def get_unmatched_erp_invoices(src: Extract) -> DataFrame:
    """Return the current ERP invoices that match no portal invoice, with their match key."""
    portal_keys_df = get_matchable_portal_rows(src).select(*MATCH_KEY).distinct()
    return lookup_join(
        with_match_key(get_current_invoices(src)),
        portal_keys_df,
        MATCH_KEY,
        "left_anti",
        get_hot_erp_keys(src),
    )


def with_status_flag(
    src: Extract, erp_df: DataFrame, labels: tuple[str, ...], flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, indicating whether an ERP row's status has one of the labels."""
    return with_match_flag(
        erp_df,
        codes(src, INVOICE_STATUSES, "status_code", *labels),
        "status_code",
        flag_col,
    )


def with_settlement_flags(src: Extract, erp_df: DataFrame) -> DataFrame:
    """Add the non-null flags ``is_paid`` (has a payment date or a paid status) and ``is_void``."""
    label = col("label")
    status_flags_df = (
        get_code_list(src, INVOICE_STATUSES)
        .groupBy(col("code").alias("status_code"))
        .agg(
            bool_or(label == PAID_STATUS).alias("is_paid"),
            bool_or(label.isin(*VOID_STATUSES)).alias("is_void"),
        )
    )
    return (
        lookup_join(
            erp_df,
            status_flags_df,
            "status_code",
            hot=src.hot_keys("erp_invoices", "status_code"),
        )
        .fillna(False, ["is_paid", "is_void"])
        .withColumn("is_paid", col("is_paid") | all_not_null("payment_date"))
    )


def exclude_statuses(
    src: Extract, erp_df: DataFrame, labels: tuple[str, ...]
) -> DataFrame:
    """Drop the ERP rows whose status has one of the labels. Rows with null or unknown statuses are kept."""
    return lookup_join(
        erp_df,
        codes(src, INVOICE_STATUSES, "status_code", *labels),
        "status_code",
        "left_anti",
    )
