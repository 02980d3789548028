"""Invoice status reports: ERP workflow transitions, rejection reasons and portal-to-ERP status consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    substring_index,
    when,
)

from crewledger.functions.columns import all_not_null, is_distinct_from, safe_divide
from crewledger.functions.dates import SECONDS_PER_HOUR, seconds_between, year_of
from crewledger.functions.text import folded, null_if_empty
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import (
    preceding_max,
    group_sum,
    build_ordered_groups,
    position,
    lag_struct,
)
from crewledger.plans.invoices import (
    MATCH_KEY,
    get_current_invoices,
    hot_portal_keys,
    build_invoice_timelines,
    is_reconcilable,
    get_mapped_invoices,
    get_matchable_erp_rows,
)
from crewledger.plans.lookups import INVOICE_STATUSES, get_code_labels
from crewledger.sources.extract import Source, open_extract


def status_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Count matched invoices by portal status and ERP status.

    ``invoice_share`` is each ERP status's share within a portal status, which shows where the portal is stale.
    """
    extract = open_extract(spark, source)
    erp_statuses_df = (
        get_matchable_erp_rows(extract["erp_invoices"])
        .where(is_reconcilable())
        .select(*MATCH_KEY, col("status_code").alias("erp_status_code"))
        .distinct()
    )
    portal_status_total = F.sum("invoices").over(Window.partitionBy("portal_status_id"))
    return (
        get_mapped_invoices(extract, "status_code")
        .transform(
            lookup_join, erp_statuses_df, MATCH_KEY, "inner", hot_portal_keys(extract)
        )
        .groupBy(col("status_code").alias("portal_status_id"), "erp_status_code")
        .agg(count("*").alias("invoices"))
        .join(
            get_code_labels(
                extract, INVOICE_STATUSES, "erp_status_code", "erp_status_label"
            ),
            "erp_status_code",
            "left",
        )
        .select("portal_status_id", "erp_status_code", "erp_status_label", "invoices")
        .withColumn("invoice_share", safe_divide("invoices", portal_status_total))
    )


def rejection_reason_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the rejection reasons of current invoices by frequency within each year of receipt.

    Reasons are grouped case-insensitively by the text before the first colon, dropping any note. Ties share a rank.
    """
    normalized_reason = null_if_empty(
        folded(substring_index("rejection_reason", ":", 1))
    )
    reason_counts_df = (
        get_current_invoices(open_extract(spark, source), reason=normalized_reason)
        .where(col("reason").isNotNull())
        .groupBy(year_of("received_date").alias("received_year"), "reason")
        .agg(
            count("*").alias("invoices"),
            count_distinct("supplier_id").alias("suppliers"),
        )
    )
    new_rank = when(is_distinct_from("above.invoices", "invoices"), col("place"))
    # Reasons are free text, so their cardinality per year may be too high for a plain ranking window.
    return (
        build_ordered_groups(
            reason_counts_df.withColumn("fewer", -col("invoices")),
            "received_year",
            ["fewer", "reason"],
        )
        .scan(
            place=position(),
            above=lag_struct("invoices"),
            in_year=group_sum("invoices"),
        )
        .scan(shared_rank=preceding_max(new_rank))
        .rows()
        .select(
            *reason_counts_df.columns,
            safe_divide("invoices", "in_year").alias("invoice_share"),
            coalesce(new_rank, "shared_rank").cast("int").alias("reason_rank"),
        )
    )


def erp_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between ERP statuses, with the mean and maximum hours spent in the previous status.

    Consecutive versions with the same status are collapsed into one period.
    """
    seconds_in_status = seconds_between("left.valid_from", "valid_from")
    return (
        build_invoice_timelines(open_extract(spark, source), "status_code")
        .where(all_not_null("valid_from", "status_code"))
        .scan(before=lag_struct("status_code"))
        .where(is_distinct_from("before.status_code", "status_code"))
        .scan(left=lag_struct("status_code", "valid_from"))
        .rows()
        .where(col("left").isNotNull())
        .groupBy(
            col("left.status_code").alias("from_status"),
            col("status_code").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("invoice_id").alias("invoices"),
            safe_divide(F.sum(seconds_in_status), count("*") * SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
            (F.max(seconds_in_status).cast("double") / SECONDS_PER_HOUR).alias(
                "max_hours"
            ),
        )
    )
