"""Accounts payable reports: aging, balances, spend and payment punctuality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lead,
    least,
    sequence,
    when,
)

from crewledger.functions.columns import all_not_null, first_matching_label, safe_divide
from crewledger.functions.dates import (
    days_between,
    timestamp_literal,
    month_from_number,
    month_number,
    month_start,
    year_of,
)
from crewledger.functions.money import cast_to_total_type, total
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import describe_values
from crewledger.operators.ranking import latest_per_key, top_per_key
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import (
    CLOSED_STATUSES,
    VERSION_ORDER,
    VOID_STATUSES,
    get_matched_erp_invoices,
    get_current_invoices,
    paid_invoices,
    with_settlement_flags,
    exclude_statuses,
)
from crewledger.plans.scope import get_active_profiles
from crewledger.sources.extract import EXTRACT_DAY, Source, open_extract

# Inclusive upper bound on days overdue for each aging bucket except the last, which is unbounded.
AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def open_invoice_aging(
    spark: SparkSession, source: Source, today: str | date = EXTRACT_DAY
) -> DataFrame:
    """Summarize open invoices (not paid, rejected or cancelled) by currency and aging bucket as of ``today``."""
    extract = open_extract(spark, source)
    open_invoices_df = exclude_statuses(
        extract,
        get_current_invoices(extract).where(col("payment_date").isNull()),
        CLOSED_STATUSES,
    )
    days_overdue = days_between("due_date", timestamp_literal(today))
    bucket_conditions = {"no_due_date": days_overdue.isNull()} | {
        bucket: days_overdue <= max_days for bucket, max_days in AGING_BUCKETS.items()
    }
    return open_invoices_df.groupBy(
        "currency_id",
        first_matching_label(bucket_conditions, "over_90").alias("age_band"),
    ).agg(
        count("*").alias("invoices"),
        count_distinct("supplier_id").alias("suppliers"),
        total("total_amount_incl_tax").alias("amount_gross"),
    )


def open_payables_trend(
    spark: SparkSession, source: Source, today: str | date = EXTRACT_DAY
) -> DataFrame:
    """Compute open and overdue payables per currency from the ERP state at each month end before ``today``."""
    extract = open_extract(spark, source)
    month = col("month")
    current_month = month_number(timestamp_literal(today))
    # Each window partition has one row per month, regardless of how many versions an invoice has.
    next_change_month = lead("since").over(
        Window.partitionBy("invoice_id").orderBy("since")
    )
    month_end_versions_df = (
        extract["erp_invoices"]
        .where(all_not_null("invoice_id", "valid_from"))
        .withColumn("since", month_number("valid_from"))
        .transform(latest_per_key, ["invoice_id", "since"], VERSION_ORDER)
        .withColumn("until", least(next_change_month, current_month))
        .where((col("since") < col("until")) & col("payment_date").isNull())
    )
    # Pre-aggregate invoices that were open over the same month range before exploding it into months.
    return (
        exclude_statuses(extract, month_end_versions_df, CLOSED_STATUSES)
        .groupBy("currency_id", "since", "until", month_number("due_date").alias("due"))
        .agg(
            count("*").alias("invoices"), F.sum("total_amount_incl_tax").alias("amount")
        )
        .withColumn("month", explode(sequence("since", col("until") - 1)))
        .groupBy("currency_id", month_from_number(month).alias("month_start"))
        .agg(
            F.sum("invoices").alias("open_invoices"),
            total("amount").alias("amount_open"),
            total(when(col("due") <= month, col("amount"))).alias("amount_overdue"),
        )
    )


def payment_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the late payment rate and the days from receipt to payment, per currency and payment month."""
    group_cols = ["currency_id", "month_start"]
    is_late = days_between("due_date", "payment_date") > 0
    return (
        paid_invoices(open_extract(spark, source))
        .withColumn("month_start", month_start("payment_date"))
        .withColumn("days", days_between("received_date", "payment_date"))
        .transform(
            describe_values,
            group_cols,
            "days",
            paid_late=is_late,
            with_due_date=is_late.isNotNull(),
        )
        .select(
            *group_cols,
            col("rows").alias("paid"),
            "paid_late",
            safe_divide("paid_late", "with_due_date").alias("late_share"),
            col("mean").alias("mean_days"),
            col("median").alias("median_days"),
        )
    )


def spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up reconciled spend per currency and year of receipt at the business unit, region and total levels.

    Unlike a sum over the reconciliation, this counts each ERP invoice once, even if it was submitted repeatedly.
    """
    extract = open_extract(spark, source)
    freelancer_units_df = latest_per_key(
        get_active_profiles(extract), "freelancer_id", "system_key"
    ).select("freelancer_id", "business_unit")
    regions_df = (
        extract["business_units"]
        .groupBy(col("business_unit_code").alias("business_unit"))
        .agg(F.min("region").alias("region"))
    )
    freelancer_spend_df = (
        get_matched_erp_invoices(extract)
        .groupBy(
            "freelancer_id",
            "currency_id",
            year_of("received_date").alias("received_year"),
        )
        .agg(
            count("*").alias("invoices"),
            F.sum("total_amount_excl_tax").alias("net"),
            F.sum("total_amount_incl_tax").alias("gross"),
        )
    )
    group_cols = ["currency_id", "received_year"]
    rollup_cols = ["region", "business_unit"]
    rollup_level = when(grouping("region") == 1, "total").when(
        grouping("business_unit") == 1, "region"
    )
    return (
        freelancer_spend_df.join(freelancer_units_df, "freelancer_id", "left")
        .transform(lookup_join, regions_df, "business_unit")
        .groupingSets(
            [[*group_cols, *rollup_cols], [*group_cols, "region"], group_cols],
            *group_cols,
            *rollup_cols,
        )
        .agg(
            rollup_level.otherwise("unit").alias("rollup_level"),
            F.sum("invoices").alias("invoices"),
            # Each freelancer has one unit, so the row count equals the distinct freelancer count at every level.
            count("*").alias("freelancers"),
            total("net").alias("amount_net"),
            total("gross").alias("amount_gross"),
        )
        .select(
            *group_cols,
            "rollup_level",
            *rollup_cols,
            "invoices",
            "freelancers",
            "amount_net",
            "amount_gross",
        )
    )


def freelancer_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize paid and outstanding amounts per freelancer and currency, for answering payment inquiries.

    Each reconciled ERP invoice counts once: as paid if it has a payment date or a paid status, as closed if it
    was rejected or cancelled, and otherwise as open.
    """
    extract = open_extract(spark, source)
    amount = col("total_amount_incl_tax")
    is_paid = col("is_paid")
    is_open = ~is_paid & ~col("is_void")
    return (
        with_settlement_flags(extract, get_matched_erp_invoices(extract))
        .groupBy("freelancer_id", "currency_id")
        .agg(
            count("*").alias("invoices"),
            count_if(is_open).alias("open_invoices"),
            total(when(is_paid, amount)).alias("amount_paid"),
            total(when(is_open, amount)).alias("amount_open"),
            total(when(~is_paid & col("is_void"), amount)).alias(
                "amount_closed_unpaid"
            ),
            F.max("payment_date").alias("last_payment_date"),
            F.min(when(is_open, col("due_date"))).alias("next_due_date"),
        )
    )


def supplier_monthly_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly invoice amounts received and paid, and the running balance owed, per supplier and currency."""
    extract = open_extract(spark, source)
    group_cols = ["supplier_id", "currency_id"]
    amount = col("total_amount_incl_tax")
    payables_df = exclude_statuses(
        extract,
        get_current_invoices(extract).where(
            all_not_null(*group_cols, "received_date", amount)
        ),
        VOID_STATUSES,
    )
    # Each window partition has one row per month, regardless of how many invoices a supplier has.
    cumulative_window = Window.partitionBy(*group_cols).orderBy("month_start")
    return (
        payables_df.unpivot(
            [*group_cols, amount], ["received_date", "payment_date"], "event", "time"
        )
        .where(col("time").isNotNull())
        .groupBy(*group_cols, month_start("time").alias("month_start"))
        .agg(
            total(when(col("event") == "received_date", amount)).alias("received"),
            total(when(col("event") == "payment_date", amount)).alias("paid"),
        )
        .withColumn(
            "balance",
            cast_to_total_type(
                F.sum(col("received") - col("paid")).over(cumulative_window)
            ),
        )
    )


def top_suppliers_by_spend(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top suppliers by amount paid per currency and payment year, with their share of the total."""
    group_cols = ["currency_id", "payment_year"]
    supplier_spend_df = shared(
        paid_invoices(open_extract(spark, source))
        .where(all_not_null("supplier_id", "currency_id", "total_amount_incl_tax"))
        .groupBy(
            "currency_id", year_of("payment_date").alias("payment_year"), "supplier_id"
        )
        .agg(
            count("*").alias("invoices"),
            total("total_amount_incl_tax").alias("amount_gross"),
        )
    )
    return (
        top_per_key(
            supplier_spend_df,
            group_cols,
            [desc("amount_gross"), "supplier_id"],
            places,
            "place",
        )
        .join(
            supplier_spend_df.groupBy(*group_cols).agg(
                F.sum("amount_gross").alias("all_paid")
            ),
            group_cols,
        )
        .withColumn("amount_share", safe_divide("amount_gross", "all_paid"))
        .select(
            *group_cols,
            "place",
            "supplier_id",
            "invoices",
            "amount_gross",
            "amount_share",
        )
    )
