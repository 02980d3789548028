"""Monthly activity reports: timesheets compared with invoices, and freelancer cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, row_number, when

from crewledger.functions.columns import all_not_null, safe_divide
from crewledger.functions.dates import month_number, month_start
from crewledger.operators.joins import with_match_flag
from crewledger.plans.invoices import (
    MATCH_KEY,
    get_active_erp_rows,
    hot_portal_keys,
    is_submitted,
    get_mapped_invoices,
    get_matchable_erp_rows,
)
from crewledger.plans.portal import get_log_rows
from crewledger.sources.extract import Extract, Source, open_extract

FREELANCER_MONTH_KEY = ["freelancer_id", "month_start"]


def count_monthly_timesheets(extract: Extract) -> DataFrame:
    """Count distinct ``timesheets`` per freelancer and month. Months with no timesheets are omitted."""
    timesheets_df = _with_month_start(
        get_log_rows(extract, "timesheets"), "created_date"
    )
    return timesheets_df.groupBy(*FREELANCER_MONTH_KEY).agg(
        count_distinct("log_id").alias("timesheets")
    )


def activity_invoice_months(spark: SparkSession, source: Source) -> DataFrame:
    """Count timesheets, submitted invoices and invoices with an active ERP record per freelancer and month.

    ``finding`` is ``not_invoiced`` for timesheets without an invoice, ``no_activity`` for an invoice without
    timesheets, ``missing_in_erp`` if any invoice has no active ERP record, and ``ok`` otherwise.
    """
    extract = open_extract(spark, source)
    monthly_invoices_df = (
        _with_month_start(
            get_mapped_invoices(extract, "invoice_date", submitted_only=True),
            "invoice_date",
        )
        .transform(
            with_match_flag,
            get_matchable_erp_rows(get_active_erp_rows(extract)),
            MATCH_KEY,
            "in_erp",
            hot_portal_keys(extract),
        )
        .groupBy(*FREELANCER_MONTH_KEY)
        .agg(count("*").alias("invoices"), count_if("in_erp").alias("invoices_in_erp"))
    )
    finding = (
        when(col("invoices") == 0, "not_invoiced")
        .when(col("timesheets") == 0, "no_activity")
        .when(col("invoices_in_erp") < col("invoices"), "missing_in_erp")
        .otherwise("ok")
    )
    return (
        count_monthly_timesheets(extract)
        .join(monthly_invoices_df, FREELANCER_MONTH_KEY, "full")
        .fillna(0)
        .withColumn("finding", finding)
    )


def unbilled_activity_streaks(
    spark: SparkSession, source: Source, min_months: int = 2
) -> DataFrame:
    """Find consecutive months in which a freelancer logged work but submitted no invoice, as a basis for accruals."""
    extract = open_extract(spark, source)
    monthly_invoices_df = (
        _with_month_start(
            extract["portal_invoices"].where(is_submitted()), "invoice_date"
        )
        .groupBy(*FREELANCER_MONTH_KEY)
        .agg(count("*").alias("invoice_rows"))
    )
    # Gaps and islands: the window has one row per month, so month minus row number is constant within a streak.
    streak_id = month_number("month_start") - row_number().over(
        Window.partitionBy("freelancer_id").orderBy("month_start")
    )
    return (
        count_monthly_timesheets(extract)
        # Avoid an anti join: Spark would push it below the monthly aggregation, where freelancer_id can be skewed.
        .join(monthly_invoices_df, FREELANCER_MONTH_KEY, "left")
        .where(col("invoice_rows").isNull())
        .withColumn("run", streak_id)
        .groupBy("freelancer_id", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("timesheets").alias("timesheets"),
        )
        .where(col("month_count") >= min_months)
        .drop("run")
    )


def freelancer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly cohort retention, grouping freelancers by the month in which they first logged work."""
    # Both windows have one row per month in each partition: the first by freelancer, the second by cohort.
    first_month = F.min("month_start").over(Window.partitionBy("freelancer_id"))
    cohort_size = F.max("freelancers").over(Window.partitionBy("first_month"))
    return (
        _with_month_start(
            get_log_rows(open_extract(spark, source), "timesheets"), "created_date"
        )
        .select(*FREELANCER_MONTH_KEY)
        .distinct()
        .withColumn("first_month", first_month)
        .groupBy(
            "first_month",
            (month_number("month_start") - month_number("first_month")).alias(
                "months_later"
            ),
        )
        .agg(count("*").alias("freelancers"))
        .withColumn("cohort_share", safe_divide("freelancers", cohort_size))
    )


def _with_month_start(df: DataFrame, time_col: str) -> DataFrame:
    return df.where(all_not_null("freelancer_id", time_col)).withColumn(
        "month_start", month_start(time_col)
    )
