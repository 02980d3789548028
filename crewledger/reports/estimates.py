"""Approximate dashboard metrics from fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import days_between, month_number, month_start, year_of
from crewledger.plans.invoices import paid_invoices
from crewledger.sources.extract import Source, open_extract

# A HyperLogLog sketch of 2 ** 15 buckets has a standard error of 0.6%.
HLL_BUCKET_BITS = 15

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def approx_active_freelancers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct freelancers per log type, with an error well below 5%."""
    trailing_12m_window = (
        Window.partitionBy("log_name")
        .orderBy(month_number("month_start"))
        .rangeBetween(-11, 0)
    )
    return (
        open_extract(spark, source)["portal_log"]
        .where(all_not_null("freelancer_id", "created_date"))
        .groupBy("log_name", month_start("created_date").alias("month_start"))
        .agg(hll_sketch_agg("freelancer_id", HLL_BUCKET_BITS).alias("sketch"))
        .select(
            "log_name",
            "month_start",
            hll_sketch_estimate("sketch").alias("freelancers"),
            hll_sketch_estimate(
                hll_union_agg("sketch").over(trailing_12m_window)
            ).alias("freelancers_12m"),
        )
    )


def approx_payment_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 days from receipt to payment, per currency and payment year."""
    days_to_payment = days_between("received_date", "payment_date").cast("double")
    quantiles = percentile_approx(
        days_to_payment, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        paid_invoices(open_extract(spark, source))
        .where(col("received_date").isNotNull())
        .groupBy("currency_id", year_of("payment_date").alias("payment_year"))
        .agg(
            count("*").alias("invoices"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def approx_heavy_accounts(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: accounts with at least ``share`` of a log's rows, such as agencies or runaway integrations.

    A frequent-items sketch never undercounts, so there are no false negatives. With 100 counters per potential
    heavy hitter, it overestimates an account's share by less than ``share / 20``.
    """
    max_heavy_hitters = ceil(1 / share)
    top_k = call_function(
        "approx_top_k",
        col("freelancer_id"),
        lit(2 * max_heavy_hitters),
        lit(100 * max_heavy_hitters),
    )
    return (
        open_extract(spark, source)["portal_log"]
        .where(col("freelancer_id").isNotNull())
        .groupBy("log_name")
        .agg(count("*").alias("log_rows"), top_k.alias("frequent"))
        .select(
            "log_name",
            inline("frequent").alias("freelancer_id", "estimated_rows"),
            "log_rows",
        )
        .where(col("estimated_rows") / col("log_rows") >= share)
    )
