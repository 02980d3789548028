"""Forecast payments to freelancers over the coming months.

Cash outflow comes from three kinds of claim: open invoices, unbilled work (logged but not yet booked), and future
work. Each kind is valued per currency, then allocated to months using the historical payment rates of claims of
the same age. Months are offsets from the first forecast month, so past months are negative.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from crewledger.functions.columns import all_not_null, zero_if_null, safe_divide, sum_if
from crewledger.functions.dates import (
    timestamp_literal,
    month_from_number,
    month_number,
)
from crewledger.functions.money import cast_to_total_type, total
from crewledger.operators.joins import lookup_join
from crewledger.operators.ranking import latest_per_key
from crewledger.plans.invoices import (
    MATCH_KEY,
    get_hot_erp_keys,
    get_matchable_portal_rows,
    with_match_key,
    with_settlement_flags,
)
from crewledger.plans.portal import get_log_rows
from crewledger.plans.reconciliation import filter_extract_before, get_latest_versions
from crewledger.reports.activity import count_monthly_timesheets
from crewledger.sources.extract import EXTRACT_DAY, Extract, Source, open_extract
from crewledger.storage.scratch import materialize

# The last aging bucket, in months. It is open-ended, so its rates are estimated from all claims at least this old.
LAST_AGE = 6
# Smoothing pseudo-count, in invoices, that shrinks each currency's payment rates towards the overall average.
DILUTION = 30

_PERSON_MONTH = ["freelancer_id", "month"]


def cash_outflow_forecast(
    spark: SparkSession,
    source: Source,
    first_month: str | date = EXTRACT_DAY,
    months: int = 3,
    pace_months: int = 6,
) -> DataFrame:
    """Forecast ``expected_payments`` per currency and month, including tax, with a breakdown by kind of claim.

    Only rows dated before ``first_month`` are used, so passing a past month produces a backtest. The forecast covers
    every supplier ever linked to a freelancer and treats a null currency as its own group. Future work is projected
    at the average run rate of the last ``pace_months`` months.
    """
    start = date.fromisoformat(str(first_month)).replace(day=1)
    src = filter_extract_before(open_extract(spark, source), start)
    base_month = month_number(timestamp_literal(start))
    invoices = materialize(_invoice_history(src, base_month))
    work = materialize(_monthly_work(src, invoices, base_month))
    claim_dfs = {
        "from_open_invoices": _open_invoices(invoices),
        "from_unbilled_work": _unbilled_work(work),
        "from_future_work": _future_work(invoices, work, months, pace_months),
    }
    claims = reduce(
        DataFrame.unionByName,
        [df.withColumn("kind", lit(kind)) for kind, df in claim_dfs.items()],
    )
    month = col("start") + col("wait")
    return (
        _allocate_expected_payments(claims, invoices, months)
        .where(month < months)
        .groupBy(
            "currency.currency_id",
            month_from_number(base_month + month).alias("month_start"),
        )
        .agg(
            *[
                total(when(col("kind") == kind, cast_to_total_type("payment"))).alias(
                    kind
                )
                for kind in claim_dfs
            ]
        )
        .withColumn("expected_payments", cast_to_total_type(sum(map(col, claim_dfs))))
    )


def _invoice_history(src: Extract, base_month: Column) -> DataFrame:
    """Return freelancer invoices with their ``received`` and ``closed`` months and the month of work they bill.

    ``currency`` is wrapped in a struct to make joins on it null-safe.
    """
    synced = get_log_rows(src, "erp_supplier").where(all_not_null("freelancer_id"))
    suppliers = synced.select(col("erp_supplier_id").alias("supplier_id")).distinct()
    latest = with_match_key(get_latest_versions(src)).where(
        all_not_null("total_amount_incl_tax")
    )
    billed_work = (
        get_matchable_portal_rows(src)
        .groupBy(*MATCH_KEY)
        .agg(
            min_by("freelancer_id", "portal_invoice_id").alias("freelancer_id"),
            (
                month_number(min_by("invoice_date", "portal_invoice_id")) - base_month
            ).alias("month"),
        )
    )
    received = month_number(least("received_date", "valid_from")) - base_month
    is_closed = col("is_paid") | col("is_void")
    closed = (
        month_number(coalesce("payment_date", when(is_closed, col("valid_from"))))
        - base_month
    )
    return (
        with_settlement_flags(src, latest)
        .transform(
            lookup_join,
            suppliers,
            "supplier_id",
            "inner",
            src.hot_keys("erp_invoices", "supplier_id"),
        )
        .transform(lookup_join, billed_work, MATCH_KEY, hot=get_hot_erp_keys(src))
        .select(
            struct("currency_id").alias("currency"),
            *_PERSON_MONTH,
            col("total_amount_incl_tax").alias("amount"),
            received.alias("received"),
            when(closed < 0, greatest(closed, received)).alias("closed"),
            "is_paid",
        )
    )


def _monthly_work(src: Extract, invoices: DataFrame, base_month: Column) -> DataFrame:
    """Return each freelancer's months of logged work, with the ERP booking month and amount where available."""
    booked = invoices.groupBy(*_PERSON_MONTH, "currency").agg(
        F.min("received").alias("received"), F.sum("amount").alias("amount")
    )
    return (
        count_monthly_timesheets(src)
        .select(
            "freelancer_id", (month_number("month_start") - base_month).alias("month")
        )
        .join(booked, _PERSON_MONTH, "left")
    )


def _build_claims(
    df: DataFrame, amount: Column, start: Column | int = 0, age: Column | int = 0
) -> DataFrame:
    """Sum ``amount`` by currency, ``start`` month and ``age`` (months since receipt, as of ``start``)."""
    grouped = df.withColumns({"start": lit(start), "age": lit(age)}).groupBy(
        "currency", "start", "age"
    )
    return grouped.agg(total(cast_to_total_type(amount)).alias("amount"))


def _open_invoices(invoices: DataFrame) -> DataFrame:
    age = least(-col("received"), lit(LAST_AGE))
    return _build_claims(invoices.where(col("closed").isNull()), col("amount"), age=age)


def _unbilled_work(work: DataFrame) -> DataFrame:
    """Value unbilled work at the freelancer's monthly average times the next-month booking probability for its age.

    Freelancers with no booking history fall back to the overall monthly average and currency mix.
    """
    received = col("received")
    as_of_month = col("then")
    booking_probabilities = (
        work.groupBy("month", "received")
        .count()
        .withColumn("then", _explode_range(col("month"), -1))
        .where(
            (as_of_month > col("month"))
            & (received.isNull() | (received >= as_of_month))
        )
        .groupBy(least(as_of_month - col("month"), lit(LAST_AGE)).alias("idle"))
        .agg(
            safe_divide(sum_if(received == as_of_month, "count"), F.sum("count")).alias(
                "chance"
            )
        )
    )
    booked = work.where(col("amount").isNotNull())
    rates = (
        booked.groupBy("freelancer_id", "currency")
        .agg(avg("amount").alias("usual"), F.max("month").alias("last_month"))
        .transform(latest_per_key, "freelancer_id", ["last_month", "currency"])
    )
    pooled_rates = (
        booked.groupBy("currency")
        .agg(F.sum("amount").alias("amount"), count("*").alias("count"))
        .withColumn("idle", _explode_range(1, LAST_AGE))
        .select(
            "currency",
            "idle",
            safe_divide(
                "amount", F.sum("count").over(Window.partitionBy("idle"))
            ).alias("rate"),
        )
    )
    backlog = materialize(
        work.where(received.isNull())
        .groupBy("freelancer_id", least(-col("month"), lit(LAST_AGE)).alias("idle"))
        .count()
        .join(rates, "freelancer_id", "left")
        .groupBy("currency", "idle")
        .agg(
            F.sum(col("count") * col("usual").cast("double")).alias("worth"),
            F.sum("count").alias("months"),
        )
    )
    without_history = (
        backlog.where(col("currency").isNull())
        .drop("currency")
        .join(pooled_rates, "idle")
    )
    valued_backlog = backlog.where(col("currency").isNotNull()).unionByName(
        without_history.withColumn("worth", col("months") * col("rate")).drop("rate")
    )
    return _build_claims(
        valued_backlog.join(booking_probabilities, "idle"), col("worth") * col("chance")
    )


def _future_work(
    invoices: DataFrame, work: DataFrame, months: int, pace_months: int
) -> DataFrame:
    """Project future invoices at the recent run rate.

    Invoices for earlier work are subtracted from the first month because they are already counted as unbilled work.
    """
    is_recent = col("received") >= -pace_months
    is_in_arrears = col("received") > col("month")
    recent = (
        invoices.where(is_recent)
        .groupBy("currency")
        .agg(F.sum("amount").alias("amount"))
    )
    adjustment = (
        work.where(is_recent & is_in_arrears)
        .groupBy("currency")
        .agg((-F.sum("amount")).alias("amount"))
    )
    receipts = recent.withColumn("month", _explode_range(0, months - 1)).union(
        adjustment.withColumn("month", lit(0))
    )
    return _build_claims(receipts, col("amount") / pace_months, start=col("month"))


def _allocate_expected_payments(
    claims: DataFrame, invoices: DataFrame, months: int
) -> DataFrame:
    """Compute each claim's expected ``payment`` at each lag of ``wait`` months.

    Payment rates by age and lag are estimated from the invoices open in each past month. Lags that have not fully
    elapsed are excluded, and invoices that were voided or remain unpaid lower the rates.
    """
    as_of_month = col("then")
    target_month = col("then") + col("wait")
    closed = col("closed")
    per_currency = (
        invoices.groupBy("currency", "received", "closed", "is_paid")
        .count()
        .withColumn("then", _explode_range(col("received"), -1))
        .withColumn("wait", _explode_range(0, months - 1))
        .where((closed.isNull() | (closed >= as_of_month)) & (target_month < 0))
        .groupBy(
            "currency",
            least(as_of_month - col("received"), lit(LAST_AGE)).alias("age"),
            "wait",
        )
        .agg(
            sum_if(col("is_paid") & (closed == target_month), "count").alias("paid"),
            F.sum("count").alias("seen"),
        )
    )
    overall = per_currency.groupBy("age", "wait").agg(
        safe_divide(F.sum("paid"), F.sum("seen")).alias("overall_share")
    )
    smoothed_rate = (zero_if_null("paid") + DILUTION * col("overall_share")) / (
        zero_if_null("seen") + DILUTION
    )
    return (
        claims.join(overall, "age")
        .join(per_currency, ["currency", "age", "wait"], "left")
        .withColumn("payment", col("amount") * smoothed_rate)
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))
