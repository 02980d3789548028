"""Convert ERP invoices to euros so that spend can be aggregated across currencies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    sequence,
    struct,
    unix_date,
    when,
)

from crewledger.functions.columns import all_not_null, flag, safe_divide
from crewledger.functions.dates import calendar_date, timestamp_literal, month_start
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import lead_struct, build_ordered_groups
from crewledger.operators.ranking import latest_per_key
from crewledger.plans.invoices import get_current_invoices, with_settlement_flags
from crewledger.sources.extract import (
    EXTRACT_DAY,
    Extract,
    Source,
    open_validated_extract,
)
from crewledger.storage.scratch import materialize
from crewledger.storage.store import open_store

VALUED = "euro_invoices"
MONTHLY_TOTALS = "euro_spend_by_month"

EURO = "EUR"

_VALUES = ("booked_eur", "valued_eur", "exchange_loss_eur")


def euro_spend_valuation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    close: str | date = EXTRACT_DAY,
) -> DataFrame:
    """Publish each non-void invoice's euro value as of its receipt and its payment (or ``close``, if unpaid).

    Rates are forward-filled until the next quote, with no staleness limit. Values without a rate are null, and
    those invoices are counted in ``store.notes``. A second table holds totals by receipt month and payment status.
    """
    src = open_validated_extract(spark, source)
    store = open_store(spark, output)
    rates = materialize(daily_rates(src))
    valued_at = when(col("is_paid"), col("payment_date")).otherwise(
        timestamp_literal(close)
    )
    valued_df = (
        with_settlement_flags(src, get_current_invoices(src))
        .where(~col("is_void"))
        .withColumnRenamed("total_amount_incl_tax", "amount_gross")
        .transform(with_euros, rates, col("received_date"), "booked_eur")
        .transform(with_euros, rates, valued_at, "valued_eur")
        .withColumn("is_paid", flag(col("is_paid")))
        .withColumn("exchange_loss_eur", col("valued_eur") - col("booked_eur"))
        .select(
            "invoice_id",
            "currency_id",
            "received_date",
            "amount_gross",
            "is_paid",
            *_VALUES,
        )
    )
    row_count = store.replace(VALUED, valued_df)
    by_month = store.read(VALUED).groupBy(
        month_start("received_date").alias("month_start"), "is_paid"
    )
    unvalued_count = count_if(col("exchange_loss_eur").isNull()).alias("not_valued")
    sum_aggs = [F.sum(name).alias(name) for name in _VALUES]
    store.replace(
        MONTHLY_TOTALS,
        by_month.agg(count("*").alias("invoices"), unvalued_count, *sum_aggs),
    )
    store.notes[VALUED] = {
        "row_count": row_count,
        **store.read(VALUED).agg(unvalued_count).first().asDict(),
    }
    store.commit()
    return store.read(VALUED)


def daily_rates(src: Extract) -> DataFrame:
    """Return the ``quotes`` in effect for each currency and ``day``, from its first quote to its last.

    The table has one row per currency and day, so invoices can look up rates with an equi-join instead of being
    sorted by time.
    """
    valid_rates_df = src["exchange_rates"].where(
        all_not_null("currency_id", "rate_date") & (col("units_per_euro") > 0)
    )
    effective_days = sequence(
        _epoch_day(col("rate_date")),
        _epoch_day(coalesce("next.rate_date", "rate_date")),
    )
    return (
        build_ordered_groups(
            latest_per_key(valid_rates_df, ["currency_id", "rate_date"], "rate_key"),
            "currency_id",
            "rate_date",
        )
        .scan(next=lead_struct("rate_date"))
        .rows()
        .withColumn("day", explode(effective_days))
        .groupBy("currency_id", "day")
        .agg(collect_list(struct("rate_date", "units_per_euro")).alias("quotes"))
    )


def with_euros(
    invoices: DataFrame, rates: DataFrame, time: Column, name: str
) -> DataFrame:
    """Add column ``name`` with ``amount_gross`` converted to euros, using the ``daily_rates`` as of ``time``."""
    last_quote_days_df = rates.groupBy("currency_id").agg(
        F.max("day").alias("last_day")
    )
    effective_rate = array_max(
        F.filter("quotes", lambda quote: quote["rate_date"] <= time)
    )["units_per_euro"]
    return (
        lookup_join(invoices, last_quote_days_df, "currency_id")
        .withColumn("day", least(_epoch_day(time), "last_day"))
        .transform(lookup_join, rates, ["currency_id", "day"])
        .withColumn(
            name,
            safe_divide(
                "amount_gross",
                when(col("currency_id") == EURO, 1).otherwise(effective_rate),
            ),
        )
        .drop("last_day", "day", "quotes")
    )


def _epoch_day(time: Column) -> Column:
    return unix_date(calendar_date(time))
