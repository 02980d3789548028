"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    datediff,
    lit,
    make_date,
    month,
    trunc,
    year,
)

from crewledger.functions.columns import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_literal(value: str | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def calendar_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    return trunc(calendar_date(timestamp), "month")


def year_of(timestamp: Column | str) -> Column:
    return year(calendar_date(timestamp))


def month_number(timestamp: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    date_col = calendar_date(timestamp)
    return year(date_col) * 12 + month(date_col) - 1


def month_from_number(month_index: Column | str) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return add_months(make_date(lit(0), lit(1), lit(1)), as_column(month_index))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(calendar_date(end), calendar_date(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
