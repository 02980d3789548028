"""Aggregation of monetary amounts using exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewledger.functions.columns import as_column, zero_if_null


def cast_to_total_type(amount: Column | str) -> Column:
    """Cast to the decimal type used for totals: the source amounts' scale of 4, with ten more digits of precision."""
    return as_column(amount).cast("decimal(29,4)")


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if all values are null."""
    return cast_to_total_type(zero_if_null(F.sum(amount)))
