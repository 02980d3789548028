"""Column expressions for flags, conditional labels, ratios and null-safe comparisons."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, try_divide, when

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    return coalesce(
        *[when(condition, label) for label, condition in cases.items()], lit(otherwise)
    )


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or an empty string if none is true."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in cases.items()]
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(*columns: Column | str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return all_of(as_column(column).isNotNull() for column in columns)


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test null-safe inequality: null equals null and differs from any non-null value."""
    return ~as_column(left).eqNullSafe(as_column(right))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def zero_if_null(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(when(condition, as_column(value))))
