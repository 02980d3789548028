"""Operators to aggregate logs into one row of 0/1 flags per key and join those flags back."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewledger.functions.columns import flag, zero_if_null
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import HotKeys


def pivot_flags(
    rows: DataFrame,
    key: str,
    flags: Mapping[str, Column],
    max_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate to one row per key. Each of ``flags`` is 1 if any row for the key meets its condition, else 0.

    ``max_exprs`` adds an independent maximum for each expression. Regardless of column count, this takes one scan
    and one shuffle of pre-aggregated rows. Streaming DataFrames are supported.
    """
    columns = {
        **{name: flag(condition) for name, condition in flags.items()},
        **(max_exprs or {}),
    }
    return rows.groupBy(key).agg(
        *[F.max(value).alias(name) for name, value in columns.items()]
    )


def pivot_presence_flags(
    log: DataFrame,
    key: str,
    flags: Mapping[str, Column],
    max_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply ``pivot_flags`` to the log rows with a non-null key."""
    return pivot_flags(log.where(col(key).isNotNull()), key, flags, max_exprs)


def attach_flags(
    rows: DataFrame,
    flags: DataFrame,
    key: str,
    names: Iterable[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join ``flags`` without changing the grain. Columns in ``names`` default to 0 for unmatched keys."""
    return lookup_join(rows, flags, key, hot=hot).withColumns(
        {name: zero_if_null(name) for name in names}
    )
