"""Skew-aware equi-joins that stay balanced when one key, or null, accounts for a large share of the rows.

Spark's AQE skew handling is not sufficient on its own. It skips joins where one side comes directly from an
aggregation on the join key, which is the common case here, and it never splits the right side of a left join.
Neither side is forced to broadcast: Spark decides based on its own size check.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crewledger.functions.columns import Keys, all_not_null, key_list
from crewledger.operators.sizing import fits_broadcast, is_large
from crewledger.operators.skew import HotKeys

_ROW_SALT = "_row_salt"
_MATCH_SALT = "_match_salt"
_MATCHED = "_matched"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key. ``how`` is inner, left, left_semi or left_anti.

    If the join needs a shuffle, rows with hot keys are salted and only their lookup rows are replicated.
    Hot keys are detected on ``rows`` unless ``hot`` supplies them from a table that is cheaper to scan.
    """
    keys = key_list(on)
    rows, lookup, salt_columns = _salt_rows(
        rows, lookup.where(all_not_null(*keys)), keys, hot
    )
    return rows.join(lookup, [*keys, *salt_columns], how).drop(_ROW_SALT)


def fanout_join(
    rows: DataFrame,
    matches: DataFrame,
    on: Keys,
    how: str = "left",
    hot: HotKeys | None = None,
    crowded: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left join that emits one row per match, handling key skew on either or both sides.

    ``hot`` is as in ``lookup_join``. ``crowded`` holds the right side's hot keys, which must be computed from
    ``matches`` or a subset of it.
    """
    keys = key_list(on)
    matches = matches.where(all_not_null(*keys))
    crowded = HotKeys(matches, keys) if crowded is None else crowded
    if not crowded:
        return lookup_join(rows, matches, keys, how, hot)
    rows, matches, salt_columns = _salt_rows(rows, matches, keys, hot)
    salted_matches = crowded.scatter(matches, keys, _MATCH_SALT).withColumn(
        _MATCHED, lit(True)
    )
    joined = crowded.replicate(rows, keys, _MATCH_SALT).join(
        salted_matches, [*keys, *salt_columns, _MATCH_SALT], how
    )
    # Right-side hot keys always have matches, so drop the spurious unmatched rows from empty salt buckets.
    return joined.where(col(_MATCHED) | (col(_MATCH_SALT) == 0)).drop(
        _ROW_SALT, _MATCH_SALT, _MATCHED
    )


def _salt_rows(
    rows: DataFrame, other: DataFrame, keys: list[str], hot: HotKeys | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    hot = HotKeys(rows, keys) if hot is None else hot
    if not is_large(rows) or fits_broadcast(other) or not hot:
        return rows, other, []
    return (
        hot.scatter(rows, keys, _ROW_SALT),
        hot.replicate(other, keys, _ROW_SALT),
        [_ROW_SALT],
    )


def with_match_flag(
    rows: DataFrame, other: DataFrame, on: Keys, name: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's join key exists in ``other``."""
    other_keys = other.select(*key_list(on)).distinct().withColumn(name, lit(True))
    return lookup_join(rows, other_keys, on, hot=hot).withColumn(
        name, col(name).isNotNull()
    )


class Lookup(NamedTuple):
    """A single join step in ``join_lookup_chain``."""

    table: DataFrame
    on: Keys
    how: str = "left"
    hot: HotKeys | None = None


def join_lookup_chain(rows: DataFrame, *steps: Lookup) -> DataFrame:
    """Join normalized lookup tables in sequence. A step may join on columns added by an earlier step."""
    for step in steps:
        rows = lookup_join(rows, step.table, step.on, step.how, step.hot)
    return rows


def active_or_unmatched(joined: DataFrame, active: str, match_id: str) -> DataFrame:
    """After a left join to a history table, keep rows that matched an active version or had no match.

    Rows that match only superseded versions are dropped. A match with a null id is kept even if it is inactive.
    """
    return joined.where((col(active) == 1) | col(match_id).isNull())
