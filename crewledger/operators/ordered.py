"""Skew-aware ordered window functions for groups that may be too large for one task.

A window sends all rows of a key to one task. Here the rows of hot keys are range-partitioned into consecutive
slices instead. Each slice gets its own window, and cross-slice state, such as the preceding row or the running
sum, comes from a summary with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from crewledger.functions.columns import Keys, all_of, key_list, zero_if_null
from crewledger.operators.sizing import shared, get_shuffle_partitions
from crewledger.operators.skew import HotKeys
from crewledger.storage.scratch import materialize

_SLICE = "_slice"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be computed per slice.

    ``within`` is the plain window function. ``summary`` aggregates a slice, given its sort key.
    ``carry`` derives each slice's carry-over value from the summaries, and ``combine`` merges it with ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: Column | str) -> Scan:
    """Return a scan for the previous row's columns as a struct; null for the first row of a group."""
    row_struct = struct(*columns)
    return Scan(
        within=lambda window: lag(row_struct).over(window),
        summary=lambda sort_key: max_by(row_struct, sort_key),
        carry=lambda summary, summary_window: lag(summary).over(summary_window),
        combine=coalesce,
    )


def lead_struct(*columns: Column | str) -> Scan:
    """Return a scan for the next row's columns as a struct; null for the last row of a group."""
    row_struct = struct(*columns)
    return Scan(
        within=lambda window: lead(row_struct).over(window),
        summary=lambda sort_key: min_by(row_struct, sort_key),
        carry=lambda summary, summary_window: lead(summary).over(summary_window),
        combine=coalesce,
    )


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, summary_window: F.sum(summary).over(
            summary_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda within, carry: within + zero_if_null(carry),
    )


def position() -> Scan:
    """Return a scan for the 1-based row number within a group."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> Scan:
    """Return a scan for the sum over the whole group."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, summary_window: F.sum(summary).over(
            summary_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, carry: carry,
    )


def preceding_max(value: Column | str) -> Scan:
    """Return a scan for the maximum over all preceding rows; null if none of them has a value."""
    return Scan(
        within=lambda window: F.max(value).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, summary_window: F.max(summary).over(
            summary_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=greatest,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first). Create with ``build_ordered_groups``."""

    keys: list[str]
    order: list[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    slices_are_partitions: bool = False

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        non_hot_df = self._with_windows(self.ordinary, self.keys, scans)
        sliced_df = None if self.sliced is None else self._scan_slices(scans)
        return replace(
            self, ordinary=non_hot_df, sliced=sliced_df, slices_are_partitions=True
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, so that the next scan treats the remaining rows as adjacent."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def _with_windows(
        self, rows: DataFrame, keys: list[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        sliced_df = self.sliced
        slice_keys = [*self.keys, _SLICE]
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(
                *[
                    scan.summary(struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                ]
            )
            .select(
                *[col(key).alias(f"_carried_{key}") for key in slice_keys],
                *[
                    scan.carry(col(name), summary_window).alias(f"_carried_{name}")
                    for name, scan in scans.items()
                ],
            )
        )
        if not self.slices_are_partitions:
            # Hash partitioning would put several slices into some partitions and leave others empty.
            sliced_df = sliced_df.repartitionById(
                get_shuffle_partitions(sliced_df), _SLICE
            )
        join_condition = all_of(
            col(key).eqNullSafe(col(f"_carried_{key}")) for key in slice_keys
        )
        return (
            self._with_windows(sliced_df, slice_keys, scans)
            # Safe to broadcast: the summary row count is bounded by hot keys plus shuffle partitions.
            .join(broadcast(carry_df), join_condition)
            .withColumns(
                {
                    name: scan.combine(col(name), col(f"_carried_{name}"))
                    for name, scan in scans.items()
                }
            )
            .drop(*carry_df.columns)
        )


def build_ordered_groups(
    rows: DataFrame, keys: Keys, order: Keys, hot: HotKeys | None = None
) -> OrderedGroups:
    """Prepare rows for ordered scans. The ``order`` values must be unique within each group.

    Pass ``hot`` when hot keys can be detected from a stored table. Otherwise large input is materialized and sampled.
    """
    keys, order = key_list(keys), key_list(order)
    if hot is None:
        rows = shared(rows)
        hot = HotKeys(rows, keys)
    if not hot:
        return OrderedGroups(keys, order, rows)
    hot_df, non_hot_df = hot.split(rows, keys)
    # Range boundaries are sampled. Materialize the slices to keep them stable across downstream reads and retries.
    sliced_df = hot_df.repartitionByRange(get_shuffle_partitions(rows), *keys, *order)
    return OrderedGroups(
        keys,
        order,
        non_hot_df,
        materialize(sliced_df.withColumn(_SLICE, spark_partition_id())),
    )


def describe_values(
    rows: DataFrame, keys: Keys, value: str, **counted: Column
) -> DataFrame:
    """Compute exact per-key statistics of a numeric column, using a histogram instead of collecting the values.

    In the output, ``rows`` counts all rows, ``values`` counts non-null values, and each entry of ``counted`` counts
    the rows matching its condition. ``mean``, ``median`` and ``greatest`` ignore nulls. ``low`` and ``high`` are the
    lower and upper medians in the column's original type, for exact comparisons.
    """
    keys, value_col = key_list(keys), col(value)
    counts = {"rows": F.count("*"), "values": F.count(value)} | {
        name: count_if(c) for name, c in counted.items()
    }
    histogram_df = rows.groupBy(*keys, value).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    is_median = (2 * col("_upto") >= col("_all")) & (
        2 * (col("_upto") - col("values")) <= col("_all")
    )
    median_low = F.min(when(is_median, value_col))
    median_high = F.max(when(is_median, value_col))
    return (
        build_ordered_groups(histogram_df, keys, value)
        .scan(_upto=running_sum("values"), _all=group_sum("values"))
        .rows()
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            try_divide(
                F.sum(value_col.cast("double") * col("values")), F.sum("values")
            ).alias("mean"),
            ((median_low + median_high).cast("double") / 2).alias("median"),
            F.max(value_col).alias("greatest"),
            median_low.alias("low"),
            median_high.alias("high"),
        )
    )
