"""Point-in-time joins that avoid pairing every row with every version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from crewledger.functions.columns import all_not_null
from crewledger.functions.dates import timestamp_literal, seconds_between
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import preceding_max, build_ordered_groups
from crewledger.operators.sizing import fits_broadcast, shared
from crewledger.operators.skew import HotKeys
from crewledger.storage.scratch import materialize

MAX_PERIODS_PER_ARRAY = 64

# In microseconds since year 1, every timestamp up to year 9999 is below 2 ** 59.
_TIME_BITS = 59


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    row_id: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the latest event for its key at or before its timestamp, adding the event's other columns.

    Both sides have the columns ``key`` and ``time``, and ``row_id`` distinguishes rows that share both.
    Ties between events go to the greatest values. Null keys and timestamps never match. Rows and events
    are unioned into one timeline per key, and the latest event is forward-filled.
    """
    value_cols = [column for column in events.columns if column not in (key, time)]
    deduplicated_events_df = (
        events.where(all_not_null(key, time))
        .groupBy(time, key)
        .agg(F.max(struct(time, *value_cols)).alias("_event"))
    )
    # Events have a null row ID and nulls sort first, so an event precedes rows with the same timestamp.
    return (
        build_ordered_groups(
            rows.unionByName(deduplicated_events_df, allowMissingColumns=True),
            key,
            [time, row_id],
            hot,
        )
        .scan(_in_force=preceding_max("_event"))
        .rows()
        .where(col("_event").isNull())
        .select(
            *rows.columns,
            *[col("_in_force")[column].alias(column) for column in value_cols],
        )
    )


def validity_join(
    rows: DataFrame,
    periods: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    hot: HotKeys | None = None,
    max_listed: int = MAX_PERIODS_PER_ARRAY,
) -> DataFrame:
    """Join each row to the period for its key that covers its timestamp, adding the period's other columns.

    Periods are half-open, ``[start, end)``, and a null end is unbounded. If periods overlap, the latest start takes
    precedence, then the greatest values in column order. A key with up to ``max_listed`` periods has them
    joined to its rows as a single array. Longer histories use a timeline search, with the same result.
    """
    value_cols = [
        column for column in periods.columns if column not in (key, start, end)
    ]
    period_struct = struct(
        col(start).alias("_start"), *value_cols, col(end).alias("_end")
    )
    periods = periods.where(all_not_null(key, start)).select(
        key, period_struct.alias("_period")
    )
    long_history_keys_df = (
        periods.groupBy(key).count().where(col("count") > max_listed).select(key)
    )
    if long_history_keys_df.isEmpty():
        joined_df = _search_period_arrays(rows, periods, key, time, hot)
    else:
        rows = shared(rows)
        long_history_keys_df = shared(long_history_keys_df)
        short_history_df = lookup_join(periods, long_history_keys_df, key, "left_anti")
        long_history_df = lookup_join(periods, long_history_keys_df, key, "left_semi")
        array_probes_df = lookup_join(rows, long_history_keys_df, key, "left_anti", hot)
        timeline_probes_df = lookup_join(
            rows, long_history_keys_df, key, "left_semi", hot
        )
        effective_periods_df = _search_timeline(
            timeline_probes_df.select(time, key).distinct(), long_history_df, key, time
        )
        joined_df = _search_period_arrays(
            array_probes_df, short_history_df, key, time, hot
        )
        joined_df = joined_df.unionByName(
            lookup_join(timeline_probes_df, effective_periods_df, [time, key])
        )
    return joined_df.select(
        *rows.columns, *[col("_period")[column].alias(column) for column in value_cols]
    )


def _covers(period: Column, time: str) -> Column:
    return (period["_start"] <= col(time)) & (
        period["_end"].isNull() | (period["_end"] > col(time))
    )


def _search_period_arrays(
    rows: DataFrame, periods: DataFrame, key: str, time: str, hot: HotKeys | None
) -> DataFrame:
    period_arrays_df = periods.groupBy(key).agg(
        collect_list("_period").alias("_periods")
    )
    latest_period = array_max(
        F.filter("_periods", lambda period: _covers(period, time))
    )
    return (
        lookup_join(rows, period_arrays_df, key, hot=hot)
        .withColumn("_period", latest_period)
        .drop("_periods")
    )


def _search_timeline(
    timestamps_df: DataFrame, periods: DataFrame, key: str, time: str
) -> DataFrame:
    """Match each timestamp to the most recently started period, searching earlier periods only if it has expired."""
    start_events_df = periods.withColumn(time, col("_period._start"))
    latest_started_df = materialize(
        as_of_join(
            timestamps_df.withColumn("_id", lit(0)), start_events_df, key, time, "_id"
        ).drop("_id")
    )
    is_effective = _covers(col("_period"), time)
    unresolved_df = latest_started_df.where(~is_effective).drop("_period")
    return latest_started_df.where(is_effective).unionByName(
        _search_segment_tree(unresolved_df, periods, key, time)
    )


def _search_segment_tree(
    timestamps_df: DataFrame, periods: DataFrame, key: str, time: str
) -> DataFrame:
    """Find covering periods with a segment tree join. Cell c of level l spans microseconds c * 2**l to (c + 1) * 2**l.

    A period is decomposed into at most two cells per level, and each cell keeps only its highest-precedence period.
    A timestamp falls in one cell per level, so the work per period and per timestamp is constant regardless of overlap.
    """
    cell_keys = ["_cell", "_level", key]
    level = explode(sequence(lit(0), lit(_TIME_BITS)))
    probes_df = materialize(
        timestamps_df.withColumn("_at", _to_microseconds(time))
        .withColumn("_level", level)
        .withColumn("_cell", expr("shiftright(_at, _level)"))
        .select(time, *cell_keys)
    )
    start_cell = expr("shiftright(_from - 1, _level) + 1")
    end_cell = expr("shiftright(_to, _level)")
    segments_df = (
        periods.withColumn("_from", _to_microseconds("_period._start"))
        .withColumn(
            "_to", coalesce(_to_microseconds("_period._end"), lit(2**_TIME_BITS))
        )
        .withColumn("_level", level)
        .where(start_cell < end_cell)
        .withColumn(
            "_cell",
            explode(
                array(
                    when(start_cell % 2 == 1, start_cell),
                    when(end_cell % 2 == 1, end_cell - 1),
                )
            ),
        )
        .where(col("_cell").isNotNull())
    )
    if fits_broadcast(probes_df):
        segments_df = segments_df.join(
            probes_df.select(*cell_keys).distinct(), cell_keys, "left_semi"
        )
    latest_period = F.max("_period").alias("_period")
    return (
        lookup_join(
            probes_df,
            segments_df.groupBy(*cell_keys).agg(latest_period),
            cell_keys,
            "inner",
        )
        .groupBy(time, key)
        .agg(latest_period)
    )


def _to_microseconds(time: Column | str) -> Column:
    return (seconds_between(timestamp_literal("0001-01-01"), time) * 1_000_000).cast(
        "long"
    )
