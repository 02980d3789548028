"""Joins, windows and sorts match plain Spark and keep partitions balanced when one key holds a third of the rows."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from crewledger.operators import ordered
from crewledger.operators.joins import fanout_join, lookup_join
from crewledger.operators.ranking import sort_globally
from crewledger.operators.skew import HotKeys
from tests.support import assert_same_rows, rows_of

NUM_PARTITIONS = 24


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with many shuffle partitions and no broadcast joins or AQE, which would mask skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END")
    value = expr("nullif(pmod(hash(id), 50), 0)")
    return cluster.range(9000, numPartitions=4).select(
        key.alias("key"), "id", value.alias("value")
    )


@pytest.fixture(scope="module")
def few_per_key(cluster):
    return cluster.range(450).selectExpr("nullif(id % 400, 0) AS key", "id AS other_id")


def largest_partition_share(df):
    sizes = [size for _, size in rows_of(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_only_frequent_keys_in_large_tables_are_hot(spark, skewed):
    hot_df, _ = HotKeys(skewed, "key").split(skewed, "key")
    assert set(rows_of(hot_df, "key")) == {(7,), (None,)}
    assert not HotKeys(skewed, "id")
    assert not HotKeys(spark.range(1000).select(lit(7).alias("key")), "key")


def test_salting_is_deterministic(skewed):
    def collect_salted_rows():
        return rows_of(HotKeys(skewed, "key").scatter(skewed, "key", "salt"))

    assert collect_salted_rows() == collect_salted_rows()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, few_per_key, how):
    assert_same_rows(
        lookup_join(skewed, few_per_key, "key", how),
        skewed.join(few_per_key, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fanout_join_matches_plain_join_with_skew_on_both_sides(skewed, how):
    left_df = skewed.where("id < 200")
    right_df = skewed.where("id >= 8900").selectExpr("key", "id AS other_id")
    assert_same_rows(
        fanout_join(left_df, right_df, "key", how), left_df.join(right_df, "key", how)
    )


def test_joins_balance_partitions_with_hot_key_on_either_side(skewed, few_per_key):
    assert largest_partition_share(skewed.join(few_per_key, "key", "left")) > 0.3
    assert (
        largest_partition_share(lookup_join(skewed, few_per_key, "key"))
        < 3 / NUM_PARTITIONS
    )
    assert (
        largest_partition_share(fanout_join(few_per_key, skewed, "key"))
        < 3 / NUM_PARTITIONS
    )


def test_ordered_scans_match_window_functions_and_balance_partitions(skewed):
    scanned = ordered.build_ordered_groups(skewed, "key", ["value", "id"]).scan(
        before=ordered.lag_struct("id"),
        after=ordered.lead_struct("id"),
        place=ordered.position(),
        so_far=ordered.running_sum("id"),
        overall=ordered.group_sum("id"),
        record=ordered.preceding_max("id"),
    )
    result_df = scanned.rows().withColumns(
        {"before": col("before.id"), "after": col("after.id")}
    )
    window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = skewed.select(
        "*",
        lag("id").over(window).alias("before"),
        lead("id").over(window).alias("after"),
        row_number().over(window).cast("long").alias("place"),
        F.sum("id").over(window).alias("so_far"),
        F.sum("id").over(Window.partitionBy("key")).alias("overall"),
        F.max("id")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("record"),
    )
    assert_same_rows(result_df, expected_df)
    assert largest_partition_share(result_df.where("place > 0")) < 3 / NUM_PARTITIONS


def test_histogram_statistics_are_exact(skewed):
    values_by_key = defaultdict(list)
    for key, value in rows_of(skewed, "key", "value"):
        values_by_key[key].append(value)
    stats = rows_of(
        ordered.describe_values(skewed, "key", "value"), "key", "rows", "mean", "median"
    )

    assert len(stats) == len(values_by_key)
    for key, row_count, mean, median in stats:
        non_null_values = [value for value in values_by_key[key] if value is not None]
        assert (row_count, median) == (
            len(values_by_key[key]),
            statistics.median(non_null_values),
        )
        assert mean == pytest.approx(statistics.mean(non_null_values))


def test_global_sort_balances_partitions_with_hot_key(skewed):
    sorted_df = sort_globally(skewed, "key")
    keys = sorted_df.toArrow()["key"].to_pylist()
    assert keys == sorted(keys, key=lambda key: (key is not None, key))
    assert largest_partition_share(sorted_df) < 3 / NUM_PARTITIONS
