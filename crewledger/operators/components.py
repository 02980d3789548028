"""Edge construction and connected components for undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from crewledger.functions.columns import Keys, all_not_null, key_list
from crewledger.operators.joins import lookup_join
from crewledger.operators.sizing import shared
from crewledger.operators.skew import HotKeys
from crewledger.storage.scratch import IterationCheckpointer, materialize


def build_star_edges(memberships: DataFrame, keys: Keys, node_col: str) -> DataFrame:
    """Build an edge from each node to the minimum node with the same key, returned in column ``anchor``.

    For a key with n nodes, n - 1 edges give the same connectivity as all pairs. Null keys produce no edges.
    """
    keys = key_list(keys)
    members = shared(memberships.where(all_not_null(node_col, *keys)))
    anchors = (
        members.groupBy(*keys)
        .agg(F.min(node_col).alias("anchor"), F.max(node_col).alias("_last"))
        .where(col("anchor") < col("_last"))
        .drop("_last")
    )
    return lookup_join(members, anchors, keys, "inner").where(
        col(node_col) != col("anchor")
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its component's minimum node (``group_id``) and ``group_size``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They never increase the edge count, need only a minimum per node, and converge in a
    logarithmic number of iterations, even on long chains.
    """
    edges = materialize(
        input_edges.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    checkpointer = IterationCheckpointer()
    while True:
        # The large-star step leaves ``high`` unchanged, so hot keys can be detected on the materialized edges.
        next_edges = _small_star(_large_star(edges), HotKeys(edges, "high"))
        edges, metrics = checkpointer.advance(next_edges, moved=count_if("moved"))
        if metrics["moved"] == 0:
            break
    members = edges.select(col("high").alias("node"), col("low").alias("group_id"))
    component_sizes = members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    roots = component_sizes.select(
        col("group_id").alias("node"), "group_id", "group_size"
    )
    return roots.unionByName(lookup_join(members, component_sizes, "group_id", "inner"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, "low").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_unchanged = col("low") == col("smallest")
    return (
        lookup_join(edges, min_neighbours, "high", "inner", hot)
        .select(
            when(is_unchanged, col("high")).otherwise(col("low")).alias("high"),
            col("smallest").alias("low"),
            (col("moved") | ~is_unchanged).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
