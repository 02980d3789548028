"""Operators for hierarchies of arbitrary depth, where each ``node`` has at most one ``parent``.

All three operators use pointer doubling: after iteration k a node points to its ancestor 2**k levels up, so a
hierarchy of depth d takes about log2(d) joins without building the transitive closure. Each iteration is
checkpointed to scratch storage, so executor loss recomputes at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least

from crewledger.functions.columns import flag, zero_if_null
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import HotKeys
from crewledger.storage.scratch import IterationCheckpointer


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return the nodes that belong to a cycle, with the cycle's minimum node as ``loop_id``.

    Each iteration prunes leaves and nodes whose path has terminated, until only cycles remain.
    """
    paths = edges.where(col("parent").isNotNull()).select(
        "node", "parent", col("node").alias("loop_id")
    )
    previous_count = None
    checkpointer = IterationCheckpointer()
    while True:
        next_paths = lookup_join(
            _get_parent_nodes(paths),
            _alias_as_parents(paths),
            "parent",
            "inner",
            HotKeys(paths, "parent"),
        ).select(
            "node",
            col("parents_parent").alias("parent"),
            least("loop_id", "parents_loop_id").alias("loop_id"),
            (col("loop_id") != col("parents_loop_id")).alias("unsettled"),
        )
        paths, metrics = checkpointer.advance(
            next_paths, nodes=count("node"), unsettled=count_if("unsettled")
        )
        if metrics["nodes"] in (0, previous_count) and metrics["unsettled"] == 0:
            return paths.select("node", "loop_id")
        previous_count = metrics["nodes"]


def resolve_roots(forest: DataFrame) -> DataFrame:
    """Propagate each root's ``root`` value to its descendants and compute each node's ``depth``.

    ``forest`` must be acyclic and contain every parent as a node. Roots have a null parent and a non-null ``root``,
    and all other nodes the reverse. Pointer doubling runs on parent nodes only; leaves are joined at the end.
    """
    all_nodes = forest.select(
        "node", "parent", "root", flag(col("parent").isNotNull()).alias("depth")
    )
    state = _get_parent_nodes(all_nodes)
    checkpointer = IterationCheckpointer()
    while True:
        state, metrics = checkpointer.advance(
            _jump_pointers(state, state), climbing=count("parent")
        )
        if metrics["climbing"] == 0:
            return _jump_pointers(all_nodes, state).drop("parent")


def compute_subtree_totals(forest: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Replace each node's ``weights`` with their sums over the node and all its descendants.

    ``forest`` must be acyclic. A node with a null or unknown parent is a root. After iteration k the sums cover
    descendants fewer than 2**k levels down, and the next iteration adds the sums of those exactly 2**k levels down.
    """
    state = forest.select("node", "parent", *weights)
    checkpointer = IterationCheckpointer()
    while True:
        descendant_totals = (
            state.where(col("parent").isNotNull())
            .groupBy(col("parent").alias("node"))
            .agg(*[F.sum(weight).alias(f"below_{weight}") for weight in weights])
        )
        totals = [
            (col(weight) + zero_if_null(f"below_{weight}")).alias(weight)
            for weight in weights
        ]
        next_state = (
            state.join(descendant_totals, "node", "left")
            .transform(
                lookup_join,
                _alias_as_parents(state),
                "parent",
                hot=HotKeys(state, "parent"),
            )
            .select("node", col("parents_parent").alias("parent"), *totals)
        )
        state, metrics = checkpointer.advance(next_state, climbing=count("parent"))
        if metrics["climbing"] == 0:
            return state.drop("parent")


def _jump_pointers(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Advance each node's pointer to its parent's parent, propagating ``root`` and accumulating ``depth``."""
    return lookup_join(nodes, _alias_as_parents(ancestors), "parent").select(
        "node",
        col("parents_parent").alias("parent"),
        coalesce("root", "parents_root").alias("root"),
        (col("depth") + zero_if_null("parents_depth")).alias("depth"),
    )


def _get_parent_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have at least one child."""
    return nodes.join(
        nodes.select(col("parent").alias("node")).distinct(), "node", "left_semi"
    )


def _alias_as_parents(nodes: DataFrame) -> DataFrame:
    """Rename ``node`` to ``parent`` and prefix all other columns with ``parents_`` for a self-join."""
    return nodes.toDF(
        *[
            "parent" if column == "node" else f"parents_{column}"
            for column in nodes.columns
        ]
    )
