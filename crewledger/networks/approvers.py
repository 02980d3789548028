"""The approver hierarchy from HR data, which is not a strict tree: it contains cycles and unknown approvers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, nullif, struct, when

from crewledger.functions.columns import zero_if_null
from crewledger.operators.hierarchy import (
    resolve_roots,
    find_cycles,
    compute_subtree_totals,
)
from crewledger.operators.joins import lookup_join, with_match_flag
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import count_submitted_invoices
from crewledger.sources.extract import Extract, Source, open_extract
from crewledger.storage.scratch import materialize


def build_approver_edges(src: Extract) -> DataFrame:
    """Return one edge per person (``node``) to their approver (``parent``), using the minimum id if HR lists several."""
    return (
        src["hr_workers"]
        .where(col("freelancer_id").isNotNull())
        .groupBy(col("freelancer_id").alias("node"))
        .agg(F.min("approver_id").alias("parent"))
    )


def approver_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the terminal node and depth of each person's approver chain.

    ``ending`` is ``top`` if the terminal node has no approver, or ``unknown_approver`` if its approver is missing
    from HR data. Otherwise it is ``in_loop`` or ``below_loop``, and ``end_id`` is the minimum id in the cycle.
    """
    src = open_extract(spark, source)
    edges = materialize(build_approver_edges(src))
    known_ids = edges.select(col("node").alias("parent"))
    terminal_type = (
        when(col("loop_id").isNotNull(), "in_loop")
        .when(col("parent").isNull(), "top")
        .when(~col("parent_is_known"), "unknown_approver")
    )
    root_struct = struct(
        terminal_type.alias("ending"), coalesce("loop_id", "node").alias("end_id")
    )
    forest = materialize(
        with_match_flag(edges, known_ids, "parent", "parent_is_known")
        .join(find_cycles(edges), "node", "left")
        .select(
            "node",
            when(terminal_type.isNull(), col("parent")).alias("parent"),
            when(terminal_type.isNotNull(), root_struct).alias("root"),
        )
    )
    is_below_cycle = (col("root.ending") == "in_loop") & (col("depth") > 0)
    return resolve_roots(forest).select(
        col("node").alias("freelancer_id"),
        when(is_below_cycle, "below_loop")
        .otherwise(col("root.ending"))
        .alias("ending"),
        "root.end_id",
        "depth",
    )


def approver_team_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up headcount and submitted invoice counts over each approver's direct and indirect reports.

    A cycle member's team includes the other members and all descendants of the cycle. Approvers are excluded
    from their own team totals.
    """
    src = open_extract(spark, source)
    invoice_counts = count_submitted_invoices(src).withColumnRenamed(
        "freelancer_id", "node"
    )
    workers = shared(
        build_approver_edges(src)
        .join(invoice_counts, "node", "left")
        .select(
            "node",
            nullif("parent", "node").alias("parent"),
            zero_if_null("invoices_sent").alias("own_invoices"),
        )
    )
    direct_totals = workers.groupBy(col("parent").alias("node")).agg(
        count("*").alias("direct_reports"),
        F.sum("own_invoices").alias("direct_invoices"),
    )
    # Iterate over approvers only, with their direct reports pre-aggregated.
    approvers = materialize(workers.join(direct_totals, "node"))
    approvers = approvers.join(find_cycles(approvers), "node", "left")
    forest = approvers.select(
        "node",
        when(col("loop_id").isNull(), col("parent")).alias("parent"),
        col("direct_reports").alias("size"),
        col("direct_invoices").alias("invoices"),
    )
    teams = shared(
        approvers.join(compute_subtree_totals(forest, ["size", "invoices"]), "node")
    )
    cycle_totals = teams.groupBy("loop_id").agg(
        F.sum("size").alias("loop_size"), F.sum("invoices").alias("loop_invoices")
    )
    return lookup_join(teams, cycle_totals, "loop_id").select(
        col("node").alias("approver_id"),
        "direct_reports",
        coalesce(col("loop_size") - 1, "size").alias("team_size"),
        coalesce(col("loop_invoices") - col("own_invoices"), "invoices").alias(
            "team_invoices"
        ),
    )
