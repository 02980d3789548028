"""Overlap detection between group members that reference shared sets of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from crewledger.functions.columns import Keys, key_list
from crewledger.operators.joins import fanout_join, lookup_join
from crewledger.operators.sizing import shared
from crewledger.storage.scratch import materialize


def join_overlap_values(
    members_df: DataFrame, values_df: DataFrame, group_keys: Keys
) -> DataFrame:
    """Join ``members_df`` on ``holder`` to only as many values as are needed to detect every overlap in a group.

    ``values_df`` is a stored table of distinct ``holder``, ``kind`` and ``value``. Two members of a group get a row
    with the same kind and value if and only if their holders share a value of that kind.

    A plain join would fan out every value of a holder to each of its members. To avoid this, a group's largest holder
    contributes only the values it shares with the other holders, plus one per kind so that its own members match.
    """
    group_keys = key_list(group_keys)
    value_cols = ["kind", "value"]
    kind_stats_df = values_df.groupBy("holder", "kind").agg(
        F.min("value").alias("value"), count("*").alias("_size")
    )
    holder_sizes_df = kind_stats_df.groupBy("holder").agg(F.sum("_size").alias("_size"))
    sized_members_df = materialize(
        lookup_join(members_df, holder_sizes_df, "holder", "inner")
    )
    largest_holders_df = materialize(
        sized_members_df.groupBy(*group_keys).agg(
            F.max(struct("_size", "holder"))["holder"].alias("holder")
        )
    )

    other_members_df = shared(
        lookup_join(
            sized_members_df, largest_holders_df, [*group_keys, "holder"], "left_anti"
        )
    )
    expanded_df = materialize(
        fanout_join(other_members_df, values_df, "holder", "inner")
    )
    probes_df = shared(
        lookup_join(
            expanded_df.select(*group_keys, *value_cols),
            largest_holders_df,
            group_keys,
            "inner",
        )
    )
    overlap_df = (
        lookup_join(probes_df, values_df, ["holder", *value_cols], "left_semi")
        .unionByName(
            lookup_join(
                largest_holders_df, kind_stats_df.drop("_size"), "holder", "inner"
            )
        )
        .distinct()
    )
    return expanded_df.unionByName(
        fanout_join(
            sized_members_df, shared(overlap_df), [*group_keys, "holder"], "inner"
        )
    ).drop("_size")
