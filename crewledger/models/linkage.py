"""Record linkage: identify freelancer IDs that belong to the same person.

A single shared attribute is not enough: different people can have the same name, and relatives or an agency's clients
share accounts and addresses. Two IDs match if they share both a *detail* (a mailbox, bank account or address) and a
*trait* of a different kind (an exact name, fuzzy name or mailbox), and the combined weight meets the threshold. All
names and mailboxes ever recorded in the warehouse, HR or recruiting data are considered.

All IDs that share a trait and detail have the same pairwise match weight. Each combination is therefore scored once
and its IDs are linked with star edges, which finds every match without enumerating all pairs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    log2,
    sort_array,
    when,
    xxhash64,
)

from crewledger.functions.columns import all_matching_labels, zero_if_null
from crewledger.functions.text import spelling_key
from crewledger.networks.identities import (
    with_freelancer_as_holder,
    get_linked_applicants,
    get_identity_attributes,
    shared_records,
    with_holders,
)
from crewledger.operators.components import connected_components, build_star_edges
from crewledger.operators.joins import lookup_join
from crewledger.operators.overlap import join_overlap_values
from crewledger.operators.similarity import generate_deletion_variants
from crewledger.operators.sizing import shared
from crewledger.sources.extract import Extract, Source, open_extract
from crewledger.storage.scratch import materialize

# Match weights, in bits. A detail's weight drops by one bit each time the number of other IDs sharing it doubles.
DETAIL_WEIGHTS = {"mailbox": 9.0, "bank_account": 8.0, "address": 7.0}
TRAIT_WEIGHTS = {"name": 6.0, "similar_name": 4.0, "mailbox": 5.0}

DEFAULT_THRESHOLD = 9.0

_DETAIL = ["detail", "detail_kind"]


def duplicate_person_linkage(
    spark: SparkSession, source: Source, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the freelancer IDs of people registered more than once, with each person's lowest ID as ``person_id``.

    ``registrations`` counts the person's IDs. ``evidence`` lists the attributes this ID shares with the others, and
    ``score`` sums their weights so that the weakest matches can be prioritized for manual review.
    """
    src = open_extract(spark, source)
    attributes = materialize(
        get_identity_attributes(src, [*DETAIL_WEIGHTS, "work_mailbox"]).replace(
            "work_mailbox", "mailbox", "kind"
        )
    )
    details = materialize(
        _shared_details(src, attributes, threshold - max(TRAIT_WEIGHTS.values()))
    )
    candidates = shared(with_holders(src, details))
    matches = (
        join_overlap_values(
            candidates, materialize(_traits(src, attributes, candidates)), _DETAIL
        )
        .withColumn("trait_weight", _lookup_weight(TRAIT_WEIGHTS, "kind"))
        .where(
            (col("kind") != col("detail_kind"))
            & (col("weight") + col("trait_weight") >= threshold)
        )
    )
    edges = materialize(
        build_star_edges(matches, ["value", "kind", *_DETAIL], "freelancer_id")
    )
    clusters = connected_components(edges, "freelancer_id", "anchor").toDF(
        "freelancer_id", "person_id", "registrations"
    )
    return clusters.join(_aggregate_match_evidence(edges), "freelancer_id")


def _shared_details(
    src: Extract, attributes: DataFrame, min_weight: float
) -> DataFrame:
    """Return each freelancer's shared details whose ``weight`` is high enough to match when combined with a trait."""
    max_frequency = 2 ** (max(DETAIL_WEIGHTS.values()) - min_weight) + 1
    records = shared_records(src).select(
        "holder", col("freelancer_id").alias("on_record")
    )
    frequent_holders = (
        records.groupBy("holder").count().where(col("count") > max_frequency)
    )
    frequent_values = (
        lookup_join(attributes, frequent_holders, "holder", "left_semi")
        .select("value", "kind")
        .distinct()
    )
    details = shared(
        shared(lookup_join(attributes, frequent_values, ["value", "kind"], "left_anti"))
        .transform(
            lookup_join,
            lookup_join(records, frequent_holders, "holder", "left_anti"),
            "holder",
        )
        .select(coalesce("on_record", "freelancer_id"), "value", "kind")
        .toDF("freelancer_id", *_DETAIL)
        .distinct()
    )
    weights = (
        details.groupBy(*_DETAIL)
        .agg(
            (
                _lookup_weight(DETAIL_WEIGHTS, "detail_kind") - log2(count("*") - 1)
            ).alias("weight")
        )
        .where(col("weight") >= min_weight)
    )
    return lookup_join(details, weights, _DETAIL, "inner")


def _traits(src: Extract, attributes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the name and mailbox traits of the holders in ``candidates``, with each ``value`` hashed."""
    holders = candidates.select("holder").distinct()
    name_cols = ["holder", "first_name", "last_name"]
    all_names = (
        get_linked_applicants(src)
        .select(*name_cols)
        .union(with_freelancer_as_holder(src["worker_profiles"]).select(*name_cols))
        .union(with_freelancer_as_holder(src["hr_workers"]).select(*name_cols))
    )
    # Sort the name parts so that swapped first and last names still match.
    parts = sort_array(array(spelling_key("first_name"), spelling_key("last_name")))
    names = materialize(
        lookup_join(shared(all_names), holders, "holder", "inner").select(
            "holder", parts.alias("parts")
        )
    )
    names = names.withColumn("name", concat(col("parts")[0], lit(" "), col("parts")[1]))
    # Two names are a fuzzy match if deleting at most one character from each makes them equal.
    kinds = array_compact(
        array(lit("similar_name"), when(col("position") == 0, "name"))
    )
    variants = generate_deletion_variants(names, "holder", "name").select(
        "holder", explode(kinds), "variant"
    )
    mailboxes = lookup_join(
        attributes.where(col("kind") == "mailbox"), holders, "holder", "left_semi"
    )
    return (
        mailboxes.select("holder", "kind", xxhash64("value").alias("value"))
        .union(variants)
        .distinct()
    )


def _lookup_weight(weights: Mapping[str, float], kind_col: str) -> Column:
    return create_map(*[lit(item) for entry in weights.items() for item in entry])[
        col(kind_col)
    ]


def _aggregate_match_evidence(edges: DataFrame) -> DataFrame:
    """Aggregate ``evidence`` and ``score`` per linked ID, counting each attribute kind once at its maximum weight."""
    endpoints = edges.replace("similar_name", "name", "kind").withColumn(
        "freelancer_id", explode(array("freelancer_id", "anchor"))
    )
    kinds = ["name", *DETAIL_WEIGHTS]

    def get_max_weight(kind: str) -> Column:
        detail_weight = when(col("detail_kind") == kind, col("weight"))
        return F.max(
            coalesce(detail_weight, when(col("kind") == kind, col("trait_weight")))
        )

    return endpoints.groupBy("freelancer_id").agg(
        all_matching_labels(
            {kind: get_max_weight(kind).isNotNull() for kind in kinds}
        ).alias("evidence"),
        sum(zero_if_null(get_max_weight(kind)) for kind in kinds).alias("score"),
    )
