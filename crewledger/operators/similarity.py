"""Fuzzy matching within edit distance 1, as an equi-join whose size is linear in the length of the strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lag,
    length,
    lit,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
)

from crewledger.functions.columns import flag, zero_if_null

# A signature is a (variant, slot) pair. Slot i > 0 holds the string with its i-th character deleted, which matches
# a substitution at that position. These two slots hold the unmodified candidate and its single-character deletions.
_WHOLE, _SHORTENED = 0, -1


def match_within_one_edit(
    probes_df: DataFrame,
    candidates_df: DataFrame,
    blocking_key: str,
    text_col: str,
    id_col: str,
) -> DataFrame:
    """For each distinct ``blocking_key`` and ``text_col`` in ``probes_df``, summarize the block's matches within one edit.

    An edit inserts, deletes or substitutes one character. Returns the number of matching ``candidates``, the minimum
    ``distance`` (0 or 1), and the smallest ``id_col`` value among the candidates at that distance.

    Candidates are aggregated per signature before the join, so pairs are never enumerated, even when a block has
    millions of similar strings. A candidate at distance 1 shares exactly one signature with the probe, and an
    exact match of length n shares n + 1.
    """
    position = col("position")
    starts_run = col("starts_run")
    signature_cols = ["variant", blocking_key, "_slot"]
    candidate_signatures_df = (
        generate_deletion_variants(
            candidates_df,
            blocking_key,
            text_col,
            _count=count("*"),
            _choice=F.min(id_col),
        )
        .transform(_explode_slots, when(starts_run, _SHORTENED))
        .groupBy(*signature_cols)
        .agg(F.sum("_count").alias("_count"), F.min("_choice").alias("_choice"))
    )
    probe_signatures_df = _explode_slots(
        generate_deletion_variants(probes_df, blocking_key, text_col),
        when(position == 0, _SHORTENED).when(starts_run, _WHOLE),
    )
    is_exact = (position == 0) & (col("_slot") == _WHOLE)
    exact_match_count = zero_if_null(F.max(when(is_exact, col("_count"))))
    # Only strings that differ by at most one character share a signature, so this join has no hot keys.
    # Spark's size estimates ignore the explode, so force a sort-merge join to prevent a broadcast.
    return (
        probe_signatures_df.join(
            candidate_signatures_df.hint("merge"), signature_cols, "left"
        )
        .where(is_exact | col("_count").isNotNull())
        .groupBy(blocking_key, "text_id")
        .agg(
            F.max(text_col).alias(text_col),
            (F.sum("_count") - exact_match_count * length(F.max(text_col))).alias(
                "candidates"
            ),
            flag(exact_match_count == 0).alias("distance"),
            coalesce(F.min(when(is_exact, col("_choice"))), F.min("_choice")).alias(
                id_col
            ),
        )
        .where(col("candidates") > 0)
        .drop("text_id")
    )


def generate_deletion_variants(
    df: DataFrame, key: str, text_col: str, **aggregates: Column
) -> DataFrame:
    """For each distinct ``key`` and string, generate a 64-bit ``variant`` hash for the deletion at each ``position``.

    Position 0 deletes nothing and is the only row with the string itself. Every row has the string's ``text_id`` and
    ``aggregates``. Deletions within a run of repeated characters are equivalent, and ``starts_run`` marks the first.

    A variant is the XOR of the hashes of all (character, position) pairs. A deletion shifts the later characters
    left by one position, so a single cumulative XOR yields all variants without building the strings.
    """
    position = col("position")
    character = col("_character")
    characters = array_remove(split(text_col, ""), "")

    def hash_text(start_position: int) -> Column:
        hashes = transform(
            characters, lambda char, index: xxhash64(char, index + start_position)
        )
        return F.aggregate(
            hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    char_hash, shifted_hash = (
        zero_if_null(when(position > 0, xxhash64(character, position - shift)))
        for shift in (0, 1)
    )
    text_window = Window.partitionBy(key, "text_id").orderBy(position)
    prefix_correction = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
        text_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    deletion_hash = (
        col("_all_moved_up").bitwiseXOR(prefix_correction).bitwiseXOR(char_hash)
    )
    return (
        df.where(col(text_col).isNotNull())
        .groupBy(key, xxhash64(text_col).alias("text_id"))
        .agg(
            F.min(text_col).alias(text_col),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .withColumns({"_all_in_place": hash_text(1), "_all_moved_up": hash_text(0)})
        .select(
            "*",
            posexplode(array_prepend(characters, col(text_col))).alias(
                "position", "_character"
            ),
        )
        .select(
            key,
            "text_id",
            *aggregates,
            position,
            when(position == 0, character).alias(text_col),
            when(position == 0, col("_all_in_place"))
            .otherwise(deletion_hash)
            .alias("variant"),
            (
                (position == 1)
                | ((position > 1) & (character != lag(character).over(text_window)))
            ).alias("starts_run"),
        )
    )


def _explode_slots(variants: DataFrame, second_slot: Column) -> DataFrame:
    return variants.withColumn("_slot", explode(array("position", second_slot))).where(
        col("_slot").isNotNull()
    )
