"""Top-N selection per key and global sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number, spark_partition_id

from crewledger.functions.columns import Keys, key_list
from crewledger.operators.sizing import shared


def top_per_key(
    rows: DataFrame, keys: Keys, order: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in column ``rank``.

    Spark also applies the row number limit before the shuffle (a partial window group limit), so each
    input partition emits at most ``count`` rows per key, regardless of skew. This holds for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which defaults to 1,000.
    """
    window = Window.partitionBy(*key_list(keys)).orderBy(*order)
    return rows.withColumn(rank, row_number().over(window)).where(col(rank) <= count)


def latest_per_key(rows: DataFrame, keys: Keys, order: Keys) -> DataFrame:
    """Return the row with the highest ``order`` values per key. Nulls rank lowest, and null keys form a group.

    End ``order`` with a unique column, or tie-breaking is nondeterministic.
    """
    descending_order = [desc_nulls_last(column) for column in key_list(order)]
    return top_per_key(rows, keys, descending_order, 1, "_rank").drop("_rank")


def sort_globally(rows: DataFrame, keys: Keys) -> DataFrame:
    """Sort a whole table, nulls first. Equal keys may span output files, so a hot key does not overload one task.

    Spark reads the input once to sample range boundaries and again to sort it, so large input is materialized first.
    """
    tagged_df = shared(rows).withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*key_list(keys), "_origin").drop("_origin")
