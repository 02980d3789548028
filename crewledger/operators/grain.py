"""Table grain validation and change detection between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from crewledger.functions.columns import Keys, first_matching_label, key_list


def find_grain_violations(df: DataFrame, keys: Keys) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Null keys are grouped together."""
    counts = df.groupBy(*key_list(keys)).agg(count("*").alias("row_count"))
    return counts.where(col("row_count") > 1)


def find_changed_keys(before: DataFrame, after: DataFrame, keys: Keys) -> DataFrame:
    """Find the keys whose rows differ between two snapshots, compared as multisets over all columns.

    Returns the keys, ``change_type`` (insert, update or delete), ``rows_before`` and ``rows_after``.
    """
    keys = key_list(keys)
    combined = before.withColumn("_after", lit(False)).unionByName(
        after.withColumn("_after", lit(True))
    )
    row_counts = combined.groupBy(*before.columns).agg(
        count_if(~col("_after")).alias("_old"), count_if("_after").alias("_new")
    )
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("_old").alias("rows_before"),
        F.sum("_new").alias("rows_after"),
        bool_or(col("_old") != col("_new")).alias("_changed"),
    )
    change_type = first_matching_label(
        {"insert": col("rows_before") == 0, "delete": col("rows_after") == 0}, "update"
    )
    return key_counts.where("_changed").select(
        *keys, change_type.alias("change_type"), "rows_before", "rows_after"
    )
