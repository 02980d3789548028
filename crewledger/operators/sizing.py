"""Size estimates from Spark's plan statistics, used only to choose between plans that return the same rows.

Sizes are compared with ``spark.sql.autoBroadcastJoinThreshold``: data that is small enough to broadcast needs no
skew handling, regardless of its key distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewledger.storage.scratch import materialize

# The size that Spark reports for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the stored size of the largest source table of ``df``, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_large(df: DataFrame) -> bool:
    return estimate_input_bytes(df) > get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    if df.isStreaming:
        return False
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= get_broadcast_threshold(df)


def shared(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame if it reads from large tables; otherwise leave it to be recomputed."""
    return materialize(df) if is_large(df) else df
