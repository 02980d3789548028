"""Freelancer segmentation by portal usage, such as dormant, onboarding and regular accounts."""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from crewledger.operators.joins import lookup_join
from crewledger.plans.portal import is_log_type
from crewledger.sources.extract import Source, open_extract
from crewledger.storage.scratch import materialize, materialize_with_metrics

USAGE_LOGS = ["timesheets", "invoices", "documents", "notifications"]

POINTS_PER_TASK = 200_000
MAX_ATTEMPTS = 10


def freelancer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Return each freelancer's ``USAGE_LOGS`` entry counts, ``segment`` and ``distance`` to the segment centroid.

    Counts are log-transformed. Many freelancers share the same four counts, so k-means runs on the distinct
    points weighted by freelancer count, which keeps iterations cheap at any data volume.
    """
    is_usage_log = col("log_name").isin(USAGE_LOGS)
    usage = materialize(
        open_extract(spark, source)["portal_log"]
        .where(col("freelancer_id").isNotNull())
        # Other log types only contribute the freelancer id, so null their columns to deduplicate before the shuffle.
        .select(
            "freelancer_id",
            *[
                when(is_usage_log, col(name)).alias(name)
                for name in ("log_name", "log_id")
            ],
        )
        .distinct()
        .groupBy("freelancer_id")
        .agg(*[count_if(is_log_type(name)).alias(name) for name in USAGE_LOGS])
    )
    points = _assign_segments(
        usage.groupBy(*USAGE_LOGS).agg(count("*").alias("people")), segments
    )
    centroids = points.groupBy("segment").agg(
        *[
            (F.sum(log1p(name) * col("people")) / F.sum("people")).alias(
                f"centre_{name}"
            )
            for name in USAGE_LOGS
        ]
    )
    distance = sqrt(
        sum((log1p(name) - col(f"centre_{name}")) ** 2 for name in USAGE_LOGS)
    )
    # Safe to broadcast: there is one centroid per segment regardless of data volume.
    assignments = points.join(broadcast(centroids), "segment").select(
        *USAGE_LOGS, "segment", distance.alias("distance")
    )
    return lookup_join(usage, assignments, USAGE_LOGS).select(
        *usage.columns, "segment", "distance"
    )


def _assign_segments(points: DataFrame, segments: int) -> DataFrame:
    """Assign a ``segment`` to each distinct point, ensuring that no segment is empty."""
    points, metrics = materialize_with_metrics(points, count=count("*"))
    if metrics["count"] <= segments:
        sorted_points = points.agg(
            sort_array(collect_list(struct(*points.columns))).alias("points")
        )
        return sorted_points.select(
            posexplode("points").alias("segment", "point")
        ).select("point.*", "segment")
    # Centroid initialization samples by row position, so partitioning and sort order must be deterministic.
    partitioned = points.repartition(
        ceil(metrics["count"] / POINTS_PER_TASK), *USAGE_LOGS
    ).sortWithinPartitions(*USAGE_LOGS)
    partitioned = partitioned.withColumn(
        "features", array_to_vector(array(*map(log1p, USAGE_LOGS)))
    )
    for seed in range(MAX_ATTEMPTS):
        model = KMeans(
            k=segments,
            weightCol="people",
            predictionCol="segment",
            maxIter=100,
            tol=5e-3,
            seed=seed,
        )
        model = model.fit(partitioned)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return model.transform(partitioned).drop("features")
    raise RuntimeError(
        f"k-means left a segment empty in each of {MAX_ATTEMPTS} attempts"
    )
