"""Tests for freelancer segmentation, checked with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from crewledger import Extract
from crewledger.models.segments import USAGE_LOGS, freelancer_segments
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    with_sequential_ids,
    rows_of,
    get_sample_data_path,
)


def test_segments_are_compact_and_most_points_are_assigned_to_nearest_centroid(spark):
    result_pdf = freelancer_segments(spark, get_sample_data_path("sf0.01")).toPandas()
    points = np.log1p(result_pdf[USAGE_LOGS].to_numpy())
    segments = result_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert result_pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_usage_counts_are_exact_and_segments_are_independent_of_partitioning(
    spark, at_scale, messy
):
    result_df = freelancer_segments(spark, messy)
    assert_same_rows(
        result_df.drop("segment", "distance"), run_reference_sql("portal_usage", messy)
    )

    repartitioned_src = Extract(
        at_scale,
        portal_log=Extract(at_scale, messy)["portal_log"].repartition(7, "log_id"),
    )
    assert_same_rows(freelancer_segments(at_scale, repartitioned_src), result_df)


def test_few_distinct_points_each_get_their_own_segment(spark, source):
    entries = [(1, "timesheets"), (2, "timesheets"), (3, "terms"), (None, "invoices")]
    log_rows = with_sequential_ids(
        "log_id",
        *[{"freelancer_id": person, "log_name": name} for person, name in entries],
    )
    result_df = freelancer_segments(spark, source(portal_log=log_rows))
    assert rows_of(result_df, "freelancer_id", "segment", "distance") == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 0, 0),
    ]
