"""Compare sketch-based approximations with exact results."""

from __future__ import annotations

from math import ceil, floor

import pytest

from crewledger.reports.estimates import (
    approx_active_freelancers,
    approx_heavy_accounts,
    approx_payment_time_quantiles,
)
from tests.support import (
    run_reference_sql,
    with_sequential_ids,
    rows_of,
    get_sample_data_path,
)


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy):
    return messy if request.param == "messy" else get_sample_data_path("sf0.1")


def test_approx_distinct_freelancer_counts_are_within_five_percent(spark, folder):
    exact_rows = rows_of(run_reference_sql("exact_active_freelancers", folder))
    for actual, expected in zip(
        rows_of(approx_active_freelancers(spark, folder)), exact_rows, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact_rows = rows_of(run_reference_sql("sorted_payment_days", folder))
    for actual, (*key, days) in zip(
        rows_of(approx_payment_time_quantiles(spark, folder)), exact_rows, strict=True
    ):
        count = len(days)
        assert actual[:3] == (*key, count)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = max(1, floor((quantile - 0.01) * count))
            max_rank = min(count, ceil((quantile + 0.01) * count))
            assert days[min_rank - 1] <= estimate <= days[max_rank - 1]


def assert_heavy_accounts_are_found(spark, source_dir):
    exact = {
        (log, account): counts
        for log, account, *counts in rows_of(
            run_reference_sql("log_rows_per_account", source_dir)
        )
    }
    actual = {
        (log, account): counts
        for log, account, *counts in rows_of(approx_heavy_accounts(spark, source_dir))
    }

    assert actual and actual.keys() >= {
        key for key, (count, total) in exact.items() if 100 * count >= total
    }
    for key, (estimate, log_rows) in actual.items():
        count, total = exact[key]
        assert (
            log_rows == total
            and 200 * count >= total
            and 200 * abs(estimate - count) <= total
        )


def test_detects_heavy_hitters_and_excludes_low_volume_accounts(spark, folder):
    assert_heavy_accounts_are_found(spark, folder)


def test_detects_account_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, source
):
    log = [
        {"log_name": "timesheets", "freelancer_id": i if i % 100 else -1}
        for i in range(60_000)
    ]
    assert_heavy_accounts_are_found(
        spark, source(portal_log=with_sequential_ids("log_id", *log))
    )
