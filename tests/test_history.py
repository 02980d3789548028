"""Test history merges with late-arriving batches, replayed batches and interrupted runs."""

from __future__ import annotations

from datetime import datetime

import pytest

from crewledger import Extract, Store
from crewledger.catalog import JOBS
from crewledger.jobs import history
from tests.support import (
    assert_matches_reference_sql,
    interrupted,
    with_sequential_ids,
    rows_of,
)


@pytest.mark.parametrize("name", ["erp_history_merge", "profile_history_merge"])
def test_merge_resumes_after_interruption_and_rerun_is_noop(spark, messy, output, name):
    with interrupted("commit", lambda store: store.version == 1):
        JOBS[name](spark, messy, output, batches=4)
    assert_matches_reference_sql(
        JOBS[name](spark, messy, output, batches=1), name, messy
    )

    version = Store(spark, output).version
    JOBS[name](spark, messy, output)
    assert Store(spark, output).version == version


def test_erp_merge_handles_overlapping_replayed_and_out_of_order_batches(
    spark, messy, output
):
    store = Store(spark, output)
    versions_df = Extract(spark, messy)["erp_invoices"]
    for batch_filter in (
        "history_key >= 300",
        "history_key < 400",
        "history_key >= 300",
    ):
        history.merge_erp_versions(store, versions_df.where(batch_filter))

    assert_matches_reference_sql(
        store.read(history.ERP_HISTORY).select(*history.ERP_TIMELINE),
        "erp_history_merge",
        messy,
    )
    assert rows_of(store.read(history.ERP_QUARANTINE)) == rows_of(
        versions_df.where("invoice_id IS NULL")
    )


@pytest.mark.parametrize("session", ["spark", "at_scale"])
@pytest.mark.parametrize(
    ("merge", "table", "merged", "columns"),
    [
        (
            history.merge_erp_versions,
            "erp_invoices",
            history.ERP_HISTORY,
            ("history_key", "invoice_id", "valid_from"),
        ),
        (
            history.merge_profile_versions,
            "worker_profiles",
            history.WORKER_DIMENSION,
            ("system_key", "freelancer_id", "active_start_time"),
        ),
    ],
)
def test_only_keys_with_a_new_version_are_rewritten(
    request, source, output, session, merge, table, merged, columns
):
    spark, (version_col, key_col, _) = request.getfixturevalue(session), columns
    rows = [
        dict(zip(columns, row))
        for row in [(1, 7, "2022-01-01"), (2, 8, "2022-01-01"), (3, 8, "2023-01-01")]
    ]
    store = Store(spark, output)
    versions_df = Extract(spark, source(**{table: rows}))[table]
    merge(store, versions_df.where(f"{version_col} <= 2"))
    merge(store, versions_df)
    data_dirs = store.folders(merged)
    assert set(rows_of(spark.read.parquet(data_dirs[-1]), key_col)) == {(8,)}
    assert set(rows_of(store.read(merged), key_col)) == {(7,), (8,)}

    merge(store, versions_df)
    assert store.folders(merged) == data_dirs


def test_late_arriving_profile_version_splits_existing_period(spark, source, output):
    def make_version(year, business_unit):
        return {
            "freelancer_id": 1,
            "active_start_time": year and f"{year}-01-01",
            "business_unit": business_unit,
        }

    def read_periods():
        dimension_df = store.read(history.WORKER_DIMENSION)
        return rows_of(
            dimension_df,
            "valid_from",
            "valid_to",
            "business_unit",
            "versions",
            "is_current",
        )

    rows = with_sequential_ids(
        "system_key",
        make_version(2022, "A"),
        make_version(2024, "A"),
        make_version(2023, None),
        make_version(None, "B"),
    )
    store = Store(spark, output)
    versions_df = Extract(spark, source(worker_profiles=rows))["worker_profiles"]
    history.merge_profile_versions(store, versions_df.where("system_key <= 2"))
    assert read_periods() == [(datetime(2022, 1, 1), None, "A", 2, 1)]

    for _ in range(2):
        history.merge_profile_versions(store, versions_df.where("system_key > 2"))
        assert read_periods() == [
            (datetime(2022, 1, 1), datetime(2023, 1, 1), "A", 1, 0),
            (datetime(2023, 1, 1), datetime(2024, 1, 1), None, 1, 0),
            (datetime(2024, 1, 1), None, "A", 1, 1),
        ]
    assert rows_of(store.read(history.PROFILE_QUARANTINE), "system_key") == [(4,)]
