"""Tests for streaming jobs with multiple micro-batches, out-of-order and duplicate records, and restarts."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from crewledger import Store
from crewledger.catalog import JOBS
from crewledger.streaming.matching import stream_unreceived_invoice_alerts
from crewledger.streaming.portal import stream_invoice_intake
from crewledger.streaming.runner import TriggerConfig
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_reference_sql,
    append_source_file,
    interrupted,
    rows_of,
    write_tables,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def in_three_files(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("stream")
    for name, rows in generate_messy_tables(seed=4).items():
        Random(name).shuffle(rows)
        for file_index in range(3):
            append_source_file(source_dir, name, rows[file_index::3])
    return str(source_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_boundaries_and_restart_do_not_change_result(
    spark, in_three_files, output, name
):
    with interrupted("commit", lambda store: store.version == 1):
        JOBS[name](spark, in_three_files, output, ONE_FILE_PER_TRIGGER)
    assert_matches_reference_sql(
        JOBS[name](spark, in_three_files, output, ONE_FILE_PER_TRIGGER),
        name,
        in_three_files,
    )
    assert Store(spark, output).version == 3


@pytest.mark.parametrize("name", ["stream_erp_current_state", "stream_presence_flags"])
def test_committed_batch_is_not_reapplied_after_restart(
    spark, in_three_files, output, name
):
    original_commit = Store.commit

    def commit_then_interrupt(store):
        original_commit(store)
        return True

    with interrupted("commit", commit_then_interrupt):
        JOBS[name](spark, in_three_files, output, ONE_FILE_PER_TRIGGER)
    assert_matches_reference_sql(
        JOBS[name](spark, in_three_files, output), name, in_three_files
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_invoice_matching",
        "stream_unreceived_invoice_alerts",
        "stream_daily_activity",
    ],
)
def test_incremental_batches_match_reference_on_large_tables(
    at_scale, in_three_files, name
):
    assert_matches_reference_sql(
        JOBS[name](at_scale, in_three_files, pace=TriggerConfig(max_files=2)),
        name,
        in_three_files,
    )


def test_rejects_existing_output_without_checkpoint(
    spark, in_three_files, output, tmp_path
):
    stream_invoice_intake(spark, in_three_files, output)
    output_copy = shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(RuntimeError, match="use a new folder"):
        stream_invoice_intake(spark, in_three_files, str(output_copy))


def test_interval_trigger_processes_new_files_until_stopped(spark, source, output):
    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Store(spark, output).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    source_dir = source(portal_invoices=[{"portal_invoice_id": 1}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_invoice_intake,
            spark,
            source_dir,
            output,
            TriggerConfig(interval="1 second"),
        )
        try:
            wait_for_version(1)
            append_source_file(
                Path(source_dir),
                "portal_invoices",
                [{"portal_invoice_id": 1}, {"portal_invoice_id": 2}],
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows_of(future.result(), "portal_invoice_id") == [(1,), (2,)]


def test_alert_fires_on_event_time_updates_on_late_receipt_and_retracts_on_timely_receipt(
    spark, tmp_path, output
):
    def ingest_and_get_alerts(table, row):
        append_source_file(Path(source_dir), table, [row])
        return rows_of(
            stream_unreceived_invoice_alerts(spark, source_dir, output),
            "portal_invoice_id",
            "first_received",
        )

    def make_receipt(key, day):
        return {
            "history_key": key,
            "supplier_id": 50,
            "supplier_invoice_number": "A",
            "received_date": day,
        }

    supplier_mapping = {
        "log_id": 1,
        "log_name": "erp_supplier",
        "freelancer_id": 1,
        "erp_supplier_id": 50,
    }
    invoice = {
        "portal_invoice_id": 1,
        "freelancer_id": 1,
        "erp_invoice_number": "A",
        "created_date": "2025-03-25",
    }
    source_dir = write_tables(
        tmp_path, portal_log=[supplier_mapping], portal_invoices=[invoice]
    )

    assert (
        ingest_and_get_alerts(
            "portal_invoices", {"portal_invoice_id": 2, "created_date": "2025-04-01"}
        )
        == []
    )
    assert ingest_and_get_alerts(
        "portal_invoices", {"portal_invoice_id": 3, "created_date": "2025-04-01 00:01"}
    ) == [(1, None)]
    assert ingest_and_get_alerts("erp_invoices", make_receipt(1, "2025-04-05")) == [
        (1, datetime(2025, 4, 5))
    ]
    assert ingest_and_get_alerts("erp_invoices", make_receipt(2, "2025-04-01")) == []
