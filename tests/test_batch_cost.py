"""Tests that the cost of an incremental batch depends on its own size, not on the volume of historical data."""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from crewledger import Extract, Store
from crewledger.catalog import JOBS
from crewledger.jobs.incremental import CHANGES, apply_incremental_update
from crewledger.jobs.publish import invoice_reconciliation
from tests.rows import LATE, make_erp_row, entered, make_log_row, make_supplier_sync_row
from tests.support import append_source_file, rows_of, write_tables

INVOICES_PER_FILE = 300


def count_rows_read(spark, log_dir: Path, action: Callable[[], object]) -> int:
    """Return the total input rows read by all tasks during ``action``, measured with a dedicated event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "batch",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "batch").read_text().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def write_invoice_files(
    source_dir: Path,
    invoice_ids: list[int],
    event_date: object,
    repeated: tuple[int, ...] = (),
) -> None:
    """Append each invoice's portal, timesheet and ERP rows, one file per table. ``repeated`` IDs get no ERP row."""
    dates_by_id = dict.fromkeys(invoice_ids, event_date) | dict.fromkeys(
        repeated, datetime(2024, 1, 1)
    )
    append_source_file(
        source_dir,
        "portal_invoices",
        [
            entered(f"{n:06d}", created, portal_invoice_id=n)
            for n, created in dates_by_id.items()
        ],
    )
    append_source_file(
        source_dir,
        "portal_log",
        [
            make_log_row("timesheets", 1, created, log_id=n)
            for n, created in dates_by_id.items()
        ],
    )
    erp_rows = [
        make_erp_row(
            f"{n:06d}",
            n,
            history_key=n,
            valid_from=event_date,
            received_date=event_date,
        )
        for n in invoice_ids
    ]
    append_source_file(source_dir, "erp_invoices", erp_rows)


def write_history_files(source_dir: Path, num_files: int) -> str:
    write_tables(source_dir, portal_log=[make_supplier_sync_row(50, log_id=-1)])
    for file_index in range(num_files):
        invoice_ids = list(
            range(file_index * INVOICES_PER_FILE, (file_index + 1) * INVOICES_PER_FILE)
        )
        write_invoice_files(
            source_dir, invoice_ids, datetime(2024, 1, 1) + timedelta(days=file_index)
        )
    return str(source_dir)


def write_incremental_batch(source_dir: Path) -> None:
    """Append two new invoices and a duplicate of one of the oldest."""
    write_invoice_files(source_dir, [900_001, 900_002], LATE, repeated=(7,))


def assert_same_cost_after_tenfold_history(
    spark, log_dir: Path, prepare: Callable[[int], Callable[[], object]]
) -> None:
    with ThreadPoolExecutor() as pool:
        short_history_job, long_history_job = pool.map(prepare, (1, 10))
    assert (
        0
        < count_rows_read(spark, log_dir / "long", long_history_job)
        <= count_rows_read(spark, log_dir / "short", short_history_job)
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_invoice_intake",
        "stream_daily_activity",
        "stream_invoice_matching",
        "stream_unreceived_invoice_alerts",
    ],
)
def test_stream_input_rows_do_not_grow_with_history(spark, tmp_path, name):
    def prepare_stream(num_files: int) -> Callable[[], object]:
        source_dir = write_history_files(tmp_path / f"source-{num_files}", num_files)
        output_dir = str(tmp_path / f"output-{num_files}")
        JOBS[name](spark, source_dir, output_dir)
        write_incremental_batch(Path(source_dir))
        return lambda: JOBS[name](spark, source_dir, output_dir)

    assert_same_cost_after_tenfold_history(spark, tmp_path, prepare_stream)


def test_incremental_update_input_rows_do_not_grow_with_history(spark, tmp_path):
    # Simulate cluster scale: tables exceed the broadcast threshold and grow in file count rather than file size.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2KB")
    session.conf.set("spark.sql.files.maxRecordsPerFile", INVOICES_PER_FILE)
    write_incremental_batch(tmp_path / "arrivals")
    batch_extract = Extract(session, str(tmp_path / "arrivals"))

    def prepare_update(num_files: int) -> Callable[[], object]:
        source_dir = write_history_files(tmp_path / f"source-{num_files}", num_files)
        output_dir = str(tmp_path / f"output-{num_files}")
        invoice_reconciliation(session, source_dir, output_dir)
        write_incremental_batch(Path(source_dir))
        return lambda: apply_incremental_update(
            Store(session, output_dir), Extract(session, source_dir), batch_extract
        )

    assert_same_cost_after_tenfold_history(spark, tmp_path, prepare_update)
    changes = rows_of(Store(spark, str(tmp_path / "output-10")).read(CHANGES))
    assert changes == [
        (7, "update", 1, 2),
        (900_001, "insert", 0, 1),
        (900_002, "insert", 0, 1),
    ]
