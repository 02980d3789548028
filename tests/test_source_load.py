"""Tests for loading raw tables from the source systems."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest

from crewledger import Store
from crewledger.jobs.publish import invoice_reconciliation
from crewledger.jobs.source_load import load_source_tables
from crewledger.sources.extract import SchemaError
from crewledger.sources.source_tables import SOURCE_TABLES, SourceTable
from tests.rows import PAID, make_erp_row, entered, make_supplier_sync_row
from tests.support import make_arrow_table, append_source_file, rows_of

ROWS = {
    "Log_ERPSupplier": [make_supplier_sync_row(50, log_id=1)],
    "Log_Timesheets": [{"log_id": 2}] * 2,
    "Log_Invoice": [entered("A", portal_invoice_id=1)],
    "Dim_HistorizedInvoices": [make_erp_row("A", 1, history_key=1, status_code=PAID)],
    "StatusLookup": [{"list_name": "t_ord_invoice", "code": PAID, "label": "Paid"}],
    "Raw_City": [{"code": PAID, "label": "Aville"}],
    "Raw_Worker": [{"freelancer_id": 1}],
    "dbo_Worker": [{"freelancer_id": 1}],
}


def make_raw_source_table(name: str) -> pa.Table:
    """Build a table with the source system's column names, uppercased and in reverse order."""
    spec = SOURCE_TABLES[name]
    target_columns = list(reversed(spec.columns))
    return (
        make_arrow_table(spec.target, ROWS.get(name, []))
        .select(target_columns)
        .rename_columns([spec.columns[c].upper() for c in target_columns])
    )


def write_sources(folder: Path, **overrides: pa.Table | None) -> str:
    for name, table in (
        {name: make_raw_source_table(name) for name in SOURCE_TABLES} | overrides
    ).items():
        if table is not None:
            append_source_file(folder, name, table)
    return str(folder)


def test_loaded_tables_feed_jobs_and_are_preserved_after_invalid_load(
    spark, tmp_path, output
):
    column_stats = rows_of(
        load_source_tables(spark, write_sources(tmp_path / "good"), output)
    )
    assert len(SOURCE_TABLES) == 29 and len({row[0] for row in column_stats}) == 12
    assert {
        ("portal_log", "log_name", 3, 3, 2),
        ("portal_log", "erp_supplier_id", 3, 1, 1),
        ("hr_workers", "freelancer_id", 1, 1, 1),
        ("addresses", "zip_code", 0, 0, 0),
    } <= set(column_stats)

    invalid_tables = {
        "Raw_City": pa.table({"CityID": ["1"], "CityName": ["Aville"]}),
        "Log_Documents": None,
        "Dim_HistorizedInvoices": make_raw_source_table(
            "Dim_HistorizedInvoices"
        ).drop_columns("ACTIVE"),
    }
    with pytest.raises(SchemaError) as exc_info:
        load_source_tables(
            spark, write_sources(tmp_path / "bad", **invalid_tables), output
        )
    assert str(exc_info.value).split("; ") == [
        "Raw_City.CityID is string, not int",
        "Log_Documents cannot be read (PATH_NOT_FOUND)",
        "Dim_HistorizedInvoices.Active is missing",
    ]
    assert rows_of(
        invoice_reconciliation(spark, output), "portal_invoice_id", "erp_status_label"
    ) == [(1, "Paid")]


def test_load_accepts_custom_mapping_and_reader_and_overwrites_on_rerun(spark, output):
    tables = {
        "files": SourceTable(
            "internal_records",
            {"internal_record_id": "FileNo", "freelancer_id": "PersonNo"},
        )
    }
    for person_id in (7, 8):
        load_source_tables(
            spark,
            lambda name: spark.sql(f"SELECT {person_id} AS personno, 1 AS fileno"),
            output,
            tables,
        )
    assert rows_of(Store(spark, output).read("internal_records")) == [(1, 8)]
