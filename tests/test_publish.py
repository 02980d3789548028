"""Tests for publishing the reporting tables: sort order, reruns, quarantine and interrupted refreshes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewledger import Extract, Scope, Store
from crewledger.jobs import publish, validation
from crewledger.sources.extract import SchemaError
from crewledger.sources.schemas import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    run_reference_sql,
    interrupted,
    rows_of,
    get_sample_data_path,
)


def list_output_folders(output_dir, table_name):
    return sorted(Path(output_dir, table_name).iterdir())


def interrupt_before_features():
    return interrupted("stage", lambda store, name, df: name == publish.FEATURES)


def test_reconciliation_is_written_sorted_and_reports_duplicate_keys(
    spark, messy, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    publish.invoice_reconciliation(session, messy, output)

    store = Store(spark, output)
    (table_dir,) = store.folders(publish.RECONCILIATION)
    part_files = sorted(Path(table_dir).glob("part-*"))
    ids = [
        invoice_id
        for file in part_files
        for invoice_id in pq.ParquetFile(file).read()["portal_invoice_id"].to_pylist()
    ]
    assert len(part_files) > 1 and ids == sorted(ids)
    duplicate_key_count = run_reference_sql("inflated_invoices", messy).num_rows
    assert store.notes[publish.RECONCILIATION] == {
        "row_count": len(ids),
        "repeated_keys": duplicate_key_count,
    }


def test_rerun_overwrites_master_and_preserves_existing_reader_snapshot(spark, output):
    source_dir = get_sample_data_path("sf0.001")
    first_run_df = publish.freelancer_master(spark, source_dir, output)
    publish.freelancer_master(
        spark, source_dir, output, Scope(business_units=("EU_FR",))
    )

    assert set(rows_of(Store(spark, output).read(publish.MASTER), "business_unit")) == {
        ("EU_FR",)
    }
    assert_matches_reference_sql(first_run_df, "freelancer_master", source_dir)


def test_enriched_and_quarantined_row_counts_sum_to_master(spark, messy, output):
    valid_ids = rows_of(publish.enriched_master(spark, messy, output), "freelancer_id")
    quarantined_ids = rows_of(
        Store(spark, output).read(publish.ENRICHED_QUARANTINE), "freelancer_id"
    )

    assert (
        valid_ids
        and len(valid_ids) == len(set(valid_ids))
        and not set(valid_ids) & {(None,), *quarantined_ids}
    )
    assert (
        len(valid_ids) + len(quarantined_ids)
        == run_reference_sql("freelancer_master", messy).num_rows
    )


def test_validation_keeps_every_column_and_accounts_for_every_row(spark, messy, output):
    validation.portal_invoice_validation(spark, get_sample_data_path("sf0.001"), output)
    result_df = validation.portal_invoice_validation(spark, messy, output)

    store = Store(spark, output)
    assert set(SCHEMAS["portal_invoices"].names) <= set(
        store.read(validation.ACCEPTED).columns
    )
    assert (
        store.read(validation.QUARANTINE).count()
        == result_df.where("verdict != 'ok'").count()
        > 0
    )
    assert (
        result_df.groupBy().sum("copies").first()[0]
        == Extract(spark, messy)["portal_invoices"].count()
    )


def test_refresh_rejects_invalid_source_schema_before_writing(spark, source, output):
    with pytest.raises(SchemaError, match="addresses.zip_code is missing"):
        publish.full_refresh(
            spark,
            source(
                addresses=make_arrow_table("addresses", []).drop_columns("zip_code")
            ),
            output,
        )
    assert not any(Path(output).iterdir())


def test_interrupted_refresh_publishes_nothing_and_resumes_from_missing_table(
    spark, output
):
    source_dir = get_sample_data_path("sf0.001")
    with interrupt_before_features():
        publish.full_refresh(spark, source_dir, output)
    assert publish.MASTER not in Store(spark, output)
    staged_dirs = {
        name: list_output_folders(output, name)
        for name in (publish.MASTER, publish.RECONCILIATION)
    }

    report_df = publish.full_refresh(spark, source_dir, output)
    assert_matches_reference_sql(report_df, "full_refresh", source_dir)
    assert staged_dirs == {
        name: list_output_folders(output, name) for name in staged_dirs
    }
    recorded_counts = Store(spark, output).notes[publish.LAST_REFRESH]["row_counts"]
    assert recorded_counts == dict(rows_of(report_df, "output_name", "row_count"))


def test_interrupted_refresh_restarts_when_source_changes(spark, source, output):
    with interrupt_before_features():
        publish.full_refresh(spark, source(), output)
    source_dir = get_sample_data_path("sf0.001")
    assert_matches_reference_sql(
        publish.full_refresh(spark, source_dir, output), "full_refresh", source_dir
    )
