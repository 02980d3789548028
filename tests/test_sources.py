"""Tests for reading source tables from directories, catalogs and custom readers."""

from __future__ import annotations

import inspect
from pathlib import Path

import pyarrow as pa
import pytest

from crewledger import Extract, Store
from crewledger.catalog import JOBS
from crewledger.jobs.publish import RECONCILIATION, invoice_reconciliation
from crewledger.plans.portal import portal_presence_flags
from crewledger.sources.extract import (
    SchemaError,
    conform_to_schema,
    union_source_parts,
)
from crewledger.sources.schemas import SCHEMAS
from crewledger.streaming.portal import stream_presence_flags
from tests.rows import make_erp_row, entered, make_invoice_tables
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    append_source_file,
    rows_of,
    get_sample_data_path,
)

MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Loaders are excluded: they read files other than the source tables, and their own tests cover invalid input.
WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" in inspect.signature(job).parameters and "load" not in name
]


def test_sample_tables_match_declared_schemas(spark):
    Extract(spark, get_sample_data_path("sf0.001")).check(SCHEMAS)


def test_schema_check_reports_all_errors(spark, tmp_path):
    append_source_file(
        tmp_path, "lookups", pa.table({"list_name": ["city"], "code": ["1"]})
    )
    with pytest.raises(SchemaError) as exc_info:
        Extract(spark, str(tmp_path)).check(["lookups", "addresses"])
    assert str(exc_info.value).split("; ") == [
        "lookups.code is string, not int",
        "lookups.label is missing",
        "addresses cannot be read (PATH_NOT_FOUND)",
    ]


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_writing_job_rejects_tables_with_missing_columns(spark, source, output, name):
    invalid_tables = {
        table: make_arrow_table(table, []).drop_columns(schema.names[-1])
        for table, schema in SCHEMAS.items()
    }
    with pytest.raises(SchemaError, match="is missing"):
        JOBS[name](spark, source(**invalid_tables), output=output)
    assert Store(spark, output).version == 0


def test_invalid_source_leaves_published_table_unchanged(spark, source, output):
    tables = make_invoice_tables([entered("A")], [make_erp_row("A", 1)])
    invoice_reconciliation(spark, source(**tables), output)
    tables["erp_invoices"] = make_arrow_table(
        "erp_invoices", tables["erp_invoices"]
    ).drop_columns("active")
    with pytest.raises(SchemaError, match="erp_invoices.active is missing"):
        invoice_reconciliation(spark, source(**tables), output)
    assert rows_of(
        Store(spark, output).read(RECONCILIATION), "is_erp_record_active"
    ) == [(1,)]


def test_fingerprint_changes_when_source_files_change(spark, source):
    source_dir = source()
    initial_fingerprint = Extract(spark, source_dir).fingerprint(SCHEMAS)
    assert Extract(spark, source_dir).fingerprint(SCHEMAS) == initial_fingerprint
    append_source_file(Path(source_dir), "lookups", [{"list_name": "city"}])
    assert Extract(spark, source_dir).fingerprint(SCHEMAS) != initial_fingerprint


def test_conform_to_schema_allows_only_lossless_casts(spark):
    narrow_types_df = spark.sql(
        "SELECT 7S AS Freelancer_ID, 1 AS internal_record_id, 'x' AS unused"
    )
    assert conform_to_schema(narrow_types_df, "internal_records").dtypes == [
        ("internal_record_id", "bigint"),
        ("freelancer_id", "bigint"),
    ]
    with pytest.raises(SchemaError, match="freelancer_id is double"):
        conform_to_schema(
            spark.sql("SELECT 7.5D AS freelancer_id, 1 AS internal_record_id"),
            "internal_records",
        )


def test_unions_separate_logs_with_boolean_flags(spark):
    logs = {
        "terms": spark.sql(
            "SELECT 1 AS log_id, 7 AS freelancer_id, true AS is_accepted"
        ),
        "timesheets": spark.sql("SELECT 2 AS log_id, 8 AS freelancer_id"),
    }
    flags_df = portal_presence_flags(
        spark,
        Extract(
            spark, portal_log=union_source_parts(logs, "portal_log", tag="log_name")
        ),
    )
    assert rows_of(
        flags_df, "freelancer_id", "is_tos_accepted", "is_activity_logged"
    ) == [(7, 1, 0), (8, 0, 1)]


def test_union_rejects_part_missing_key_column_unless_mapped(spark):
    logs = {"timesheets": spark.sql("SELECT 2 AS log_id, 8 AS PersonNo")}
    with pytest.raises(
        SchemaError, match="portal_log.freelancer_id is missing from timesheets"
    ):
        union_source_parts(logs, "portal_log", tag="log_name")
    unioned_df = union_source_parts(
        logs, "portal_log", tag="log_name", columns={"freelancer_id": "personno"}
    )
    assert rows_of(unioned_df, "log_name", "freelancer_id") == [("timesheets", 8)]


def test_stream_accepts_custom_reader_and_rejects_static_dataframe(
    spark, messy, tmp_path
):
    static_df = Extract(spark, messy)["portal_log"]
    static_df.write.option("timestampNTZFormat", MICROSECOND_TIMESTAMP_FORMAT).json(
        f"{tmp_path}/log"
    )
    reader = spark.readStream.schema(static_df.schema).option(
        "timestampNTZFormat", MICROSECOND_TIMESTAMP_FORMAT
    )

    flags_df = stream_presence_flags(
        spark, Extract(spark, portal_log=reader.json(f"{tmp_path}/log"))
    )
    assert_matches_reference_sql(flags_df, "stream_presence_flags", messy)
    with pytest.raises(SchemaError, match="cannot be followed"):
        stream_presence_flags(spark, Extract(spark, portal_log=static_df))
