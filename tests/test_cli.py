"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from crewledger import Extract, Store, cli
from crewledger.catalog import JOBS, get_job_description
from crewledger.sources.extract import SchemaError
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    rows_of,
    get_sample_data_path,
)


@pytest.fixture
def run(spark, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    default_args = ["--source", get_sample_data_path("sf0.001"), "--output", output]
    return lambda *args: cli.main(["run", *default_args, *args])


def test_every_job_is_listed_with_description_and_named_in_readme(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert (
            name in listing
            and get_job_description(job) in listing
            and f"`{name}`" in readme
        )


def test_publishes_reports_by_name_with_per_job_settings(spark, run, output):
    run(
        "top_suppliers_by_spend",
        "audit_sample",
        "--set",
        "places=2",
        "--set",
        "per_stratum=1",
    )
    assert set(
        rows_of(Store(spark, output).read("top_suppliers_by_spend"), "place")
    ) == {(1,), (2,)}
    assert set(rows_of(Store(spark, output).read("audit_sample"), "draw_no")) == {(1,)}


def test_reads_source_from_catalog_schema(spark, run, messy, output):
    Extract(spark, messy)["portal_log"].createOrReplaceGlobalTempView("portal_log")
    run("supplier_mapping", "--catalog", "--source", "global_temp")
    assert_matches_reference_sql(
        Store(spark, output).read("supplier_mapping"), "supplier_mapping", messy
    )
    with pytest.raises(SchemaError, match="bank_details was not given"):
        run("iban_validation", "--catalog", "--source", "global_temp")


def test_missing_column_fails_only_jobs_that_read_its_table(run, source):
    source_dir = source(
        bank_details=make_arrow_table("bank_details", []).drop_columns("iban")
    )
    run("supplier_mapping", "--source", source_dir)
    with pytest.raises(SchemaError, match="bank_details.iban is missing"):
        run("iban_validation", "--source", source_dir)


def test_business_units_option_filters_freelancer_master(spark, run, output):
    run("freelancer_master", "--business-units", "EU_FR", "EU_PL")
    assert set(
        rows_of(Store(spark, output).read("freelancer_master"), "business_unit")
    ) == {("EU_FR",), ("EU_PL",)}


@pytest.mark.parametrize(
    "options",
    [["--set", "colour=red"], ["--set", "places=many"], ["--interval", "1 minute"]],
)
def test_rejects_invalid_job_options(run, output, options):
    with pytest.raises(SystemExit):
        run("top_suppliers_by_spend", *options)
    assert not any(Path(output).iterdir())
