"""Compare each job with its reference SQL on sample, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from crewledger.catalog import JOBS
from crewledger.definitions import list_definition_names
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_reference_sql,
    get_sample_data_path,
    write_tables,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_definition_names()]

# These jobs have no single correct result or read no source table. They are tested in other modules.
JOBS_WITHOUT_REFERENCE_SQL = {
    "approx_active_freelancers",
    "approx_heavy_accounts",
    "approx_payment_time_quantiles",
    "cash_outflow_forecast",
    "duplicate_person_linkage",
    "freelancer_segments",
    "invoice_rejection_risk",
    "load_erp_export",
    "load_source_tables",
    "payment_time_prediction",
}


@pytest.fixture(scope="module")
def cases(spark, at_scale, tmp_path_factory):
    return {
        "sample": (spark, get_sample_data_path("sf0.01")),
        "messy_at_scale": (
            at_scale,
            write_tables(
                tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=2)
            ),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(request, cases):
    """Run the selected jobs concurrently ahead of their tests, since one small job leaves most cores idle."""

    def run_job(case, name):
        return JOBS[name](*cases[case]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["case"], params["name"]): pool.submit(run_job, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("case", ["sample", "messy_at_scale", "empty"])
def test_job_matches_reference_sql(cases, results, case, name):
    _, source_dir = cases[case]
    assert_matches_reference_sql(results[case, name].result(), name, source_dir)
