"""Tests for the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from crewledger import Extract
from crewledger.catalog import JOBS
from crewledger.plans.master import build_master_rows
from crewledger.plans.portal import portal_presence_flags, supplier_mapping
from crewledger.plans.scope import latest_valid_agreement
from tests.support import get_query_plan, get_sample_data_path

# Jobs whose work is fully described by the query plan of the returned DataFrame.
LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if inspect.getmodule(job).__package__
    in ("crewledger.plans", "crewledger.audits", "crewledger.reports")
]


@pytest.fixture(scope="module")
def src(spark):
    return Extract(spark, get_sample_data_path("sf0.001"))


def count_plan_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.fixture(scope="module", params=["small", "at_scale"])
def plans(request, spark, at_scale, messy):
    """Build job plans concurrently, since planning on large, skewed tables triggers sampling and writes."""
    session, source_dir = (
        (spark, get_sample_data_path("sf0.001"))
        if request.param == "small"
        else (at_scale, messy)
    )
    src = Extract(session, source_dir)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(JOBS[name], session, src) for name in LAZY_JOBS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plans, name):
    assert not re.findall(
        "CartesianProduct|NestedLoop|Python|InPandas|SinglePartition",
        get_query_plan(plans[name].result()),
    )


def test_presence_flags_use_one_scan_and_one_shuffle(spark, src):
    plan = get_query_plan(portal_presence_flags(spark, src))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)
    assert "partial_max" in plan


def test_latest_agreement_applies_partial_window_limit_before_shuffle(spark, src):
    assert "row_number(), 1, Partial" in get_query_plan(
        latest_valid_agreement(spark, src)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, src):
    mapping_plan = get_query_plan(supplier_mapping(spark, src))
    assert (
        "EqualTo(log_name,erp_supplier)" in mapping_plan
        and "is_accepted" not in mapping_plan
    )
    master_plan = get_query_plan(build_master_rows(src))
    assert (
        "EqualTo(worker_type,Consultant)" in master_plan
        and "In(business_unit, [" in master_plan
    )


def test_log_partitioned_by_name_uses_partition_pruning(spark, src, tmp_path):
    src["portal_log"].write.partitionBy("log_name").parquet(
        f"{tmp_path}/portal_log.parquet"
    )
    partitioned_src = Extract(spark, str(tmp_path))
    assert partitioned_src["portal_log"].columns == src["portal_log"].columns
    assert re.search(
        r"PartitionFilters: .*= erp_supplier",
        get_query_plan(supplier_mapping(spark, partitioned_src)),
    )
