"""Tests that daily activity counts stay exact even though the streaming state stores IDs in packed sets."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from crewledger.streaming.portal import DAILY_ACTIVITY_TABLE, stream_daily_activity
from crewledger.streaming.runner import CHECKPOINT_DIR
from tests.rows import EARLY, LATE, make_log_row
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    append_source_file,
    with_sequential_ids,
    rows_of,
    write_tables,
)


def test_state_store_does_not_keep_one_row_per_id(spark, source, output):
    rng = Random(1)
    rows = [
        make_log_row(
            "timesheets", rng.getrandbits(63), EARLY, log_id=rng.getrandbits(63)
        )
        for _ in range(5000)
    ]
    source_dir = source(portal_log=rows)
    assert_matches_reference_sql(
        stream_daily_activity(spark, source_dir, output),
        "stream_daily_activity",
        source_dir,
    )

    checkpoint_dir = f"{output}/{CHECKPOINT_DIR}/{DAILY_ACTIVITY_TABLE}"
    operator_ids = rows_of(
        spark.read.format("state-metadata").load(checkpoint_dir), "operatorId"
    )
    state_dfs = [
        spark.read.format("statestore").load(checkpoint_dir, operatorId=operator_id)
        for (operator_id,) in operator_ids
    ]
    assert 0 < sum(state_df.count() for state_df in state_dfs) < 50


def test_deduplicates_ids_of_any_value_across_restarts(spark, tmp_path, output):
    rng = Random(2)
    ids = [*range(-300, 300), *[rng.getrandbits(64) - 2**63 for _ in range(600)]]
    freelancer_ids = [None] * 20 + ids[::10]
    log_names = ["terms", "Terms", "terms ", "", "null", "a,é"]
    dates = [EARLY, LATE, "0001-01-01", "9999-12-31 23:59", None]
    rows = [
        make_log_row(
            *map(rng.choice, (log_names, freelancer_ids, dates)), log_id=log_id
        )
        for log_id in ids
    ]
    boundary_rows = [
        make_log_row("documents", value, EARLY, log_id=value)
        for value in (-(2**63), 2**63 - 1)
    ]

    for _ in range(3):
        append_source_file(
            tmp_path, "portal_log", rng.choices(rows, k=1000) + boundary_rows
        )
        counts_df = stream_daily_activity(spark, write_tables(tmp_path), output)
        assert_matches_reference_sql(counts_df, "stream_daily_activity", str(tmp_path))


def test_distinct_invalid_utf8_log_names_are_grouped_separately(spark, source):
    # These synthetic log names are deliberately invalid UTF-8.
    log_names = pa.array([b"\xfe", b"\xff", b"\xff", None]).view(pa.string())
    log_table = make_arrow_table(
        "portal_log", with_sequential_ids("log_id", *[make_log_row("", 1, EARLY)] * 4)
    )
    counts_df = stream_daily_activity(
        spark, source(portal_log=log_table.set_column(1, "log_name", log_names))
    )
    assert rows_of(counts_df.select(F.hex("log_name"), "entries")) == [
        (None, 1),
        ("FE", 1),
        ("FF", 2),
    ]
