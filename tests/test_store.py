"""Tests for the table store and scratch storage."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, when

from crewledger import Store
from crewledger.operators.incremental import filter_by_batch_keys
from crewledger.storage.scratch import (
    IterationCheckpointer,
    batch_scratch,
    materialize_with_cleanup,
    materialize,
)
from tests.support import rows_of


def make_key_value_df(spark, rows):
    keys = [key for key, _ in rows]
    values = [value for _, value in rows]
    return spark.createDataFrame(
        pa.table(
            {"key": pa.array(keys, pa.int64()), "value": pa.array(values, pa.int64())}
        )
    )


def test_changes_become_visible_atomically_on_commit(spark, output):
    writer = Store(spark, output)
    writer.replace("first", make_key_value_df(spark, [(1, 1)]))
    writer.commit()
    writer.replace("first", make_key_value_df(spark, [(2, 2)]))
    writer.append("second", make_key_value_df(spark, [(3, 3)]))
    writer.notes["progress"] = 7

    before = Store(spark, output)
    writer.commit()
    after = Store(spark, output)
    assert (rows_of(before.read("first")), "second" in before, before.notes) == (
        [(1, 1)],
        False,
        {},
    )
    assert (rows_of(after.read("first")), "second" in after, after.notes) == (
        [(2, 2)],
        True,
        {"progress": 7},
    )
    assert after.unused_folders("first") == before.folders("first")


def test_concurrent_writer_cannot_overwrite_commit(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.notes["by"], second_writer.notes["by"] = "first", "second"
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert Store(spark, output).notes == {"by": "first"}


def test_upserts_match_in_memory_model_and_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr("crewledger.storage.store.MAX_WRITES", 3)
    rng, expected = Random(0), [(key, 0) for key in range(40)]
    store = Store(spark, output)
    store.replace("table", make_key_value_df(spark, expected))
    (base_dir,) = store.folders("table")
    base_retained = []
    for step in range(1, 10):
        rows = [(rng.randrange(60), step) for _ in range(4)]
        replaced = [*rows, (rng.randrange(60), None)]
        store.upsert(
            "table",
            make_key_value_df(spark, rows),
            "key",
            make_key_value_df(spark, replaced),
        )
        store.commit()
        expected = [row for row in expected if row[0] not in dict(replaced)] + rows

        store = Store(spark, output)
        assert rows_of(store.read("table")) == sorted(expected)
        assert len(store.folders("table")) <= 3
        base_retained.append(base_dir in store.folders("table"))
    assert base_retained[3] and not base_retained[-1]


def test_upsert_key_cannot_change(spark, output):
    store = Store(spark, output)
    store.upsert("table", make_key_value_df(spark, [(1, 1), (2, 2)]), "key")
    store.upsert("table", make_key_value_df(spark, [(2, 3)]), "key")
    assert rows_of(store.read("table")) == [(1, 1), (2, 3)]
    with pytest.raises(ValueError, match="upserts on"):
        store.upsert("table", make_key_value_df(spark, [(2, 3)]), "value")


def test_partitioned_table_preserves_null_partitions_and_column_order(spark, output):
    store = Store(spark, output)
    for rows in ([], [(1, 10), (None, 20)], [(1, 30)]):
        assert len(
            rows_of(
                store.append(
                    "table", make_key_value_df(spark, rows), partition_by="key"
                )
            )
        ) == len(rows)
    assert rows_of(store.read("table")) == [(None, 20), (1, 10), (1, 30)]
    assert Path(store.folders("table")[-1], "key=1").is_dir()


@pytest.mark.parametrize("day", ["0001-01-01", "1582-10-10", "2025-03-30", None])
def test_filter_by_batch_keys_handles_edge_case_dates_in_large_table(at_scale, day):
    df = at_scale.range(4).withColumn(
        "day", when(col("id") < 2, day).otherwise("2000-01-01").cast("date")
    )
    assert rows_of(filter_by_batch_keys(df, df.where("id = 0"), "day"), "id") == (
        [(0,), (1,)] if day else []
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.inputFiles() and all(
        checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles()
    )
    assert df.count() == 5


def exists(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).exists()


def test_each_iteration_deletes_previous_checkpoint(spark):
    initial_df = materialize(spark.range(5))
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.advance(initial_df, rows=count("*"))
    second_df, metrics = checkpointer.advance(first_df.where("id > 0"), rows=count("*"))
    assert (exists(initial_df), exists(first_df), exists(second_df), metrics) == (
        True,
        False,
        True,
        {"rows": 4},
    )


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].where("id > 2")

    assert rows_of(materialize_with_cleanup(spark, build)) == [
        (3,),
        (4,),
    ] and not exists(intermediate_dfs[0])


def test_batch_scratch_deletes_only_its_own_intermediate_data(spark):
    existing_df = materialize(spark.range(5))
    with batch_scratch(spark):
        batch_df = materialize(existing_df)
        assert exists(batch_df)
    assert (
        exists(existing_df),
        exists(batch_df),
        exists(materialize(existing_df)),
    ) == (True, False, True)
