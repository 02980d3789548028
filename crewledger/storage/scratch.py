"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crewledger.storage.files import SharedPath

_batch_folder: ContextVar[str | None] = ContextVar("batch_folder", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return str(_get_scratch_root(spark).folder_until_exit(f"crewledger-{purpose}"))


@contextmanager
def batch_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so that repeated batches do not fill the disk."""
    with _get_scratch_root(spark).temporary_folder("crewledger-batch") as folder:
        token = _batch_folder.set(str(folder))
        try:
            yield
        finally:
            _batch_folder.reset(token)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch space and reading it back.

    Unlike a checkpoint, Parquet gives Spark accurate size statistics and allows downstream column pruning.
    The result is read with ``read_session`` if given, otherwise with the DataFrame's own session.
    """
    return _write_and_reload(rows, _new_step_path(rows.sparkSession), read_session)


def materialize_split(rows: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    """Materialize once, partitioned by ``flag_col``, and return the true and false partitions as separate scans."""
    path = _new_step_path(rows.sparkSession)
    rows.write.partitionBy(flag_col).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.where(stored_df[flag_col]), stored_df.where(~stored_df[flag_col])


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete any intermediate data it materialized."""
    path = _new_step_path(spark)
    with batch_scratch(spark):
        return _write_and_reload(build(), path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and observe metrics during the write, avoiding an extra job per loop iteration."""
    return _write_with_metrics(rows, _new_step_path(rows.sparkSession), metrics)


class IterationCheckpointer:
    """Manages checkpoints for a loop in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._free_last: Callable[[], object] = lambda: None

    def advance(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_with_metrics``, but delete the previous iteration's checkpoint afterwards."""
        folder, cleanup = SharedPath(
            rows.sparkSession, _new_step_path(rows.sparkSession)
        ).removable_folder("iteration")
        result = _write_with_metrics(rows, f"{folder}/rows", metrics)
        self._free_last()
        self._free_last = cleanup
        return result


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action in this context instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _new_step_path(spark: SparkSession) -> str:
    return (
        f"{_batch_folder.get() or create_scratch_folder(spark, 'step')}/{uuid4().hex}"
    )


def _write_and_reload(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def _write_with_metrics(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    stored_df = _write_and_reload(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        path,
    )
    return stored_df, observation.get


def _get_scratch_root(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crewledger-"))
    return SharedPath(spark, checkpoint_dir or sc.getCheckpointDir())
