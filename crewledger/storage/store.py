"""Parquet table storage with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new data, and plain Parquet has no MERGE. Each write
therefore goes to a new folder, and a versioned JSON manifest lists the folders in each table. Creating the manifest
is the commit: a job that fails before then leaves all tables unchanged. Files are never modified or deleted.

    <table>/_write=<number>-<id>/             data files
    _replaced/<table>/_write=<number>-<id>/   delete keys, applied to rows from earlier writes
    _commits/<version>.json
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from crewledger.functions.columns import Keys, all_of, key_list
from crewledger.storage.files import SharedPath
from crewledger.storage.scratch import create_scratch_folder

# Compact a table's recent writes once its write count exceeds this threshold.
MAX_WRITES = 16

_WRITE = "_write"
_REPLACED = "_replaced"


class _Write(TypedDict):
    folder: str
    rows: int
    replaced: int


@dataclass
class _Table:
    name: str
    schema: dict
    partition_by: list[str]
    keys: list[str] = field(default_factory=list)
    writes: list[_Write] = field(default_factory=list)
    last_number: int = 0


class Store:
    """A snapshot of the tables in an output folder: the latest commit at open time, plus this instance's changes.

    Changes are not visible to others until ``commit``. A folder supports a single writer and concurrent readers.
    ``notes`` holds small JSON metadata, such as row counts and progress, and is committed with the tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = SharedPath(spark, folder)
        self._commits = self.root / "_commits"
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads((self._commits / commit_files[-1]).read_text())
            if commit_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            table["name"]: _Table(**table) for table in manifest.get("tables", [])
        }
        self._staged = {
            table["name"]: _Table(**table) for table in manifest.get("staged", [])
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        table = self._tables[name]
        return self._current_rows(table, table.writes)

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the columns of ``template_df`` from a table, or return them with no rows if the table does not exist."""
        return (
            self.read(name).select(*template_df.columns)
            if name in self
            else create_empty_table(self.spark, template_df.schema)
        )

    def replace(self, name: str, df: DataFrame, partition_by: Keys = ()) -> int:
        """Overwrite a table with ``df`` and return the row count."""
        self._tables[name] = table = self._new_table(name, df, partition_by)
        return table.writes[0]["rows"]

    def stage(self, name: str, df: DataFrame) -> int:
        """Like ``replace``, but readers see the old table, even after a commit, until ``publish_staged`` is called."""
        self._staged[name] = table = self._new_table(name, df, ())
        return table.writes[0]["rows"]

    def publish_staged(self) -> None:
        self._tables.update(self._staged)
        self._staged = {}

    def append(self, name: str, df: DataFrame, partition_by: Keys = ()) -> DataFrame:
        """Append rows to a table and return them as read back from storage, to avoid recomputation downstream."""
        if name not in self:
            self.replace(name, df, partition_by)
            return self.read(name)
        table = self._tables[name]
        write = self._write(table, df)
        self._extend(table, write)
        return self._current_rows(table, [write])

    def upsert(
        self, name: str, df: DataFrame, keys: Keys, replaced: DataFrame | None = None
    ) -> None:
        """Delete the existing rows that match ``replaced`` on ``keys``, and insert ``df``.

        ``replaced`` defaults to ``df``. Callers that know which keys already exist should pass only those, to keep
        reads cheap. Only the delta is written, so the cost scales with the batch size rather than the table size.
        """
        if name not in self:
            self.replace(name, df)
            return
        table, keys = self._tables[name], key_list(keys)
        if table.keys not in ([], keys):
            raise ValueError(
                f"{name} is maintained by upserts on {table.keys}, not on {keys}"
            )
        table.keys = keys
        write = self._write(table, df)
        self._write_replaced(
            table,
            write,
            self._current_rows(table, [write]) if replaced is None else replaced,
        )
        self._extend(table, write)

    def commit(self) -> None:
        """Commit all changes atomically. Fails if another writer has committed since this store was opened."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": [asdict(table) for table in self._tables.values()],
            # Iterate over a copy, since another thread may stage a table concurrently.
            "staged": [asdict(table) for table in self._staged.copy().values()],
        }
        self._commits.create_text(
            f"{self.version + 1:012d}.json", json.dumps(manifest, indent=1)
        )
        self.version += 1

    def folders(self, name: str) -> list[str]:
        """List a table's data folders. After ``replace`` there is only one, readable by any Parquet reader."""
        return [
            f"{self.root}/{name}/{write['folder']}"
            for write in self._tables[name].writes
        ]

    def unused_folders(self, name: str) -> list[str]:
        """List a table's folders orphaned by old commits and failed runs, for a retention job to delete between runs."""
        published = self._tables[name]
        referenced = {
            write["folder"]
            for write in [*published.writes, *self._staged.get(name, published).writes]
        }
        base_dirs = (self.root / name, self.root / _REPLACED / name)
        return [
            f"{base_dir}/{folder}"
            for base_dir in base_dirs
            for folder in base_dir.names()
            if folder not in referenced
        ]

    def _new_table(self, name: str, df: DataFrame, partition_by: Keys) -> _Table:
        table = _Table(name, df.schema.jsonValue(), key_list(partition_by))
        table.writes.append(self._write(table, df))
        return table

    def _extend(self, table: _Table, write: _Write) -> None:
        if write["rows"] or write["replaced"]:
            table.writes.append(write)
        if len(table.writes) > MAX_WRITES:
            self._compact(table)

    def _compact(self, table: _Table) -> None:
        """Compact from the first write that is no larger than all later ones combined, to limit write amplification."""
        sizes = [write["rows"] + write["replaced"] for write in table.writes]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        recent_writes = table.writes[start:]
        compacted_write = self._write(table, self._current_rows(table, recent_writes))
        if start > 0 and any(write["replaced"] for write in recent_writes):
            self._write_replaced(
                table, compacted_write, self._replaced_keys(table, recent_writes)
            )
        table.writes[start:] = [compacted_write]

    def _write(self, table: _Table, df: DataFrame) -> _Write:
        table.last_number += 1
        folder = f"{_WRITE}={table.last_number:012d}-{uuid4().hex[:12]}"
        row_count = _write_and_count(
            df, f"{self.root}/{table.name}/{folder}", table.partition_by
        )
        return _Write(folder=folder, rows=row_count, replaced=0)

    def _write_replaced(
        self, table: _Table, write: _Write, replaced: DataFrame
    ) -> None:
        path = f"{self.root}/{_REPLACED}/{table.name}/{write['folder']}"
        write["replaced"] = _write_and_count(
            replaced.select(*table.keys).distinct(), path, []
        )

    def _current_rows(self, table: _Table, writes: list[_Write]) -> DataFrame:
        """Merge consecutive writes on read, dropping rows that a later write in the list replaces."""
        df = self._scan(table.name, StructType.fromJson(table.schema), writes)
        if any(write["replaced"] for write in writes[1:]):
            # Both sides are plain scans, so Spark broadcasts a small key set and can otherwise split skewed partitions.
            keys_df = self._replaced_keys(table, writes[1:])
            is_replaced = all_of(df[key] == keys_df[key] for key in table.keys) & (
                df[_WRITE] < keys_df[_WRITE]
            )
            df = df.join(keys_df, is_replaced, "left_anti")
        return df.drop(_WRITE)

    def _replaced_keys(self, table: _Table, writes: list[_Write]) -> DataFrame:
        schema = StructType(
            [StructType.fromJson(table.schema)[key] for key in table.keys]
        )
        return self._scan(
            f"{_REPLACED}/{table.name}",
            schema,
            [write for write in writes if write["replaced"]],
        )

    def _scan(
        self, base_dir: str, schema: StructType, writes: list[_Write]
    ) -> DataFrame:
        schema = schema.toNullable().add(_WRITE, "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{base_dir}"
        )
        return reader.parquet(
            *[f"{self.root}/{base_dir}/{write['folder']}" for write in writes]
        ).select(*schema.names)


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at ``output``, or a new store in scratch space if no folder is given."""
    return Store(spark, output or create_scratch_folder(spark, "output"))


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions involving it."""
    return (
        spark.range(0)
        .select(
            *[lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


def _write_and_count(df: DataFrame, path: str, partition_by: list[str]) -> int:
    if partition_by:
        # Rebalance to coalesce small partitions into fewer files and split those too large for a single task.
        df = df.hint("rebalance", *partition_by)
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.partitionBy(
        partition_by
    ).parquet(path)
    return observation.get["rows"]
