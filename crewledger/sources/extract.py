"""Read and validate the source tables of a single extract."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, wraps
from itertools import chain
from typing import Any, TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    ShortType,
    StructType,
)

from crewledger.operators.skew import HotKeys
from crewledger.session import run_concurrently
from crewledger.sources.schemas import CODE, ID, MONEY, PART_KEYS, SCHEMAS
from crewledger.storage.files import SharedPath
from crewledger.storage.store import Store

# Default extract date, used unless a job is given another.
EXTRACT_DAY = "2026-01-01"

T = TypeVar("T")


class SchemaError(ValueError):
    """Raised when a source table or column is missing, or a column has the wrong type."""


def once_per_extract(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function per ``Extract`` so that all jobs on that extract reuse the result."""

    @wraps(build)
    def wrapper(src: Extract, *args: Any) -> T:
        cache_key = (build, *args)
        if cache_key not in src._derived:
            src._derived[cache_key] = build(src, *args)
        return src._derived[cache_key]

    return wrapper


class Extract:
    """Source tables by name: ``extract["portal_invoices"]`` returns a DataFrame with the declared schema.

    Tables are read from ``<folder>/<name>.parquet`` (a file or a folder), falling back to the ``Store`` in
    ``folder``. If ``checked`` is true, each table is validated with ``check`` on first access. Any table can
    instead be passed as a DataFrame (from a catalog, JDBC, etc.) or as a streaming DataFrame for streaming jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        checked: bool = True,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folder = None if folder is None else str(folder).rstrip("/")
        self._checked = checked
        self._given = {name: conform_to_schema(df, name) for name, df in tables.items()}
        self._derived: dict[tuple, Any] = {}

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> Extract:
        """Build an extract from tables or views with source table names in a catalog schema, e.g. ``lake.staging``."""
        existing_tables = [
            name for name in SCHEMAS if spark.catalog.tableExists(f"{schema}.{name}")
        ]
        return cls(
            spark, **{name: spark.table(f"{schema}.{name}") for name in existing_tables}
        )

    @once_per_extract
    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self._checked:
            self.check([name])
        # Spark moves partition columns to the end, so restore the declared column order.
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self._path(name))
            .select(*SCHEMAS[name].names)
        )

    @once_per_extract
    def hot_keys(self, name: str, *columns: str) -> HotKeys:
        """Return the hot keys in a table's columns, used to handle skew in joins and windows."""
        return HotKeys(self[name], columns)

    def with_tables(self, **tables: DataFrame) -> Extract:
        """Return a copy with the given tables overridden, so that any job can run on a subset of the data."""
        return Extract(
            self.spark, self.folder, checked=self._checked, **{**self._given, **tables}
        )

    def stream(self, name: str, max_files: int) -> DataFrame:
        """Read a table as a stream, with at most ``max_files`` new files per micro-batch."""
        if name in self._given:
            if not self._given[name].isStreaming:
                raise SchemaError(
                    f"{name} was given as a fixed table and cannot be followed"
                )
            return self._given[name]
        if self._checked:
            self.check([name])
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files
        )
        if SharedPath(self.spark, self._path(name)).is_file():
            # File stream sources require a folder or glob, so use a glob that matches only this file.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return reader.parquet(self._path(name))

    def check(self, names: Iterable[str]) -> None:
        """Validate stored schemas against the declared ones, raising a single error that lists every mismatch.

        A plain read would silently fill a missing column with nulls.
        """
        file_tables = [name for name in names if name not in self._given]
        errors = list(
            chain.from_iterable(
                run_concurrently(self.spark, self._stored_problems, file_tables)
            )
        )
        if errors:
            raise SchemaError("; ".join(errors))

    def fingerprint(self, names: Iterable[str]) -> str | None:
        """Hash the tables' file paths, sizes and modification times. Return ``None`` if any is not file-backed."""
        names = list(names)
        if any(name in self._given for name in names):
            return None
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files_df = reader.load([self._path(name) for name in names])
        count, digest = files_df.agg(
            F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count}:{digest}"

    @once_per_extract
    def _stored_problems(self, name: str) -> list[str]:
        try:
            stored_schema = (
                self.spark.read.option("mergeSchema", "true")
                .parquet(self._path(name))
                .schema
            )
        except PySparkException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        return find_schema_mismatches(
            name, stored_schema, SCHEMAS[name], allow_widening=False
        )

    @once_per_extract
    def _path(self, name: str) -> str:
        if self.folder is None:
            raise SchemaError(
                f"{name} was not given, and the extract has no folder to read it from"
            )
        path = f"{self.folder}/{name}.parquet"
        if SharedPath(self.spark, path).exists() or name not in self._store:
            return path
        if len(self._store.folders(name)) > 1:
            raise SchemaError(
                f"{name} is maintained in parts; read it from its store and give it as a DataFrame"
            )
        return self._store.folders(name)[0]

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.folder)


Source = str | Extract


def open_extract(spark: SparkSession, source: Source) -> Extract:
    """Open a folder as an ``Extract`` without schema validation, or return an existing ``Extract`` unchanged."""
    return (
        source if isinstance(source, Extract) else Extract(spark, source, checked=False)
    )


def open_validated_extract(spark: SparkSession, source: Source) -> Extract:
    """Like ``open_extract``, but validate schemas so that a missing column cannot corrupt a job's existing output."""
    return source if isinstance(source, Extract) else Extract(spark, source)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform a DataFrame from any source to a table's declared schema, using only lossless casts.

    Database BIT columns are read as booleans and cast to 0/1 flags.
    """
    mismatches = find_schema_mismatches(name, df.schema, SCHEMAS[name])
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.select(
        *[
            col(field.name).cast(field.dataType).alias(field.name)
            for field in SCHEMAS[name]
        ]
    )


def union_source_parts(
    parts: Mapping[str, DataFrame],
    name: str,
    tag: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union separate upstream tables, such as logs or code lists, into one source table.

    ``columns`` maps declared column names to the parts' column names. A part missing any of the table's ``PART_KEYS``
    is rejected; other missing columns are filled with nulls. Its key in ``parts`` is written to the ``tag`` column.
    """
    union_df = None
    for label, part_df in parts.items():
        part_df = part_df.withColumnsRenamed(
            {source: target for target, source in (columns or {}).items()}
        )
        missing_cols = (
            set(SCHEMAS[name].names)
            - {column.lower() for column in part_df.columns}
            - {tag}
        )
        if missing_keys := missing_cols.intersection(
            PART_KEYS.get(name, SCHEMAS[name].names)
        ):
            raise SchemaError(
                "; ".join(
                    f"{name}.{column} is missing from {label}"
                    for column in sorted(missing_keys)
                )
            )
        null_cols = {
            column: lit(None).cast(SCHEMAS[name][column].dataType)
            for column in missing_cols
        }
        part_df = conform_to_schema(
            part_df.withColumns(null_cols | ({tag: lit(label)} if tag else {})), name
        )
        union_df = part_df if union_df is None else union_df.unionByName(part_df)
    return union_df


def find_schema_mismatches(
    name: str, actual: StructType, expected: StructType, allow_widening: bool = True
) -> list[str]:
    """List missing columns and incompatible types relative to the expected schema, ignoring column order and case."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    mismatches = []
    for field in expected:
        dtype = actual_types.get(field.name.lower())
        if dtype is None:
            mismatches.append(f"{name}.{field.name} is missing")
        elif dtype != field.dataType and not (
            allow_widening and _is_widening_cast(dtype, field.dataType)
        ):
            mismatches.append(
                f"{name}.{field.name} is {dtype.simpleString()}, not {field.dataType.simpleString()}"
            )
    return mismatches


def _is_widening_cast(from_type: DataType, to_type: DataType) -> bool:
    if to_type == MONEY and isinstance(from_type, DecimalType):
        return (
            from_type.scale <= MONEY.scale
            and from_type.precision - from_type.scale <= MONEY.precision - MONEY.scale
        )
    if to_type == CODE:
        return from_type in (BooleanType(), ByteType(), ShortType())
    return to_type == ID and from_type in (ByteType(), ShortType(), CODE)
