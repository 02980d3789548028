"""Load the raw source system tables into the working tables that all other jobs read."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from crewledger.functions.columns import sum_if
from crewledger.session import run_concurrently
from crewledger.sources.extract import (
    SchemaError,
    find_schema_mismatches,
    union_source_parts,
)
from crewledger.sources.schemas import PART_TAGS, SCHEMAS
from crewledger.sources.source_tables import SOURCE_TABLES, SourceTable
from crewledger.storage.store import open_store

Reader = Callable[[str], DataFrame]


def load_source_tables(
    spark: SparkSession,
    source: str | Reader,
    output: str | None = None,
    tables: Mapping[str, SourceTable] = SOURCE_TABLES,
) -> DataFrame:
    """Rename the source columns, union the source tables into the working tables, and publish them in one commit.

    ``source`` is a directory with a ``<name>.parquet`` for each of ``tables``, or a function that reads a table by
    name, such as ``spark.table``. Missing tables, missing columns and type mismatches are all reported in a single
    ``SchemaError``, leaving previously published tables unchanged. After the load, ``output`` can be used as the
    source of any job. Returns the ``column_profile``.
    """
    reader = (
        source
        if callable(source)
        else lambda name: _read_parquet(spark, f"{source}/{name}.parquet")
    )
    read_results = dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda name: _open(reader, name, tables[name]), tables
            ),
        )
    )
    if errors := list(
        chain.from_iterable(table_errors for _, table_errors in read_results.values())
    ):
        raise SchemaError("; ".join(errors))

    parts: dict[str, list[DataFrame]] = {}
    for name, table in tables.items():
        if table.loaded:
            tag_col = PART_TAGS[table.target] if table.tag else None
            parts.setdefault(table.target, []).append(
                union_source_parts(
                    {table.tag or name: read_results[name][0]}, table.target, tag_col
                )
            )
    store = open_store(spark, output)
    row_counts = run_concurrently(
        spark,
        lambda name: store.replace(name, reduce(DataFrame.union, parts[name])),
        parts,
    )
    store.notes.update(
        {name: {"row_count": count} for name, count in zip(parts, row_counts)}
    )
    store.commit()
    return column_profile(spark, {name: store.read(name) for name in parts})


def column_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and exact non-null and distinct value counts for each column of each table."""
    group_cols = ["table_name", "column_name"]
    value = col("value")
    unpivoted_dfs = [
        df.select(
            lit(name).alias("table_name"),
            *[col(column).cast("string") for column in df.columns],
        )
        .unpivot("table_name", None, "column_name", "value")
        .withColumn("rows", lit(1))
        for name, df in tables.items()
    ]
    # Zero-count placeholder rows keep the columns of empty tables in the result.
    placeholder_rows = [
        {"table_name": name, "column_name": column, "rows": 0}
        for name in tables
        for column in tables[name].columns
    ]
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .unionByName(
            spark.createDataFrame(pa.Table.from_pylist(placeholder_rows)),
            allowMissingColumns=True,
        )
        .groupBy(value, *group_cols)
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(value.isNotNull(), "rows").alias("filled_values"),
            F.count(value).alias("distinct_values"),
        )
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def _open(
    reader: Reader, name: str, table: SourceTable
) -> tuple[DataFrame | None, list[str]]:
    """Read and validate a source table. Return ``(df, [])`` with the target column names, or ``(None, errors)``."""
    try:
        df = reader(name)
    except PySparkException as error:
        return None, [f"{name} cannot be read ({error.getCondition()})"]
    target_schema = SCHEMAS[table.target]
    expected_schema = StructType(
        [
            StructField(source_col, target_schema[target_col].dataType)
            for target_col, source_col in table.columns.items()
        ]
    )
    if mismatches := find_schema_mismatches(name, df.schema, expected_schema):
        return None, mismatches
    return df.select(*table.columns.values()).toDF(*table.columns), []
