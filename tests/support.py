"""Test helpers for locating sample data, writing source tables and comparing results with reference SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from crewledger.definitions import sql_definition
from crewledger.sources.schemas import SCHEMAS
from crewledger.storage.store import Store


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


def get_sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def interrupted(method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch a ``Store`` method to raise if its positional arguments satisfy ``when``, and expect the job to fail."""
    original = getattr(Store, method)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise Interrupted("interrupted by the test")
        return original(*args, **kwargs)

    # Streaming queries wrap micro-batch failures in StreamingQueryException.
    expect_failure = pytest.raises(
        (Interrupted, StreamingQueryException), match="interrupted by the test"
    )
    with mock.patch.object(Store, method, inject_failure), expect_failure:
        yield


def with_sequential_ids(id_column: str, *rows: dict) -> list[dict]:
    """Return the rows with sequential IDs in ``id_column``, starting at 1."""
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow source table, parsing timestamp and decimal strings and filling omitted columns with nulls."""
    parsers = {"timestamp_ntz": datetime.fromisoformat, "decimal": Decimal}
    types = {field.name: field.dataType.typeName() for field in SCHEMAS[table_name]}

    def parse_value(column: str, value: object) -> object:
        return (
            parsers[types[column]](str(value))
            if value is not None and types[column] in parsers
            else value
        )

    typed_rows = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(SCHEMAS[table_name]))


def append_source_file(
    folder: Path, table_name: str, rows: pa.Table | list[dict]
) -> None:
    """Append one Parquet file to a source table."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(table, table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(folder: Path, **tables: pa.Table | list[dict]) -> str:
    """Write the given source tables, plus an empty file for every other table, and return the directory path."""
    for table_name in SCHEMAS:
        append_source_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_sql(statement: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(source_dir) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def run_reference_sql(query_name: str, source_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(sql_definition(query_name), source_dir)


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        column.to_pylist()
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(
        zip(*values),
        key=lambda row: [(value is not None, _round_if_float(value)) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows, expected_rows = map(rows_of, tables)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, query_name: str, source_dir: str
) -> None:
    assert_same_rows(result, run_reference_sql(query_name, source_dir))


def get_query_plan(result: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def _round_if_float(value: object) -> object:
    return float(f"{value:.6g}") if isinstance(value, float) else value


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
