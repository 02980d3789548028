"""Reference SQL definitions of the queries, loaded from the ``sql`` folder next to each query's code.

The definitions target DuckDB and favor readability over performance. Tests compare Spark job results against them.
A definition can declare dependencies on its first line, in the form ``-- uses: name_a, name_b``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_definition_names() -> list[str]:
    return sorted(_files())


def sql_definition(name: str) -> str:
    """Return the named definition as a complete query, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _files()[name].read_text(encoding="utf-8").strip()
    if sql.startswith(_USES_DIRECTIVE):
        header, sql = sql.split("\n", 1)
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
