"""Load the DuckDB ``.sql`` reference queries that tests use to cross-check job results.

A query can read another's result as a table by declaring it on the first line, e.g. ``-- uses: churn_labels``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def statement_names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build the named query with its dependencies as CTEs, ready to run against the input tables."""
    ctes = [
        f"{dep} AS (\n{_load_sql_files()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> Iterator[str]:
    first_line = _load_sql_files()[name].partition("\n")[0]
    if first_line.startswith(_USES_PREFIX):
        for dep in first_line.removeprefix(_USES_PREFIX).split(","):
            yield from _resolve_dependencies(dep.strip())
    yield name
