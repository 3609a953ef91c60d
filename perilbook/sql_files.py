"""Build complete DuckDB statements from the ``.sql`` files stored alongside the queries.

These files are reference implementations, written for clarity rather than scale, and the tests compare
the Spark queries against them. A ``-- Uses:`` line declares a file's dependencies, and an
``-- Includes:`` directive inlines another file.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return name in _read_sql_files()


def build_statement(name: str) -> str:
    """Build a single SQL statement for the named query. It expects views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_expand_includes(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_includes(name: str) -> str:
    return re.sub(
        r"-- Includes: (\w+)",
        lambda match: _expand_includes(match[1]),
        _read_sql_files()[name],
    )


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- Uses: (.*)$", _read_sql_files()[name], re.MULTILINE)
    dependencies = [
        dep
        for direct_dep in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return [*dependencies, name]
