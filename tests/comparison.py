"""Helpers for comparing Spark query results with SQL results or plain Python lists."""

import glob
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from perilbook import sql_files
from perilbook.sources.inputs import SCHEMAS


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timezone-aware timestamps to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql_file(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named ``.sql`` file against the input tables in ``data_dir``."""
    return run_sql_statement(sql_files.build_statement(name), data_dir)


def run_sql_statement(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = glob.escape(f"{data_dir}/{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Mapping]
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    expected_rows = (
        records(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(expected)
    )
    if expected_rows:
        assert set(actual.columns) == set(expected_rows[0])
    actual_rows, expected_rows = (
        _sorted_tuples(rows, actual.columns)
        for rows in (records(actual), expected_rows)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{actual.columns}:\n{row}\ninstead of\n{expected_row}"


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_tuples(rows: Iterable[Mapping], columns: Sequence[str]) -> list[tuple]:
    return sorted(
        (tuple(row[name] for name in columns) for row in rows), key=_floats_last_key
    )


def _sort_key(row: Iterable) -> list[tuple]:
    return [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in row
    ]


def _floats_last_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error does not affect the order."""
    exact = [None if isinstance(value, float) else value for value in row]
    rounded = [
        float(f"{value:.9g}") if isinstance(value, float) else None for value in row
    ]
    return _sort_key(exact), _sort_key(rounded)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other
