"""Helpers for comparing a job's output with the result of its reference SQL statement in DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from platewise.schemas import SCHEMAS
from platewise.statements import build_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the named statement, ignoring row order."""
    connection = connect(data_dir)
    connection.register("result", result.toArrow())
    actual = connection.sql("FROM result")
    expected = connection.sql(build_statement(name))
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    actual_rows = _to_multiset(actual.fetchall())
    expected_rows = _to_multiset(expected.fetchall())
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{name}: surplus {unexpected[:3]}, missing {missing[:3]}"


def _to_multiset(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
