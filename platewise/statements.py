"""Load the DuckDB reference queries (``.sql`` files) that define each job's output for its default arguments.

The queries are written independently of the Spark code and favor simplicity over scalability. They
expect the input tables as views and UTC as the time zone. A ``-- uses: a, b AS c`` line makes
other statements available as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# Macros shared by the statements: derived_id([...]), rfc_3339(column) and exact_mean(column).
_SQL_MACROS = {
    r"derived_id\((\[.*?\])\)": r"regexp_replace(md5(array_to_string(\1, ':')), "
    r"'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\\1-\\2-3\\3-8\\4-\\5')",
    r"rfc_3339\((\w+)\)": r"strftime(\1, '%Y-%m-%dT%H:%M:%S.%fZ')",
    r"exact_mean\((\w+)\)": r"((((sum(\1) * 2000000)::HUGEINT + sign(sum(\1)) * count(*)) // (2 * count(*)))"
    r"::DECIMAL(20, 0) * 0.000001)::DECIMAL(14, 6)",
}


def has_statement(name: str) -> bool:
    return name in _files()


def build_statement(name: str) -> str:
    """Build the self-contained SQL for a job, with dependencies inlined as CTEs and macros expanded."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{alias} AS (\n{query})" for alias, query in ctes.items()
    )
    sql = (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{_read_sql(name)})"
        if ctes
        else _read_sql(name)
    )
    for pattern, replacement in _SQL_MACROS.items():
        sql = re.sub(pattern, replacement, sql)
    return sql


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE):
        for dependency in line.split(", "):
            source, _, alias = dependency.partition(" AS ")
            if (alias or source) not in ctes:
                _collect_dependencies(source, ctes)
                ctes[alias or source] = _read_sql(source)


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
