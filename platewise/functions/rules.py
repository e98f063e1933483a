"""Validation rule helpers. A rejected request produces a row with a reason instead of raising an exception."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

OK = "OK"

Rule = tuple[str, Column]


def first_matching_label(*rules: Rule, otherwise: Column | str | None = OK) -> Column:
    """Return the label of the first rule whose condition is true. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def is_not_true(condition: Column) -> Column:
    """Return whether the condition is false or null."""
    return ~is_true(condition)


def is_accepted() -> Column:
    """Return whether a validated request's ``verdict`` is OK."""
    return col("verdict") == OK
