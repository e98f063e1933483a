"""Exact decimal arithmetic for monetary amounts, which are never converted to floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_TYPE = "decimal(10,2)"
MONEY_SUM_TYPE = "decimal(20,2)"
MONEY_AVERAGE_TYPE = "decimal(14,6)"


def to_money(amount: Column) -> Column:
    """Round the amount half up to cents, returning null if it does not fit ``MONEY_TYPE``."""
    return amount.try_cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum, or 0 if there are no non-null amounts."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM_TYPE)


def money_average(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half up to six decimal places, or 0 if the count is 0."""
    return coalesce(try_divide(total, count), lit(0)).cast(MONEY_AVERAGE_TYPE)
