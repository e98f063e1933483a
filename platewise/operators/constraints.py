"""Check integrity constraints on the service tables, which span databases that cannot enforce them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from platewise import domain
from platewise.functions.money import MONEY_TYPE
from platewise.operators.keyed import BatchKeyFilter, join_skewed, union_by_name
from platewise.schemas import SERVICE_TABLES
from platewise.session import run_concurrently, materialize

# Maps each foreign key column to the table whose ids it references.
PARENT_TABLES = {
    "owner_id": "user_accounts",
    "user_id": "user_accounts",
    "restaurant_id": "restaurants",
    "category_id": "food_categories",
    "food_id": "foods",
    "order_id": "food_orders",
}
# Columns that must be unique in addition to each table's id.
UNIQUE_COLUMNS = {
    "user_accounts": ["email"],
    "kitchen_tickets": ["order_id"],
    "bills": ["order_id"],
}
ALLOWED_VALUES = {
    ("user_accounts", "user_role"): domain.USER_ROLES,
    ("food_orders", "status"): domain.ORDER_STATUSES,
    ("kitchen_tickets", "status"): domain.TICKET_STATUSES,
    ("bills", "status"): domain.BILL_STATUSES,
    ("bills", "payment_method"): domain.PAYMENT_METHODS,
}
MAX_LENGTHS = {
    "name": domain.MAX_NAME_LENGTH,
    "food_name": domain.MAX_NAME_LENGTH,
    "email": domain.MAX_EMAIL_LENGTH,
    "phone": domain.MAX_PHONE_LENGTH,
}


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(table_name, row_id, column_name, rule)`` row per violation in the eight service tables.

    The rules are MISSING_VALUE, BAD_VALUE, TOO_LONG, DUPLICATE and UNKNOWN_REFERENCE. A null can
    only violate MISSING_VALUE, and inactive rows still count as existing.
    """
    duplicates, foreign_key_violations = run_concurrently(
        tables["foods"].sparkSession,
        lambda: _find_duplicates(tables),
        lambda: _find_foreign_key_violations(tables),
    )
    violations = [
        *[_find_invalid_values(name, table) for name, table in tables.items()],
        duplicates.withColumn("rule", lit("DUPLICATE")),
        foreign_key_violations.withColumn("rule", lit("UNKNOWN_REFERENCE")),
    ]
    return (
        union_by_name(violations)
        .select("table_name", "row_id", "column_name", "rule")
        .distinct()
    )


def _iter_row_level_rules(table_name: str) -> Iterator[tuple[str, str, str]]:
    """Yield the column, rule name and SQL violation condition for each of a table's row-level rules."""
    schema = SERVICE_TABLES[table_name]
    for column, column_type in schema.types.items():
        if column not in schema.optional:
            yield column, "MISSING_VALUE", f"{column} IS NULL"
        if (table_name, column) in ALLOWED_VALUES:
            yield column, "BAD_VALUE", f"{column} NOT IN {ALLOWED_VALUES[table_name, column]}"
        if column_type == MONEY_TYPE:
            yield column, "BAD_VALUE", f"{column} < 0"
        if column == "quantity":
            yield column, "BAD_VALUE", f"{column} < 1"
        if column in MAX_LENGTHS:
            yield column, "TOO_LONG", f"length({column}) > {MAX_LENGTHS[column]}"


def _find_invalid_values(table_name: str, table: DataFrame) -> DataFrame:
    checks = [
        f"'{column}', '{rule}', {condition}"
        for column, rule, condition in _iter_row_level_rules(table_name)
    ]
    return _unpivot(table_name, table, checks, "column_name, rule, is_broken").filter(
        "is_broken"
    )


def _find_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    def unpivot_unique_columns(name: str, table: DataFrame) -> DataFrame:
        cell_exprs = [
            f"'{column}', {column}" for column in ["id", *UNIQUE_COLUMNS.get(name, [])]
        ]
        return _unpivot(name, table, cell_exprs, "column_name, value")

    cells = union_by_name(
        unpivot_unique_columns(name, table) for name, table in tables.items()
    ).filter(isnotnull("value"))
    duplicate_values = (
        cells.groupBy("table_name", "column_name", "value").count().filter("count > 1")
    )
    return _filter_cells_by_value(cells, duplicate_values.drop("count"))


def _find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    foreign_key_dfs = []
    for name, table in tables.items():
        foreign_key_columns = [
            column for column in table.columns if column in PARENT_TABLES
        ]
        if foreign_key_columns:
            cells = [
                f"'{column}', '{PARENT_TABLES[column]}', {column}"
                for column in foreign_key_columns
            ]
            foreign_key_dfs.append(
                _unpivot(name, table, cells, "column_name, parent, value")
            )
    parent_keys = union_by_name(
        tables[parent].selectExpr(f"'{parent}' AS parent", "id AS value")
        for parent in sorted(set(PARENT_TABLES.values()))
    )
    cells = union_by_name(foreign_key_dfs).filter(isnotnull("value"))
    all_keys = union_by_name([cells, parent_keys.withColumn("is_known", lit(True))])
    parent_counts = all_keys.groupBy("parent", "value").agg(
        count("is_known").alias("rows")
    )
    return _filter_cells_by_value(
        cells, parent_counts.filter(col("rows") == 0).drop("rows")
    )


def _filter_cells_by_value(cells: DataFrame, invalid_values: DataFrame) -> DataFrame:
    """Return the cells matching ``invalid_values``. These are rare, so prefiltering avoids shuffling valid cells."""
    materialized_values = materialize(invalid_values)
    return join_skewed(
        BatchKeyFilter(materialized_values, "value").pick(cells),
        materialized_values,
        materialized_values.columns,
    )


def _unpivot(
    table_name: str, table: DataFrame, cell_exprs: list[str], output_columns: str
) -> DataFrame:
    """Unpivot each row into one row per ``cell_exprs`` entry, which lists the SQL expressions for ``output_columns``."""
    stack_expr = (
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS ({output_columns})"
    )
    return table.selectExpr(f"'{table_name}' AS table_name", "id AS row_id", stack_expr)
