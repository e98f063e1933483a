"""Nested menu documents: a restaurant, its active categories, and their available foods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    sort_array,
    struct,
    transform,
)

from platewise.operators.listings import CATEGORY_SORT_COLUMNS, FOOD_SORT_COLUMNS


def build_nested_menus(
    restaurants: DataFrame, categories: DataFrame, foods: DataFrame
) -> DataFrame:
    """Build one ``(restaurant_id, restaurant, categories)`` document per restaurant, including inactive ones.

    Categories are sorted in display order and their ``foods`` by name. Each element holds the full source
    row plus a 1-based ``position``. A menu is always a single row, regardless of its size.
    """
    available_foods = foods.filter("is_available")
    food_lists = available_foods.groupBy(col("category_id").alias("id")).agg(
        _collect_with_positions(available_foods, FOOD_SORT_COLUMNS, "foods")
    )
    nested_categories = _join_child_list(
        categories.filter("is_active"), food_lists, "id", "foods"
    )
    menus = nested_categories.groupBy("restaurant_id").agg(
        _collect_with_positions(nested_categories, CATEGORY_SORT_COLUMNS, "categories")
    )
    restaurant_structs = restaurants.select(
        col("id").alias("restaurant_id"), struct("*").alias("restaurant")
    )
    return _join_child_list(restaurant_structs, menus, "restaurant_id", "categories")


def flatten_menus(menus: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten menus to one row per food. An empty category or menu yields one row with position 0."""

    def position_or_zero(struct_name: str) -> Column:
        return (
            coalesce(f"{struct_name}.position", lit(0))
            .cast("int")
            .alias(f"{struct_name}_position")
        )

    return (
        menus.withColumn("category", explode_outer("categories"))
        .withColumn("food", explode_outer("category.foods"))
        .select(
            "restaurant_id",
            position_or_zero("category"),
            position_or_zero("food"),
            col("restaurant.name").alias("restaurant_name"),
            col("category.id").alias("category_id"),
            col("category.name").alias("category_name"),
            col("food.id").alias("food_id"),
            col("food.name").alias("food_name"),
            "food.price",
            *extra_columns,
        )
    )


def _collect_with_positions(
    df: DataFrame, sort_columns: Sequence[str], output_column: str
) -> Column:
    """Return an aggregate that collects full rows into a sorted array, adding a 1-based ``position`` to each."""
    sorted_rows = sort_array(
        collect_list(struct(*sort_columns, struct(*df.columns).alias("row")))
    )
    return transform(
        sorted_rows, lambda entry, index: entry.row.withField("position", index + 1)
    ).alias(output_column)


def _join_child_list(
    parents: DataFrame, child_lists: DataFrame, key: str, list_column: str
) -> DataFrame:
    return parents.join(child_lists, key, "left").withColumn(
        list_column, coalesce(list_column, array())
    )
