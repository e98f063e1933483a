"""Build and refresh the menu table and the food price history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from platewise.operators import catalog, menus, prices
from platewise.operators.catalog import CATEGORY, ENTITIES, FOOD, CatalogEntity
from platewise.plans.catalog.history import StoredCatalog
from platewise.plans.state import Platform
from platewise.session import run_concurrently, materialize
from platewise.sources.buckets import BucketedTable
from platewise.sources.export import Export
from platewise.sources.folders import scanned_bytes
from platewise.sources.journal import JournalRevision
from platewise.sources.warehouse import Warehouse

_PARENT_KEYS = {CATEGORY: "restaurant_id", FOOD: "category_id"}


def build_menus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every restaurant's nested menu and return the flattened menus."""
    platform = Platform(spark, data_dir, out_dir)
    _rebuild_all_menus(platform)
    return menus.flatten_menus(get_menu_table(platform.warehouse).read())


def refresh_menus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply any new catalog changes, and rebuild only the menus affected since the last refresh.

    Builds the full table first if it has no commits. Returns all menus flattened, with ``rebuilt`` true for the
    restaurants affected by the input changes.
    """
    platform = Platform(spark, data_dir, out_dir)
    table = get_menu_table(platform.warehouse)
    stored = StoredCatalog(platform)
    if not table.commits():
        _rebuild_all_menus(platform)
    affected_ids = catalog.get_affected_restaurant_ids(
        stored.update(platform.requests("catalog_changes"))
    )
    stored.journal.deliver(menus=partial(_refresh_affected_menus, stored))
    flagged_menus = table.read().join(
        affected_ids.withColumn("rebuilt", lit(True)), "restaurant_id", "left"
    )
    return menus.flatten_menus(flagged_menus.fillna({"rebuilt": False}), "rebuilt")


def food_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store one validity period per price of each food from the menu events."""
    periods = prices.build_price_periods(
        prices.extract_price_events(Export(spark, data_dir).read("event_log"))
    )
    return Warehouse(spark, out_dir).snapshot("food_price_history").replace(periods)


def get_menu_table(warehouse: Warehouse) -> BucketedTable:
    return warehouse.bucketed("menus", "restaurant_id")


def _rebuild_all_menus(platform: Platform) -> None:
    tables = [platform.current(entity.table) for entity in ENTITIES]
    get_menu_table(platform.warehouse).replace(
        menus.build_nested_menus(*tables), sum(map(scanned_bytes, tables))
    )


def _refresh_affected_menus(stored: StoredCatalog, revision: JournalRevision) -> None:
    platform = stored.platform
    # An exported food may wrongly reference another restaurant's category, and so appear on that restaurant's menu.
    versions = stored.history(FOOD).find(
        catalog.get_accepted_changes(revision.changes, FOOD).select("id")
    )
    category_restaurant_ids = platform.find(
        "food_categories", versions.filter(isnull("seq")), id="category_id"
    ).select("restaurant_id")
    affected_ids = materialize(
        catalog.get_affected_restaurant_ids(revision.changes)
        .union(category_restaurant_ids)
        .distinct()
    )
    categories_by_restaurant, foods_by_category = run_concurrently(
        platform.spark,
        *[
            partial(_update_parent_index, stored, entity, revision)
            for entity in _PARENT_KEYS
        ],
    )
    restaurants = platform.find("restaurants", affected_ids, id="restaurant_id")
    categories = materialize(categories_by_restaurant.find(affected_ids))
    foods = foods_by_category.find(categories.selectExpr("id AS category_id"))
    get_menu_table(platform.warehouse).put(
        affected_ids, menus.build_nested_menus(restaurants, categories, foods)
    )


def _update_parent_index(
    stored: StoredCatalog, entity: CatalogEntity, revision: JournalRevision
) -> BucketedTable:
    """Update the index of active categories or foods, which is bucketed by parent key to avoid a full scan.

    A changed row may be stored under any parent it has ever had, including one set by a change that was later rejected.
    """
    platform = stored.platform
    parent_key = _PARENT_KEYS[entity]
    initial_rows = platform.export.read(entity.table).filter(entity.flag)
    table = platform.warehouse.bucketed(
        f"menu_parts/{entity.table}", parent_key, initial_rows
    )
    changed_keys = catalog.get_accepted_changes(revision.changes, entity).select(
        "id", parent_key
    )
    versions = materialize(stored.history(entity).find(changed_keys.select("id")))
    active_rows = versions.filter(isnull("valid_to") & col(entity.flag)).select(
        *initial_rows.columns
    )
    table.merge(
        versions.select(parent_key).union(changed_keys.select(parent_key)),
        lambda existing: existing.join(
            changed_keys.select("id").distinct(), "id", "anti"
        ).unionByName(active_rows),
    )
    return table
