"""Validate owners' catalog changes and merge the accepted ones into the catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from platewise.operators import catalog
from platewise.operators.catalog import (
    CATEGORY,
    ENTITIES,
    FOOD,
    RESTAURANT,
    CatalogEntity,
)
from platewise.operators.event_types import MENU_EVENTS
from platewise.plans.catalog.history import StoredCatalog
from platewise.plans.state import Platform
from platewise.sources.export import Export

VERDICT_COLUMNS = ("seq", "entity", "op", "target_id", "verdict")


def catalog_change_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each catalog change's fields, caller ownership and target row, and record rejections."""
    platform = Platform(spark, data_dir, out_dir)
    return (
        StoredCatalog(platform)
        .judge(platform.requests("catalog_changes"))
        .select(*VERDICT_COLUMNS)
    )


def validate_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check catalog changes for missing fields and invalid names, phones and prices, without reading the catalog."""
    return catalog.validate_changes(
        Export(spark, data_dir).read("catalog_changes")
    ).select(*VERDICT_COLUMNS)


def apply_restaurant_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge creates, updates and soft deletes into the restaurants table, and publish their events."""
    return _apply_entity_changes(Platform(spark, data_dir, out_dir), RESTAURANT)


def apply_category_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge creates, updates and soft deletes into the menu categories table, and publish their events."""
    return _apply_entity_changes(Platform(spark, data_dir, out_dir), CATEGORY)


def apply_food_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge creates, updates and soft deletes into the foods table, and publish their events."""
    return _apply_entity_changes(Platform(spark, data_dir, out_dir), FOOD)


def menu_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the catalog changes, publish the accepted ones, and return the messages with their payload fields."""
    platform = Platform(spark, data_dir, out_dir)
    messages = catalog.menu_messages(
        StoredCatalog(platform).update(platform.requests("catalog_changes"))
    )

    def null_unless_in_payload(field: str) -> Column:
        types_with_field = [
            event_type.name
            for event_type in MENU_EVENTS
            if field in event_type.body.fields
        ]
        return when(col("event_type").isin(types_with_field), col(field)).alias(field)

    fields = [
        null_unless_in_payload(field)
        for field in ("owner_id", "category_id", "food_id", "name", "price")
    ]
    return messages.select(
        "seq", "event_type", "msg_key", "event_time", *fields, "payload"
    )


def _apply_entity_changes(platform: Platform, entity: CatalogEntity) -> DataFrame:
    """Apply the changes for one catalog entity and for the ancestor entities it depends on."""
    descendants = [
        descendant.name for descendant in ENTITIES[ENTITIES.index(entity) + 1 :]
    ]
    StoredCatalog(platform).update(
        platform.requests("catalog_changes").filter(~col("entity").isin(descendants))
    )
    return platform.current(entity.table)
