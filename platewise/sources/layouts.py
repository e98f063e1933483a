"""Partitioning and sort order of the fact tables. Sorting enables Parquet data skipping by restaurant or order."""

from platewise.sources.tables import MonthPartitionedLayout

ORDER_FACT_LAYOUT = MonthPartitionedLayout(
    "created_at", ["restaurant_id", "created_at", "order_id", "event_id"]
)
ITEM_FACT_LAYOUT = MonthPartitionedLayout("created_at", ["order_id", "food_id", "id"])
BILL_FACT_LAYOUT = MonthPartitionedLayout(
    "generated_at", ["restaurant_id", "generated_at", "bill_id", "event_id"]
)
