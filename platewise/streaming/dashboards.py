"""Streaming sales dashboards. Each is an incremental aggregate: new orders are added and corrections subtracted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    timestamp_seconds,
)

from platewise.domain import ORDER_TOPIC
from platewise.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_number,
    period_start,
    utc_date,
)
from platewise.operators import events, facts, reports
from platewise.operators.event_types import (
    ORDER_EVENTS,
    ORDER_PLACED,
    ORDER_STATUS_UPDATED,
)
from platewise.operators.keyed import BatchKeyFilter, union_by_name
from platewise.sources.changes import CHANGE_COLUMN
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import Consumer
from platewise.streaming.deliveries import (
    EventBatch,
    EventConsumer,
    DeduplicatedEvents,
    EventHistories,
)

REVENUE_TOTALS_SCHEMA = "total_orders bigint, total_revenue decimal(20,2)"


class HourlyRevenue(EventConsumer):
    """Order count and revenue per restaurant and UTC hour. A late order updates the hour in which it was placed."""

    name = "hourly_revenue"
    kinds = (ORDER_PLACED,)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.placements = DeduplicatedEvents(
            self, ORDER_PLACED, "restaurant_id", "total_amount", "placed_at"
        )
        key_columns = ["restaurant_id", "hour_start"]
        self.hours = self.table(
            "hours",
            f"restaurant_id string, hour_start timestamp, {REVENUE_TOTALS_SCHEMA}",
            key_columns,
        )

    def take(self, batch: EventBatch) -> None:
        orders = _with_revenue_metrics(self.placements.add(batch))
        hourly_orders = orders.withColumn(
            "hour_start", period_start("placed_at", SECONDS_PER_HOUR)
        )
        self.hours.accumulate(batch.number, hourly_orders, tally="total_orders")


class DailyRevenue(Consumer):
    """Order count and revenue per restaurant and UTC order date, updated by numbered incremental loads.

    ``second_load_orders`` counts the orders whose message was received at or after ``second_load_from``.
    """

    name = "daily_revenue"
    subscription = f"topic = '{ORDER_TOPIC}'"

    def __init__(self, warehouse: Warehouse, second_load_from: datetime) -> None:
        super().__init__(warehouse)
        self.second_load_from = second_load_from
        group_ddl = "restaurant_id string, day date"
        second_load_ddl = "second_load_orders bigint"
        self.orders = self.table(
            "orders",
            f"seq bigint, order_id string, {group_ddl}, total_amount decimal(10,2), {second_load_ddl}",
            ["order_id"],
        )
        self.days = self.table(
            "days",
            f"{group_ddl}, {REVENUE_TOTALS_SCHEMA}, {second_load_ddl}",
            ["restaurant_id", "day"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_second_load = col("received_at") >= self.second_load_from
        incoming_orders = events.decode(
            batch_df, ORDER_PLACED, keep=["seq", "received_at"]
        ).withColumns(
            {
                "day": utc_date("placed_at"),
                "second_load_orders": is_second_load.cast("bigint"),
            }
        )
        self.days.accumulate(
            batch_id,
            _with_revenue_metrics(self.orders.keep_first(batch_id, incoming_orders)),
            tally="total_orders",
        )


class StatusBoard(EventConsumer):
    """Order count and total amount per restaurant and current order status."""

    name = "status_board"
    kinds = ORDER_EVENTS

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.orders = EventHistories(
            self,
            DeduplicatedEvents(
                self,
                ORDER_PLACED,
                "user_id",
                "restaurant_id",
                "total_amount",
                "placed_at",
            ),
            DeduplicatedEvents(
                self, ORDER_STATUS_UPDATED, "order_id", "event_time", "new_status"
            ),
        )
        self.board = self.table(
            "board",
            "restaurant_id string, status string, order_count bigint, total_amount decimal(20,2)",
            ["restaurant_id", "status"],
        )

    def take(self, batch: EventBatch) -> None:
        def build_deltas(
            placements: DataFrame, updates: DataFrame, sign: int
        ) -> DataFrame:
            history = union_by_name([placements, updates]).withColumn(
                "is_update", isnull("placed_at")
            )
            return facts.current_orders(history).withColumns(
                {"order_count": lit(1), CHANGE_COLUMN: lit(sign)}
            )

        revision = self.orders.add(batch)
        deltas = build_deltas(*revision.now, sign=1)
        if batch.number:
            deltas = deltas.unionByName(build_deltas(*revision.earlier(), sign=-1))
        self.board.accumulate(batch.number, deltas, tally="order_count")


class TrendingFoods(EventConsumer):
    """The best-selling foods per sliding window, with one window starting at each UTC midnight.

    Sales are pre-aggregated by day, and only the windows that contain a changed day are re-ranked.
    """

    name = "trending_foods"
    kinds = (ORDER_PLACED,)

    def __init__(self, warehouse: Warehouse, window_days: int, limit: int) -> None:
        super().__init__(warehouse)
        self.window_days = window_days
        self.limit = limit
        items_type = "array<struct<food_id:string,food_name:string,quantity:int,subtotal:decimal(10,2)>>"
        self.placements = DeduplicatedEvents(
            self, ORDER_PLACED, "placed_at", items=items_type
        )
        food_ddl = "food_id string, food_name string"
        self.days = self.table(
            "days",
            f"day bigint, {food_ddl}, lines bigint, quantity bigint, subtotal decimal(20,2)",
            ["day", "food_id", "food_name"],
        )
        self.top = self.table(
            "top_foods",
            f"window_start timestamp, position int, {food_ddl}, total_quantity bigint, "
            "total_revenue decimal(20,2)",
            ["window_start", "position"],
        )

    def take(self, batch: EventBatch) -> None:
        batch_id = batch.number
        day = period_number("placed_at", SECONDS_PER_DAY).alias("day")
        sales = self.placements.add(batch).select(
            day, inline("items"), lit(1).alias("lines"), CHANGE_COLUMN
        )
        changed_days = (
            self.days.accumulate(batch_id, sales, tally="lines")
            .select("day")
            .distinct()
        )
        max_offset = self.window_days - 1
        day_filter = BatchKeyFilter(
            changed_days.select(
                _explode_day_range(-max_offset, max_offset).alias("day")
            ),
            "day",
        )
        window_filter = BatchKeyFilter(self._in_windows(changed_days), "window_start")
        window_sales = window_filter.pick(self._in_windows(self.days.read(day_filter)))
        self.top.refresh(
            batch_id,
            window_filter,
            reports.get_best_sellers_per_key(window_sales, "window_start", self.limit),
        )

    def _in_windows(self, daily_df: DataFrame) -> DataFrame:
        exploded_df = daily_df.withColumn(
            "first_day", _explode_day_range(1 - self.window_days, 0)
        )
        return exploded_df.withColumn(
            "window_start", timestamp_seconds(col("first_day") * SECONDS_PER_DAY)
        )


def _with_revenue_metrics(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {"total_orders": lit(1), "total_revenue": col("total_amount")}
    )


def _explode_day_range(start_offset: int, end_offset: int) -> Column:
    return explode(sequence(col("day") + start_offset, col("day") + end_offset))
