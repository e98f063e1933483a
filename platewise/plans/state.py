"""Access to the current state of the service tables, so that each job can build on the output of earlier jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from platewise.operators import change_sets, orders
from platewise.operators.commands import TARGETS
from platewise.operators.keyed import KeyFilter
from platewise.schemas import SERVICE_TABLES
from platewise.sources.buckets import BucketedTable
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse
from platewise.streaming.commands import LifecycleConsumer
from platewise.streaming.services import BillingConsumer, KitchenConsumer

# Lookup key for tables that requests do not reference by id.
_TABLE_KEYS = {"user_accounts": "email", "bills": "order_id"}
# Columns stored in addition to the service schema. Items are nested in a new order's row so both are written atomically.
_EXTRA_COLUMNS = {
    "food_orders": {"items": orders.ITEMS_TYPE},
    "user_accounts": {"deactivated_at": "timestamp"},
}
_CONSUMERS_BY_TABLE = {
    consumer.table_name: consumer for consumer in (KitchenConsumer, BillingConsumer)
}
_TARGETS_BY_TABLE = {target.table: target for target in TARGETS}


class Platform:
    """Combined view of an export and its warehouse. Tables that no job has written are read from the export."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.export = Export(spark, data_dir)
        self.warehouse = Warehouse(spark, out_dir)

    def table(self, name: str) -> BucketedTable | _ConsumerBackedTable:
        """Return a service table for key lookups and merges. Does not support ``order_items``."""
        extra_columns = {
            column: lit(None).cast(column_type)
            for column, column_type in _EXTRA_COLUMNS.get(name, {}).items()
        }
        table = self.warehouse.bucketed(
            name,
            _TABLE_KEYS.get(name, "id"),
            self.export.read(name).withColumns(extra_columns),
        )
        if (
            name in _CONSUMERS_BY_TABLE
            and not (
                consumer := _CONSUMERS_BY_TABLE[name](self.warehouse)
            ).rows.is_new()
        ):
            return _ConsumerBackedTable(
                table, consumer.added().filter(isnotnull("id")).drop("seq")
            )
        return table

    def current(self, name: str) -> DataFrame:
        """Return all current rows of a service table."""
        if name == "order_items":
            return self._items(self.export.read(name), lambda table: table.read())
        return self._as_served(name, self.table(name).read())

    def find(self, name: str, requests: DataFrame, **named_by: str) -> DataFrame:
        """Return the rows referenced by materialized requests, e.g. ``find("foods", lines, id="food_id")``.

        Order items are looked up by order id.
        """
        ((key_column, request_column),) = named_by.items()
        keys = requests.selectExpr(f"{request_column} AS {key_column}")
        if name == "order_items":
            return self._items(
                KeyFilter(keys).pick(self.export.read(name)),
                lambda table: table.find(keys.toDF("id")),
            )
        return self._as_served(name, self.table(name).find(keys), keys)

    def changes(self, name: str) -> DataFrame:
        """Return the rows of a service table that were inserted or updated since the export."""
        return change_sets.diff_snapshots(self.export.read(name), self.current(name))

    def requests(self, log_name: str, before: datetime | None = None) -> DataFrame:
        """Read a request log, optionally filtered to requests earlier than ``before``."""
        log = self.export.read(log_name)
        return log if before is None else log.filter(col("ts") < before)

    def _as_served(
        self, name: str, df: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Overlay any newer state from the command stream and project to the service table's schema."""
        states = LifecycleConsumer(self.warehouse, self.export).states
        if (target := _TARGETS_BY_TABLE.get(name)) and not states.is_new():
            key_filter = None if keys is None else KeyFilter(keys)
            state_columns = [*target.state, "updated_at"]
            stream_updates = states.read(key_filter).filter(
                (col("entity") == target.entity) & (col("accepted") > 0)
            )
            latest_state = when(
                expr("moved.updated_at > updated_at"), col("moved")
            ).otherwise(struct(*state_columns))
            joined = df.join(
                stream_updates.select("id", struct(*state_columns).alias("moved")),
                "id",
                "left",
            )
            df = joined.withColumns(
                {column: latest_state[column] for column in state_columns}
            )
        return df.select(*SERVICE_TABLES[name].columns)

    def _items(
        self,
        exported_items: DataFrame,
        read_orders: Callable[[BucketedTable], DataFrame],
    ) -> DataFrame:
        table = self.table("food_orders")
        return (
            exported_items.unionByName(orders.explode_order_items(read_orders(table)))
            if table.commits()
            else exported_items
        )


@dataclass(frozen=True)
class _ConsumerBackedTable:
    """A tickets or bills table, unioned with the rows a stream consumer ``added`` for orders missing from it."""

    table: BucketedTable
    added: DataFrame

    def read(self) -> DataFrame:
        return self._extended(self.table.read(), self.added)

    def find(self, keys: DataFrame) -> DataFrame:
        return self._extended(self.table.find(keys), KeyFilter(keys).pick(self.added))

    def around(self, keys: DataFrame) -> DataFrame:
        return self.find(keys)

    def merge(
        self, keys: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        consumer_rows = KeyFilter(keys.select(self.table.key)).pick(self.added)
        self.table.merge(
            keys, lambda table_rows: merge_fn(self._extended(table_rows, consumer_rows))
        )

    @staticmethod
    def _extended(table_rows: DataFrame, consumer_rows: DataFrame) -> DataFrame:
        return table_rows.unionByName(
            consumer_rows.join(
                table_rows.select("order_id").distinct(), "order_id", "anti"
            )
        )
