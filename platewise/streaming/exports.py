"""Incremental NDJSON export of the fact tables for the analytics store, appending each batch's changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from platewise.schemas import Schema
from platewise.session import run_concurrently
from platewise.sources.changes import CHANGE_COLUMN, ChangelogTable
from platewise.sources.ndjson import NdjsonChangeFeed
from platewise.sources.tables import COMMIT_COLUMN
from platewise.sources.warehouse import Warehouse
from platewise.streaming.deliveries import EventBatch
from platewise.streaming.services import AnalyticsConsumer


class FactExporter(AnalyticsConsumer):
    """Exports fact changes. It tracks its own log offset, so old events and exported lines are never re-parsed."""

    name = "fact_export"
    # These fact tables are only ever read in full, so they are not partitioned by month.
    layouts = (None, None, None)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._tables = dict(
            order_facts=self.order_facts,
            order_item_facts=self.item_facts,
            bill_facts=self.bill_facts,
        )
        self.feeds = {
            name: self._feed(name, table) for name, table in self._tables.items()
        }

    def take(self, batch: EventBatch) -> None:
        super().take(batch)
        run_concurrently(
            self.spark,
            *[partial(self._export, name, batch.number) for name in self.feeds],
        )

    def _export(self, name: str, batch_id: int) -> None:
        self.feeds[name].extend(
            batch_id, _to_export_format(self._tables[name].changes([batch_id]))
        )

    def _feed(self, name: str, table: ChangelogTable) -> NdjsonChangeFeed:
        fields = _to_export_format(table.changes([])).drop(CHANGE_COLUMN).dtypes
        return NdjsonChangeFeed(
            self.spark,
            self.warehouse.path(f"ndjson/{name}"),
            Schema(", ".join(map(" ".join, fields))),
        )


def _to_export_format(changes: DataFrame) -> DataFrame:
    """Map changes to the analytics store's schema, where every row has an ``id`` and a ``created_at``."""
    if "bill_id" in changes.columns:
        changes = changes.withColumnRenamed("bill_id", "id").selectExpr(
            "*", "generated_at AS created_at"
        )
    return (
        changes
        if "id" in changes.columns
        else changes.withColumnRenamed("order_id", "id")
    ).drop(COMMIT_COLUMN)
