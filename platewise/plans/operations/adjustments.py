"""Price adjustments for orders that were priced before a late-arriving catalog change was applied.

An order keeps the prices its customer saw. The differences go to a separate ledger, which a restaurant can use to
refund or collect. The ledger consumes the catalog and placement journals, so each run reprices only new orders and
those affected by its catalog changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.rules import is_accepted
from platewise.operators import catalog, orders
from platewise.plans.catalog.history import StoredCatalog
from platewise.plans.operations.orders import (
    place,
    get_placement_journal,
    get_point_in_time_pricing,
)
from platewise.plans.state import Platform
from platewise.session import materialize
from platewise.sources.folders import scanned_bytes
from platewise.sources.journal import JournalRevision


def order_price_adjustments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Place new orders at the stored prices, apply new catalog changes, and return the mispriced order lines.

    A line is removed from the ledger if a subsequent change makes its price correct, or if its order is superseded.
    """
    platform = Platform(spark, data_dir, out_dir)
    place(platform, platform.requests("order_commands"))
    StoredCatalog(platform).update(platform.requests("catalog_changes"))
    return AdjustmentLedger(platform).update()


class AdjustmentLedger:
    """Ledger of placed order lines that differ from the warehouse's catalog history, bucketed by order ID."""

    def __init__(self, platform: Platform) -> None:
        self.platform = platform
        self._placements = get_placement_journal(platform)
        self.table = platform.warehouse.bucketed("price_adjustments", "order_id")

    def update(self) -> DataFrame:
        """Process pending catalog and placement revisions, and return the full ledger."""
        StoredCatalog(self.platform).journal.deliver(adjustments=self._follow_catalog)
        self._placements.deliver(adjustments=self._follow_orders)
        return self.table.read()

    def _follow_catalog(self, revision: JournalRevision) -> None:
        # Orders the ledger has not processed yet will be checked against the revised history anyway.
        if self.table.commits():
            changes = catalog.get_accepted_changes(revision.changes, catalog.FOOD)
            recent_placements = self._placements.all_since(changes).filter(
                is_accepted()
            )
            affected_placements = materialize(
                orders.filter_placed_after_changes(recent_placements, changes)
            )
            self.table.put(affected_placements, self._adjustments(affected_placements))

    def _follow_orders(self, revision: JournalRevision) -> None:
        newly_accepted, superseded = revision.turned()
        if self.table.commits():
            self.table.put(
                newly_accepted.unionByName(superseded),
                self._adjustments(newly_accepted),
            )
        else:
            self.table.replace(
                self._adjustments(newly_accepted), scanned_bytes(revision.changes)
            )

    def _adjustments(self, placements: DataFrame) -> DataFrame:
        return orders.price_adjustments(
            placements, get_point_in_time_pricing(self.platform)(placements)
        )
