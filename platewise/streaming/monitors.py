"""Streaming per-order monitors for on-time payment and for orders stalled in the kitchen."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from platewise.operators import fulfilment
from platewise.operators.event_types import (
    BILL_PAID,
    ORDER_EVENTS,
    ORDER_PLACED,
    ORDER_STATUS_UPDATED,
)
from platewise.session import run_concurrently
from platewise.sources.changes import CHANGE_COLUMN
from platewise.sources.warehouse import Warehouse
from platewise.streaming.deliveries import (
    EventBatch,
    EventConsumer,
    DeduplicatedEvents,
    EventHistories,
)

# Sentinel in epoch microseconds, earlier than any valid event time.
_MIN_EVENT_TIME = -(10**17)


class PaymentMatcher(EventConsumer):
    """Matches each order with its first on-time payment, regardless of which event arrives first."""

    name = "payment_match"
    kinds = (ORDER_PLACED, BILL_PAID)

    def __init__(self, warehouse: Warehouse, within_seconds: int) -> None:
        super().__init__(warehouse)
        self.rule = partial(fulfilment.match_payments, within_seconds=within_seconds)
        self.orders = EventHistories(
            self,
            DeduplicatedEvents(self, ORDER_PLACED, "restaurant_id", "placed_at"),
            DeduplicatedEvents(
                self, BILL_PAID, "order_id", "bill_id", "payment_method", "paid_at"
            ),
        )
        self.matches = self.table(
            "matches",
            "order_id string, restaurant_id string, placed_at timestamp, paid_in_time boolean, "
            "bill_id string, payment_method string, paid_at timestamp",
            ["order_id"],
        )

    def take(self, batch: EventBatch) -> None:
        self.matches.replace(batch.number, *self.orders.add(batch).outcomes(self.rule))


class StallMonitor(EventConsumer):
    """Raises alerts for orders that had not left the kitchen by their deadline. Late events can retract an alert.

    Deadlines are compared with an event-time clock: the maximum ``placed_at`` across all orders.
    """

    name = "stalled_orders"
    kinds = ORDER_EVENTS

    def __init__(self, warehouse: Warehouse, allowed_seconds: int) -> None:
        super().__init__(warehouse)
        self.rule = partial(
            fulfilment.unfinished_at_deadline, allowed_seconds=allowed_seconds
        )
        self.orders = EventHistories(
            self,
            DeduplicatedEvents(self, ORDER_PLACED, "restaurant_id", "placed_at"),
            DeduplicatedEvents(
                self, ORDER_STATUS_UPDATED, "order_id", "event_time", "new_status"
            ),
        )
        schema = "order_id string, restaurant_id string, deadline timestamp, last_status string"
        self.unfinished = self.table("unfinished", schema, ["order_id"])
        self.alerts = self.table("alerts", schema, ["order_id"])
        self.clock = warehouse.log(self.own("clock"))

    def take(self, batch: EventBatch) -> None:
        batch_id = batch.number
        revision = self.orders.add(batch)
        previous_time = self._reading(batch_id - 1)
        changes, current_time = run_concurrently(
            self.spark,
            lambda: self.unfinished.replace(batch_id, *revision.outcomes(self.rule)),
            lambda: self._tick(revision.created, previous_time, batch_id),
        )
        # An alert changes only if its order changed or the event-time clock crossed its deadline.
        deadline, (previous_time, current_time) = col("deadline"), (
            timestamp_micros(lit(micros)) for micros in (previous_time, current_time)
        )
        deadline_crossed = self.unfinished.read().filter(
            deadline.between(
                least(previous_time, current_time),
                greatest(previous_time, current_time),
            )
        )
        affected_orders = deadline_crossed.unionByName(
            changes.filter(col(CHANGE_COLUMN) > 0).drop(CHANGE_COLUMN)
        ).distinct()
        previous_alerts = self.unfinished.before(changes, affected_orders).filter(
            deadline < previous_time
        )
        self.alerts.replace(
            batch_id,
            lambda: previous_alerts,
            affected_orders.filter(deadline < current_time),
        )

    def _tick(self, placements: DataFrame, previous_time: int, batch_id: int) -> int:
        """Update the event-time clock. Only a retracted placement can move it back, which requires a full scan."""
        if not placements.filter(col(CHANGE_COLUMN) < 0).isEmpty():
            placements = self.orders.firsts.read()
            previous_time = _MIN_EVENT_TIME
        max_event_time = greatest(unix_micros(F.max("placed_at")), lit(previous_time))
        self.clock.commit(placements.agg(max_event_time.alias("micros")), batch_id)
        return self._reading(batch_id)

    def _reading(self, batch_id: int) -> int:
        return (
            self.clock.scan([batch_id]).first().micros
            if batch_id >= 0
            else _MIN_EVENT_TIME
        )
