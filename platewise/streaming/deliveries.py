"""Event consumers and the deduplication state that makes them idempotent under redelivery.

The first delivery of an event is kept until a later record on the topic corrects or withdraws it.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when
from pyspark.sql.types import StructType

from platewise.operators import events
from platewise.operators.event_types import EventType
from platewise.operators.keyed import BatchKeyFilter, union_by_name
from platewise.session import run_concurrently, materialize
from platewise.sources.tables import ArrivalSortedLayout
from platewise.sources.topics import (
    ADD,
    resolve_withdrawals,
    supports_revisions,
    resolve_current_messages,
)
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import Consumer
from platewise.streaming.sightings import (
    OCCURRENCE_COLUMN,
    OCCURRENCE_TYPE,
    EventOccurrences,
    track,
)

# Consecutive messages share ids, so they compress far better when kept in the same partition.
SEQS_PER_RUN = 1024


@dataclass(frozen=True)
class EventBatch:
    """A micro-batch: its batch id, its classified messages, and the tracked occurrences of their ids."""

    number: int
    messages: DataFrame
    sightings: EventOccurrences

    def arrivals(self, kind: EventType) -> DataFrame:
        """Return the events of one type, excluding those superseded by a later record in this batch."""
        if not supports_revisions(self.messages):
            return events.select_events_of_type(self.messages, kind)
        return events.select_events_of_type(
            resolve_current_messages(self._records(kind), self.messages.columns), kind
        )

    def revoked(self, kind: EventType) -> DataFrame | None:
        """Return the ids of events this batch corrects or withdraws, or None if the log does not support revisions."""
        if not supports_revisions(self.messages):
            return None
        return (
            self._records(kind)
            .filter(col("action") != ADD)
            .select(f"{kind.label}.{kind.identity}")
        )

    def _records(self, kind: EventType) -> DataFrame:
        return self.messages.filter(col(events.TRAY_COLUMN) == kind.name)


class EventConsumer(Consumer):
    """Base consumer for the event types in ``kinds``. It may also report malformed messages of ``checked_kinds``.

    ``origins`` maps each update event type to the corresponding creation event type.
    """

    kinds: tuple[EventType, ...]
    checked_kinds: tuple[EventType, ...] = ()

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.subscription = (
            f"topic IN ({', '.join(sorted({repr(kind.topic) for kind in self.kinds}))})"
        )
        self.origins: dict[EventType, EventType] = {}

    def prepare(self, log: DataFrame, *known_events: DataFrame) -> DataFrame:
        parsed = self._wanted(self._classify(log)).repartition(
            expr(f"message.seq div {SEQS_PER_RUN}")
        )
        # The generator blocks column pruning and predicate pushdown, so both branches share one shuffle and one parse.
        messages = parsed.select(inline(array("message")))
        occurrences = track(messages, self.kinds, self.origins, *known_events)
        return union_by_name(
            [
                messages,
                occurrences.withColumn(events.TRAY_COLUMN, lit(OCCURRENCE_COLUMN)),
            ]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process either a prepared batch or raw messages, which have no occurrence records."""
        if OCCURRENCE_COLUMN not in batch_df.columns:
            batch_df = self._classify(batch_df).withColumn(
                OCCURRENCE_COLUMN, lit(None).cast(OCCURRENCE_TYPE)
            )
        with self.filed(batch_df, events.TRAY_COLUMN) as staged_df:
            occurrences = staged_df.filter(
                col(events.TRAY_COLUMN) == OCCURRENCE_COLUMN
            ).select(f"{OCCURRENCE_COLUMN}.*")
            self.take(EventBatch(batch_id, staged_df, EventOccurrences(occurrences)))

    @abstractmethod
    def take(self, batch: EventBatch) -> None:
        """Apply a batch to the consumer's tables."""

    def narrow(self, event: Column) -> Column:
        """Project an event to the fields that ``take`` reads."""
        return event

    def _wanted(self, classified: DataFrame) -> DataFrame:
        """Return a ``message`` struct for each malformed message (in full) and each subscribed event (projected)."""
        category = col(events.TRAY_COLUMN)
        projections = {kind.label: self.narrow(col(kind.label)) for kind in self.kinds}
        projected_df = classified.drop(
            *[kind.label for kind in self.checked_kinds if kind not in self.kinds]
        ).withColumns(
            projections | {"msg_key": when(category == events.BROKEN, col("msg_key"))}
        )
        # Use explode because a filter would be pushed down and evaluate the classification a second time.
        is_relevant = category.isin(events.BROKEN, *[kind.name for kind in self.kinds])
        return projected_df.select(
            explode(when(is_relevant, array(struct(*projected_df.columns)))).alias(
                "message"
            )
        )

    def _classify(self, log: DataFrame) -> DataFrame:
        return events.classify_messages(
            resolve_withdrawals(log), self.checked_kinds or self.kinds
        )


class DeduplicatedEvents:
    """Stores the first valid delivery of each event of one type, with the given ``fields`` (all by default).

    ``type_overrides`` maps nested fields to pruned types with fewer subfields.
    """

    def __init__(
        self, consumer: Consumer, kind: EventType, *fields: str, **type_overrides: str
    ) -> None:
        self.kind = kind
        column_types = {"seq": "bigint", **kind.column_types, **type_overrides}
        column_names = dict.fromkeys(
            [kind.identity, "seq", *(fields or column_types), *type_overrides]
        )
        self._schema = ", ".join(
            f"{name} {column_types[name]}" for name in column_names
        )
        self.table = consumer.table(
            kind.label, self._schema, [kind.identity], ArrivalSortedLayout()
        )

    def add(self, batch: EventBatch) -> DataFrame:
        """Store a batch's new events and return the changes, including superseded, corrected and withdrawn events."""
        incoming = batch.arrivals(self.kind).to(StructType.fromDDL(self._schema))
        if batch.number == 0:
            return self.table.keep_first(0, incoming)
        incoming = materialize(batch.sightings.screen(incoming, self.kind))
        duplicates = incoming.filter("seen_before")
        revoked = batch.revoked(self.kind)
        return self.table.keep_first(
            batch.number, incoming, repeats=duplicates, revoked=revoked
        )

    def read(self, scope: BatchKeyFilter | None = None) -> DataFrame:
        """Return the stored events, optionally limited to the orders or bills in ``scope``."""
        return self.table.read(scope)


@dataclass(frozen=True)
class HistoryRevision:
    """The creation and update events for the keys a batch affected, after (``now``) and before (``earlier``) it."""

    created: DataFrame
    now: tuple[DataFrame, DataFrame]
    earlier: Callable[[], tuple[DataFrame, DataFrame]]

    def outcomes(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> tuple[Callable, DataFrame]:
        """Return ``transform``'s results before (lazily) and after the batch, for ``ChangelogTable.replace``."""
        return lambda: transform(*self.earlier()), transform(*self.now)


class EventHistories:
    """Stores the creation event of each order or bill and its updates, which may arrive before the creation event."""

    def __init__(
        self,
        consumer: EventConsumer,
        creations: DeduplicatedEvents,
        updates: DeduplicatedEvents,
    ) -> None:
        self.firsts, self.updates = creations, updates
        consumer.origins[updates.kind] = creations.kind

    def add(self, batch: EventBatch, whole: bool = True) -> HistoryRevision:
        """Store a batch and return the histories it affected.

        Pass ``whole=False`` if the transform handles each update independently. Earlier updates are then
        read only for keys whose creation event has changed.
        """
        spark = batch.messages.sparkSession
        creation_kind = self.firsts.kind
        occurrences = batch.sightings
        created, updated = run_concurrently(
            spark, partial(self.firsts.add, batch), partial(self.updates.add, batch)
        )
        creations, updates = created.select(*self.firsts.table.columns), updated.select(
            *self.updates.table.columns
        )
        if batch.number:
            affected_keys = union_by_name(
                changes.select(creation_kind.identity) for changes in (created, updated)
            )
            reload_keys = (
                affected_keys if whole else created.select(creation_kind.identity)
            )
            other_updates = (
                updated.filter("change > 0")
                .join(reload_keys, creation_kind.identity, "anti")
                .select(*updates.columns)
            )
            creations, updates = run_concurrently(
                spark,
                lambda: materialize(
                    self.firsts.read(
                        occurrences.first_events(affected_keys, creation_kind)
                    )
                ),
                lambda: materialize(
                    self.updates.read(
                        occurrences.updates(reload_keys, creation_kind)
                    ).unionByName(other_updates)
                ),
            )
        return HistoryRevision(
            created,
            (creations, updates),
            lambda: (
                self.firsts.table.before(created, creations),
                self.updates.table.before(updated, updates),
            ),
        )
