"""Track order, bill and event ids in Spark's state store so that micro-batches can avoid full table scans.

The state for each id holds the lowest ``seq`` of a valid delivery, whether an earlier batch contained one,
and the ``seq`` range of the updates to an order or bill. New ids and plain redeliveries therefore need no
stored data, and an update reads only the pages that contain its order. If the publisher supports event
revisions, any delivery may be the authoritative one, so the range covers all of them, up to ``last_seq``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, struct, when

from platewise.operators import events
from platewise.operators.event_types import EventType
from platewise.operators.keyed import BatchKeyFilter, join_skewed, union_by_name
from platewise.session import materialize
from platewise.sources.topics import supports_revisions
from platewise.streaming.ranges import build_range_filter

OCCURRENCE_COLUMN = "sighting"
OCCURRENCE_TYPE = (
    "struct<event_type: string, identity: string, first_seq: bigint, last_seq: bigint, seen_before: boolean, "
    "first_update_seq: bigint, last_update_seq: bigint>"
)

_LOWEST_SEQ, _HIGHEST_SEQ = -(2**63), 2**63 - 1


def track(
    messages: DataFrame,
    event_types: Sequence[EventType],
    origins: Mapping[EventType, EventType],
    *known_ids: DataFrame,
) -> DataFrame:
    """Return a stream with an ``OCCURRENCE_COLUMN`` struct for each id referenced in a batch of classified messages.

    ``origins`` maps each update event type to the event type that creates the entity. ``known_ids`` are streams
    of ``event_type`` and ``identity`` that are treated as delivered before any message.
    """

    def build_when_clause(event_type: EventType) -> str:
        event_ref = f"struct(event_type, {event_type.label}.{event_type.identity} AS identity, seq, NULL AS update_seq)"
        if origin := origins.get(event_type):
            key = f"'{origin.name}' AS event_type, {event_type.label}.{origin.identity} AS identity"
            return f"WHEN '{event_type.name}' THEN array({event_ref}, struct({key}, NULL AS seq, seq AS update_seq))"
        return f"WHEN '{event_type.name}' THEN array({event_ref})"

    refs = messages.selectExpr(
        f"inline(CASE {events.TRAY_COLUMN} {' '.join(map(build_when_clause, event_types))} END)"
    )
    # The batch timestamp is stable across retries and distinguishes this batch from earlier ones.
    timestamped = union_by_name(
        [refs, *[ids.withColumn("seq", lit(_LOWEST_SEQ)) for ids in known_ids]]
    ).withColumn("batch_time", current_timestamp())
    occurrences = timestamped.groupBy("event_type", "identity").agg(
        F.min("seq").alias("first_seq"),
        (F.max("seq") if supports_revisions(messages) else F.min("seq")).alias(
            "last_seq"
        ),
        (F.min(when(isnotnull("seq"), col("batch_time"))) < F.max("batch_time")).alias(
            "seen_before"
        ),
        F.min("update_seq").alias("first_update_seq"),
        F.max("update_seq").alias("last_update_seq"),
    )
    return occurrences.select(struct("*").alias(OCCURRENCE_COLUMN))


@dataclass(frozen=True)
class EventOccurrences:
    """Occurrence records for one batch. Lookups for an id with no record fall back to the full ``seq`` range."""

    rows: DataFrame

    def screen(self, incoming: DataFrame, event_type: EventType) -> DataFrame:
        """Drop events superseded by a known delivery; ``seen_before`` flags those that may replace a stored event."""
        return (
            join_skewed(incoming, self._of(event_type), event_type.identity, "left")
            .filter("nvl(seq BETWEEN first_seq AND last_seq, true)")
            .selectExpr(*incoming.columns, "nvl(seen_before, true) AS seen_before")
        )

    def first_events(self, ids: DataFrame, origin: EventType) -> BatchKeyFilter:
        """Return a filter for reading the events that created the given orders or bills."""
        return self._scope(ids, origin, "first_seq", "last_seq")

    def updates(self, ids: DataFrame, origin: EventType) -> BatchKeyFilter:
        """Return a filter for reading the updates to the given orders or bills."""
        return self._scope(ids, origin, "first_update_seq", "last_update_seq")

    def _of(self, event_type: EventType) -> DataFrame:
        return self.rows.filter(col("event_type") == event_type.name).withColumnRenamed(
            "identity", event_type.identity
        )

    def _scope(
        self, ids: DataFrame, origin: EventType, low_column: str, high_column: str
    ) -> BatchKeyFilter:
        occurrences = (
            ids.select(origin.identity)
            .distinct()
            .join(self._of(origin), origin.identity, "left")
        )
        seq_ranges = materialize(
            occurrences.selectExpr(
                origin.identity,
                f"if(event_type IS NULL, {_LOWEST_SEQ}, {low_column}) AS low",
                f"if(event_type IS NULL, {_HIGHEST_SEQ}, {high_column}) AS high",
            ).dropna()
        )
        return BatchKeyFilter(
            seq_ranges, origin.identity, within=build_range_filter(seq_ranges)
        )
