"""Decode raw messages into typed events and encode typed events as messages.

A log has the columns ``seq, received_at, topic, msg_key, payload``. A typed event has an
``event_time``, an ``event_id`` (except for menu events), and one column per body field.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from platewise.functions.ids import derived_id
from platewise.functions.json_shapes import (
    ANY_VALUE,
    TIMESTAMP,
    TEXT,
    UUID,
    JSON_WRITE_OPTIONS,
    JsonDocument,
    ObjectSchema,
    enum_schema,
    with_documents,
)
from platewise.functions.rules import OK, first_matching_label
from platewise.operators.event_types import (
    BILL_GENERATED,
    BILL_PAID,
    ORDER_PLACED,
    ORDER_STATUS_UPDATED,
    EventType,
)
from platewise.operators.keyed import first_per_key

IGNORED, BROKEN = "IGNORED", "BROKEN"
TRAY_COLUMN = "tray"


def decode(
    log: DataFrame, *event_types: EventType, keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Decode well-formed events, retaining the log columns in ``keep``. The types must share a body schema."""
    document = _build_document("_event", event_types)
    return (
        with_documents(log.filter(_build_type_prefilter(event_types)), document)
        .filter(document.is_well_formed)
        .selectExpr(*keep, *_typed_select_exprs(event_types[0], document))
    )


def decode_unchecked(
    messages: DataFrame, event_type: EventType, keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Like ``decode``, but skip field validation. Intended for messages encoded by this library."""
    document = _build_document("_event", [event_type])
    return (
        with_documents(messages.filter(_build_type_prefilter([event_type])), document)
        .filter(f"{document.root}.event_type = '{event_type.name}'")
        .selectExpr(*keep, *_typed_select_exprs(event_type, document))
    )


def deduplicate_events(log: DataFrame, event_type: EventType) -> DataFrame:
    """Decode well-formed events of one type and keep the first arrival per deduplication key."""
    return first_per_key(decode(log, event_type), event_type.identity)


def get_placed_orders(log: DataFrame) -> DataFrame:
    """Return the first well-formed placement of each order. Later ones are ignored even if their content differs."""
    return deduplicate_events(log, ORDER_PLACED)


def get_status_updates(log: DataFrame) -> DataFrame:
    """Return the first delivery of each order status event."""
    return deduplicate_events(log, ORDER_STATUS_UPDATED)


def get_generated_bills(log: DataFrame) -> DataFrame:
    """One row per bill: its first well-formed ``bill.generated`` event."""
    return deduplicate_events(log, BILL_GENERATED)


def get_payments(log: DataFrame) -> DataFrame:
    """Return the first delivery of each payment event."""
    return deduplicate_events(log, BILL_PAID)


def decode_multiple_types(
    log: DataFrame, event_types: Sequence[EventType]
) -> DataFrame:
    """Decode well-formed events of several types in a single pass over the log, including redeliveries.

    Each row has ``seq``, ``event_type``, ``identity`` (the deduplication key) and the columns of all the types.
    Columns that do not apply to the row's type are null.
    """
    candidates = log.filter(
        " OR ".join(
            f"({_build_type_prefilter([event_type])})" for event_type in event_types
        )
    )
    documents = _build_documents_per_type(event_types)
    type_branches = []
    branches_by_column = defaultdict(list)
    for event_type, document in zip(event_types, documents):
        type_branches.append(
            f"WHEN {document.is_well_formed} THEN array('{event_type.name}')"
        )
        field_exprs = _typed_field_exprs(event_type, document)
        for name, expr in (
            field_exprs | {"identity": field_exprs[event_type.identity]}
        ).items():
            branches_by_column[name].append(f"WHEN '{event_type.name}' THEN {expr}")
    column_exprs = [
        f"CASE event_type {' '.join(branches)} END AS {name}"
        for name, branches in branches_by_column.items()
    ]
    return (
        with_documents(candidates, *documents)
        .selectExpr("*", f"explode(CASE {' '.join(type_branches)} END) AS event_type")
        .selectExpr("seq", "event_type", *column_exprs)
    )


def history(
    log: DataFrame, create_type: EventType, update_type: EventType
) -> DataFrame:
    """Return the first delivery of each create and update event for orders or bills, with an ``is_update`` flag."""
    events = decode_multiple_types(log, [create_type, update_type]).withColumn(
        "is_update", col("event_type") == update_type.name
    )
    keyed_events = events.withColumn("identity", struct("is_update", "identity")).drop(
        "event_type"
    )
    return first_per_key(keyed_events, "identity").drop("identity")


def with_typed_events(log: DataFrame, event_types: Sequence[EventType]) -> DataFrame:
    """Add one struct column per event type, which is null unless the message is a well-formed event of that type."""
    documents = _build_documents_per_type(event_types)
    struct_exprs = [
        f"if({document.is_well_formed}, struct({', '.join(_typed_select_exprs(event_type, document))}), NULL)"
        f" AS {event_type.label}"
        for event_type, document in zip(event_types, documents)
    ]
    return with_documents(log, *documents).selectExpr(*log.columns, *struct_exprs)


def classify_messages(log: DataFrame, event_types: Sequence[EventType]) -> DataFrame:
    """Apply ``with_typed_events`` to these types' topics and add each message's ``event_type`` and ``outcome``.

    The outcome is OK, NO_PAYLOAD, BAD_JSON, NO_TYPE, IGNORED (a type that is not expected on the
    topic) or BAD_FIELDS. Only messages that are not OK keep their payload, which is parsed again
    to determine the outcome. The partition column ``TRAY_COLUMN`` holds the type name, IGNORED or BROKEN.
    """
    topics = sorted({event_type.topic for event_type in event_types})
    matched_type = first_matching_label(
        *[(event_type.name, isnotnull(event_type.label)) for event_type in event_types],
        otherwise=None,
    )
    header = JsonDocument("_header", "payload", ObjectSchema({"event_type": TEXT}))
    any_value = JsonDocument("_any", "payload", ANY_VALUE, only_if="event_type IS NULL")
    expected_pairs = ", ".join(
        f"array('{event_type.topic}', '{event_type.name}')"
        for event_type in event_types
    )
    outcome = first_matching_label(
        (OK, isnotnull("_recognised")),
        ("NO_PAYLOAD", isnull("payload")),
        ("BAD_JSON", isnull("event_type") & ~F.expr(any_value.is_well_formed)),
        ("NO_TYPE", isnull("event_type")),
        (IGNORED, F.expr(f"array(topic, event_type) NOT IN ({expected_pairs})")),
        otherwise="BAD_FIELDS",
    )
    return (
        with_typed_events(log.filter(col("topic").isin(topics)), event_types)
        .withColumns(
            {
                "_recognised": matched_type,
                "payload": when(matched_type.isNull(), col("payload")),
            }
        )
        .transform(with_documents, header)
        .withColumn(
            "event_type", coalesce("_recognised", F.expr(header.value)["event_type"])
        )
        .transform(with_documents, any_value)
        .withColumn("outcome", outcome)
        .withColumn(
            TRAY_COLUMN,
            coalesce(
                "_recognised",
                when(col("outcome") == IGNORED, IGNORED).otherwise(BROKEN),
            ),
        )
        .drop("_recognised", header.name, any_value.name)
    )


def select_events_of_type(classified: DataFrame, event_type: EventType) -> DataFrame:
    """Select the typed events of one type from classified messages, including redeliveries."""
    return classified.filter(col(TRAY_COLUMN) == event_type.name).select(
        "seq", f"{event_type.label}.*"
    )


def coalesce_shared_field(field_name: str, event_types: Sequence[EventType]) -> Column:
    """Coalesce a field shared by all the given types across a classified message's struct columns."""
    return coalesce(
        *[f"{event_type.label}.{field_name}" for event_type in event_types]
    ).alias(field_name)


def dead_letters(classified: DataFrame) -> DataFrame:
    """Return the raw malformed messages with a failure ``reason``. Unexpected types do not count as malformed."""
    return classified.filter(col(TRAY_COLUMN) == BROKEN).select(
        "seq",
        "received_at",
        "topic",
        "msg_key",
        "payload",
        col("outcome").alias("reason"),
    )


def encode(events: DataFrame, event_type: EventType, *natural_key: str) -> DataFrame:
    """Add message columns to rows that have ``event_time`` and the event type's fields.

    Money is serialized as strings and timestamps as RFC 3339 with microsecond precision. The event id,
    also used as the message id, is derived from the natural key, so encoding is deterministic.
    ``seq`` is carried over from the originating request, or is 0 if there was none.
    """
    return encode_multiple_types(
        events.withColumn("event_type", lit(event_type.name)),
        [event_type],
        *natural_key,
    )


def encode_multiple_types(
    events: DataFrame, event_types: Sequence[EventType], *natural_key: str
) -> DataFrame:
    """Like ``encode``, but use each row's ``event_type`` column. The types must share a topic and message key."""
    payloads = [
        when(col("event_type") == event_type.name, _serialize_payload(event_type))
        for event_type in event_types
    ]
    return events.withColumn(
        "event_id", derived_id("event", "event_type", *natural_key)
    ).withColumns(
        {
            "message_id": col("event_id"),
            "seq": col("seq") if "seq" in events.columns else lit(0).cast("bigint"),
            "received_at": col("event_time"),
            "topic": lit(event_types[0].topic),
            "msg_key": col(event_types[0].key),
            "payload": coalesce(*payloads),
        }
    )


def _serialize_payload(event_type: EventType) -> Column:
    if event_type.is_enveloped:
        fields = [
            "event_id",
            "event_type",
            "event_time AS timestamp",
            f"{event_type.body.write()} AS data",
        ]
    else:
        body = [
            f"{schema.write(name)} AS {name}"
            for name, schema in event_type.body.fields.items()
        ]
        fields = ["event_type", *body, "event_time AS timestamp"]
    return to_json(F.expr(f"struct({', '.join(fields)})"), JSON_WRITE_OPTIONS)


def _build_type_prefilter(event_types: Sequence[EventType]) -> str:
    """Build a cheap SQL predicate to skip parsing unrelated messages. Type names may be literal or Unicode-escaped."""
    contains_type_name = " OR ".join(
        f"contains(payload, '{event_type.name}')" for event_type in event_types
    )
    return rf"topic = '{event_types[0].topic}' AND ({contains_type_name} OR contains(payload, r'\u00'))"


def _build_document(
    name: str, event_types: Sequence[EventType], only_if: str = "true"
) -> JsonDocument:
    header = {
        "event_type": enum_schema(*[event_type.name for event_type in event_types]),
        "timestamp": TIMESTAMP,
    }
    body = event_types[0].body
    remaining_fields = (
        {"event_id": UUID, "data": body} if event_types[0].is_enveloped else body.fields
    )
    return JsonDocument(
        name, "payload", ObjectSchema({**header, **remaining_fields}), only_if
    )


def _build_documents_per_type(event_types: Sequence[EventType]) -> list[JsonDocument]:
    return [
        _build_document(
            f"_{event_type.label}",
            [event_type],
            only_if=_build_type_prefilter([event_type]),
        )
        for event_type in event_types
    ]


def _typed_select_exprs(event_type: EventType, document: JsonDocument) -> list[str]:
    return [
        f"{expr} AS {name}"
        for name, expr in _typed_field_exprs(event_type, document).items()
    ]


def _typed_field_exprs(event_type: EventType, document: JsonDocument) -> dict[str, str]:
    header = (
        {"event_id": f"{document.root}.event_id"} if event_type.is_enveloped else {}
    )
    body_path = f"{document.root}.data" if event_type.is_enveloped else document.root
    fields = {
        name: schema.read(f"{body_path}.{name}")
        for name, schema in event_type.body.fields.items()
    }
    return {
        **header,
        "event_time": TIMESTAMP.read(f"{document.root}.timestamp"),
        **fields,
    }
