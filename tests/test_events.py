"""Tests for message decoding and encoding. The malformed payloads are intentional."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone
from decimal import Decimal

from platewise.operators import events
from platewise.operators.event_types import BILL_EVENTS, ORDER_EVENTS, ORDER_PLACED
from platewise.plans.exchange.transfers import decode_events
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse
from tests.rows import (
    at,
    billed,
    make_event_log,
    make_df,
    moved,
    paid,
    placed,
    uid,
    values,
)

VALID_PAYLOAD = json.dumps(placed("a", ("soup", 2, "4.50"), special_instructions="hot"))


def edit_payload(old: str, new: str) -> str:
    assert old in VALID_PAYLOAD
    return VALID_PAYLOAD.replace(old, new, 1)


def outcomes(spark, payloads) -> list[str]:
    classified_df = events.classify_messages(
        make_df(spark, "event_log", make_event_log(*payloads)), ORDER_EVENTS
    )
    return values(classified_df, "outcome", by="seq")


def test_classifies_payloads_by_error_type(spark):
    total_field = '"total_amount": "9.00"'
    cases = {
        "OK": [
            VALID_PAYLOAD,
            f" \n{VALID_PAYLOAD}\t",
            edit_payload("order.placed", "\\u006frder.placed"),
            edit_payload('"hot"', "null"),
            edit_payload(
                '"data": {',
                '"error": 1, "data": {"extra": {"total_amount": 1.230, "a": 1, "a": 2}, ',
            ),
            edit_payload(
                total_field, '"meta": {"total_amount": 1.234}, "total_amount": 9.00'
            ),
            *[
                edit_payload(total_field, f'"total_amount": {text}')
                for text in ("9", "12345678.90", '"-0.5"')
            ],
        ],
        "NO_PAYLOAD": [None],
        "BAD_JSON": [
            "",
            " ",
            "{oops",
            VALID_PAYLOAD[:-1],
            f"{VALID_PAYLOAD} x",
            VALID_PAYLOAD * 2,
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
            f"{VALID_PAYLOAD}]}}",
        ]
        + [
            VALID_PAYLOAD + suffix
            for suffix in ('],"x":[1', ',"x":1', ',"value":1', '},"x":{"y":1', "}}")
        ]
        + [edit_payload('"hot"', "1e5e5"), edit_payload('"hot"', "01.000")]
        + [
            VALID_PAYLOAD.replace('"', "'"),
            edit_payload('"hot"', "NaN"),
            edit_payload("hot", "raw\nbreak"),
            edit_payload("hot", "\\x"),
        ],
        "NO_TYPE": [
            "null",
            "7",
            '"order.placed"',
            "{}",
            f"[{VALID_PAYLOAD}]",
            edit_payload('"order.placed"', "7"),
        ],
        "IGNORED": [
            edit_payload("order.placed", "Order.Placed"),
            json.dumps(paid("a", 0)),
        ],
        "BAD_FIELDS": [
            '{"event_type": "order.placed"}',
            edit_payload(uid("a"), uid("a").upper()),
            edit_payload(uid("a"), f"{uid('a')}\\n"),
            edit_payload('"hot"', "7"),
            edit_payload('"food_name": "soup"', '"food_name": 7'),
            edit_payload('"items": [', '"items": [null, '),
            edit_payload('"items": [', '"items": null, "other": ['),
            edit_payload("+00:00", ""),
            edit_payload("+00:00", "+24:00"),
            edit_payload("00:00:00", "00:00:61"),
            edit_payload(total_field, '"total_amoun\\u0074": 9.000'),
            edit_payload("2025-02-01", "2025-02-30"),
            *[
                edit_payload('"quantity": 2', f'"quantity": {text}')
                for text in ("2.0", '"2"', "2147483648", "null")
            ],
            *[
                edit_payload(total_field, f'"total_amount": {text}')
                for text in (
                    "9e0",
                    "9.000",
                    "9.001",
                    '"9,00"',
                    '"123456789"',
                    '" 9"',
                    '"9."',
                    "true",
                )
            ],
        ],
    }
    expected = {
        payload: outcome for outcome, payloads in cases.items() for payload in payloads
    }
    assert dict(zip(expected, outcomes(spark, expected))) == expected


def test_bad_json_detection_matches_strict_parser_on_fuzzed_payloads(spark):
    def fuzz_payload(rng: random.Random) -> str:
        start = rng.randrange(len(VALID_PAYLOAD))
        return (
            VALID_PAYLOAD[:start]
            + rng.choice(["", *'"{}[],:\\\n0 '])
            + VALID_PAYLOAD[start + rng.choice([0, 1, 1, 9]) :]
        )

    def is_valid_json(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    payloads = [fuzz_payload(random.Random(seed)) for seed in range(4000)]
    results = zip(payloads, outcomes(spark, payloads))
    assert [
        payload
        for payload, outcome in results
        if (outcome != "BAD_JSON") != is_valid_json(payload)
    ] == []


def test_ignores_extra_fields_and_rejects_trailing_text(spark):
    def generate_json(rng: random.Random, depth: int) -> str:
        names = rng.choices(
            ["total_amount", "subtotal", "value", "error"],
            k=rng.randrange(3) if depth else 0,
        )
        nested = ", ".join(
            f'"{name}" : {generate_json(rng, depth - 1)}' for name in names
        )
        return rng.choice(
            [
                "1.234",
                "9e0",
                "-0.5E+3",
                '":1e5"',
                "null",
                f"{{{nested}}}",
                f"[{{{nested}}}]",
            ]
        )

    rng = random.Random(0)
    instructions = 'a":1.2345 b\\":2e3'
    base_payload = json.dumps(
        placed("a", total_amount=9.5, special_instructions=instructions)
    )
    payloads = [
        base_payload.replace(
            '"data": {', f'"data": {{"extra": {generate_json(rng, 3)}, '
        )
        for _ in range(500)
    ]
    decoded_df = events.decode(
        make_df(spark, "event_log", make_event_log(*payloads)), ORDER_PLACED
    )
    assert (
        values(decoded_df, "total_amount", "special_instructions")
        == [(Decimal("9.50"), instructions)] * 500
    )

    tokens = [*"{}[],:1", '"value"', ',"x":', "null"]
    suffixes = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)]
    assert set(outcomes(spark, [VALID_PAYLOAD + suffix for suffix in suffixes])) == {
        "BAD_JSON"
    }


def test_parses_leap_seconds_and_extreme_utc_offsets(spark):
    timestamps = [
        "2025-01-31T23:59:60.5Z",
        "2025-02-01T23:00:00.5+23:00",
        "2025-01-31T00:30:00.5000009-23:30",
    ]
    log_df = make_df(
        spark,
        "event_log",
        make_event_log(*[placed("a", placed_at=text) for text in timestamps]),
    )
    assert values(events.decode(log_df, ORDER_PLACED), "placed_at") == [at(0.5)] * 3


def test_truncates_timestamps_to_microseconds_and_preserves_amount_precision(spark):
    event = placed(
        "a", total_amount=99999999.99, placed_at="2025-01-01t01:29:59.999999999+01:30"
    )
    decoded_df = events.decode(
        make_df(spark, "event_log", make_event_log(event)), ORDER_PLACED
    )
    end_of_2024 = datetime(2024, 12, 31, 23, 59, 59, 999999, timezone.utc)
    assert values(decoded_df, "placed_at", "total_amount") == [
        (end_of_2024, Decimal("99999999.99"))
    ]


def test_deduplicates_orders_keeping_first_valid_event(spark):
    log = make_event_log(
        *[placed("a", total_amount=amount) for amount in ("broken", "2.00", "3.00")]
    )
    orders_df = events.get_placed_orders(make_df(spark, "event_log", reversed(log)))
    assert values(orders_df, "seq", "total_amount") == [(2, 2)]


def test_encode_decode_round_trip_preserves_all_fields(spark, messy_dir):
    log_df = Export(spark, messy_dir).read("event_log")
    for event_type in ORDER_EVENTS + BILL_EVENTS:
        original_df = events.decode(log_df, event_type)
        round_trip_df = events.decode(
            events.encode(original_df, event_type, "seq"), event_type
        )
        columns = ["seq", "event_time", *event_type.body.fields]
        assert (
            values(round_trip_df, *columns, by="seq")
            == values(original_df, *columns, by="seq")
            != []
        )


def test_decoding_writes_typed_tables_and_dead_letters(spark, export, out_dir):
    unknown_event = '{"event_type": "order.rated"}'
    log = make_event_log(
        placed("a"),
        placed("a"),
        moved("a", "READY", 1),
        billed("a", 0),
        unknown_event,
        "{oops",
    )
    decode_events(spark, export(event_log=log), out_dir)

    stored_df = Warehouse(spark, out_dir).snapshot("events").read()
    assert [
        values(events.select_events_of_type(stored_df, event_type), "seq")
        for event_type in ORDER_EVENTS + BILL_EVENTS
    ] == [[1, 2], [3], [4], []]
    assert values(events.dead_letters(stored_df), "topic", "payload", "reason") == [
        ("order.events", "{oops", "BAD_JSON")
    ]
