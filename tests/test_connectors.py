"""Tests for the table export, NDJSON and Kafka connectors."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewise.plans.exchange.transfers import load_operational_tables
from platewise.plans.quality.audits import constraint_violations
from platewise.schemas import SERVICE_TABLES
from platewise.sources import kafka
from platewise.sources.export import Export, SchemaMismatchError
from platewise.sources.ndjson import append_ndjson, read_ndjson
from tests import rows
from tests.rows import make_df, uid, values


def test_load_fails_on_schema_mismatch_before_writing(spark, export, out_dir):
    data_dir = export()
    foods = rows.make_arrow_table("foods", [rows.food("soup")]).drop_columns(
        ["name", "price"]
    )
    pq.write_table(
        foods.append_column("price", pa.array([1.0])),
        f"{data_dir}/foods.parquet/part-0.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="foods: column name .* missing; column price .* double",
    ):
        load_operational_tables(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_reload_overwrites_previous_load(spark, export, out_dir):
    load_operational_tables(
        spark, export(foods=[rows.food("soup"), rows.food("tea")]), out_dir
    )
    manifest_df = load_operational_tables(
        spark, export(bills=[rows.bill("a")]), out_dir
    )
    assert values(manifest_df, "table_name", "month", "row_count", "amount") == [
        ("bills", 202501, 1, 11)
    ]


def test_duplicate_ids_and_missing_values_violate_constraints(spark, export):
    users = [rows.user("a"), rows.user("b", id=uid("a")), rows.user("c", email=None)]
    violations_df = constraint_violations(spark, export(user_accounts=users))
    assert values(violations_df, "rule", "column_name", "row_id") == [
        ("DUPLICATE", "id", uid("a")),
        ("MISSING_VALUE", "email", uid("c")),
    ]


@pytest.mark.parametrize("name", SERVICE_TABLES)
def test_ndjson_round_trip_preserves_schema_and_rows(spark, messy_dir, out_dir, name):
    source_df = Export(spark, messy_dir).read(name)
    schema = SERVICE_TABLES[name]
    append_ndjson(source_df, out_dir, schema)
    append_ndjson(source_df.limit(0), out_dir, schema)
    loaded_df, corrupt_df = read_ndjson(spark, out_dir, schema)
    assert loaded_df.dtypes == source_df.dtypes
    assert values(loaded_df, *schema.columns) == values(source_df, *schema.columns)
    assert corrupt_df.isEmpty()


def test_quarantines_corrupt_lines_and_skips_blank_lines(spark, out_dir):
    schema = SERVICE_TABLES["food_orders"]
    append_ndjson(make_df(spark, "food_orders", [rows.order("a")]), out_dir, schema)
    (line,) = values(spark.read.text(out_dir), "value")
    assert json.loads(line)["total_amount"] == "10.00"
    # These lines are intentionally corrupt.
    corrupt_lines = [line[:-1], line.replace('"10.00"', '"ten"'), "{}"]
    Path(out_dir, "by-hand.txt").write_text("\n".join(["", "  ", *corrupt_lines]))
    loaded_df, corrupt_df = read_ndjson(spark, out_dir, schema)
    assert values(loaded_df, "id") == [uid("a")]
    assert values(corrupt_df, "line") == sorted(corrupt_lines)


def test_converts_kafka_records_to_and_from_log_rows(spark):
    records_df = spark.sql(
        "SELECT *, 't' AS topic, timestamp_seconds(0) AS timestamp FROM VALUES "
        "(binary('k'), binary('é'), 2, 7L), (NULL, X'FF', 0, 7L), (NULL, NULL, 0, 8L) "
        "AS records(key, value, partition, offset)"
    )
    log_df = kafka.records_to_log(records_df)
    assert log_df.dtypes == make_df(spark, "event_log", []).dtypes
    assert values(log_df, "msg_key", "payload", by="seq") == [
        (None, None),
        ("k", "é"),
        (None, None),
    ]
    assert values(
        kafka.messages_to_records(log_df.dropna()), "topic", "key", "value"
    ) == [("t", b"k", "é".encode())]


def test_kafka_options_use_earliest_offsets_and_compression():
    broker = kafka.Broker("broker.example.com:9092", {"maxOffsetsPerTrigger": "5"})
    assert broker.source_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert broker.sink_options()["kafka.compression.type"] == "snappy"
