"""Test the database and broker jobs using in-memory Derby in Spark's JVM and a file-backed fake broker."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from platewise import live
from platewise.operators.change_sets import diff_snapshots
from platewise.plans.operations.billing import settle_bills
from platewise.plans.operations.orders import place_orders
from platewise.schemas import SERVICE_TABLES, Schema
from platewise.sources import kafka
from platewise.sources.database import (
    OPTIMISTIC_LOCK_COLUMN,
    Database,
    postgres_statements,
)
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse
from platewise.streaming.services import AnalyticsConsumer, KitchenConsumer
from tests import rows
from tests.comparison import connect
from tests.rows import at, make_df, uid, values


def column_definitions(schema: Schema) -> Iterator[str]:
    for column, data_type in schema.types.items():
        # Spark writes null strings to Derby as null CLOBs.
        string_type = "CLOB" if column in schema.optional else "VARCHAR(300)"
        if column != "line_no":
            yield f"{live.DATABASE_COLUMNS.get(column, column)} {string_type if data_type == 'string' else data_type}"


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Create empty service tables with a non-negative constraint on food prices."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=4
    )
    for name, table in live.DATABASE_TABLES.items():
        columns = ", ".join(column_definitions(SERVICE_TABLES[name]))
        database.execute(f"CREATE TABLE {table} ({columns}, PRIMARY KEY (id))")
    database.execute("ALTER TABLE restaurant.foods ADD CHECK (price >= 0)")
    return database


def make_inserts_df(spark, table_name: str, new_rows: list[rows.Row]):
    return (
        make_df(spark, table_name, new_rows)
        .drop("line_no")
        .selectExpr("*", f"cast(NULL AS timestamp) AS {OPTIMISTIC_LOCK_COLUMN}")
    )


def test_database_writes_are_atomic(spark, database):
    def apply_changes(order_name: str, **prices: int) -> dict[str, int]:
        foods_df = make_df(
            spark,
            "foods",
            [rows.food(name, str(price)) for name, price in prices.items()],
        )
        changes_df = diff_snapshots(database.read("restaurant.foods"), foods_df).drop(
            "action"
        )
        bills_df = make_inserts_df(spark, "bills", [rows.bill(order_name)])
        return database.apply(
            {"billing.bills": bills_df, "restaurant.foods": changes_df}
        )

    apply_changes("first", a=1, b=2, c=3, d=4, e=5)
    assert apply_changes("first", b=7, f=6) == {
        "billing.bills": 0,
        "restaurant.foods": 2,
    }
    with pytest.raises(Py4JJavaError, match="check constraint"):
        apply_changes("second", a=9, g=9, c=-1)
    assert values(database.read("restaurant.foods"), "price") == [1, 3, 4, 5, 6, 7]
    assert values(database.read("billing.bills"), "order_id") == [uid("first")]


def test_postgres_upsert_uses_optimistic_locking_and_tolerates_staged_duplicates(
    tmp_path,
):
    connection = connect(str(tmp_path))
    connection.execute(
        "CREATE TABLE t (id INT PRIMARY KEY, updated_at INT); INSERT INTO t VALUES (1, 1), (2, 2)"
    )
    create_staging, *apply_staging = postgres_statements("t", "s", ["id", "updated_at"])
    load_staging = "INSERT INTO s VALUES (1, 9, 0), (2, 5, 2), (2, 5, 2), (3, 6, NULL), (3, 6, NULL), (4, 9, 0)"
    connection.execute("; ".join([create_staging, load_staging, *apply_staging]))
    assert connection.sql("FROM t ORDER BY id").fetchall() == [(1, 1), (2, 5), (3, 6)]


def test_write_back_skips_concurrently_modified_rows(
    spark, database, tmp_path, out_dir
):
    items = [
        rows.order_item("a", "tea", created_at=at(1)),
        rows.order_item("a", "soup", created_at=at(0)),
    ]
    tables = {
        "bills": [rows.bill("a"), rows.bill("b")],
        "order_items": items,
        "foods": [rows.food("tea")],
    }
    database.apply(
        {
            live.DATABASE_TABLES[name]: make_inserts_df(spark, name, tables[name])
            for name in tables
        }
    )
    data_dir = str(tmp_path / "export")
    live.export_database(spark, data_dir, database.url)
    exported_items_df = Export(spark, data_dir).read("order_items")
    assert values(exported_items_df, "line_no", "food_name") == [
        (1, "soup"),
        (2, "tea"),
    ]

    payments = [rows.command("pay", name, payment_method="upi") for name in "ab"]
    rows.append_rows(
        data_dir,
        "order_commands",
        rows.with_seq_numbers(*payments, rows.place("new", ("tea", 1))),
    )
    settle_bills(spark, data_dir, out_dir)
    place_orders(spark, data_dir, out_dir)
    database.execute(
        f"UPDATE billing.bills SET updated_at = CURRENT_TIMESTAMP WHERE order_id = '{uid('b')}'"
    )
    write_counts_df = live.update_database(
        spark, data_dir, out_dir, database.url
    ).filter("rows > 0")
    assert values(write_counts_df, *write_counts_df.columns) == [
        ("bills", 2, 1),
        ("food_orders", 1, 1),
        ("order_items", 1, 1),
    ]
    assert values(database.read("billing.bills"), "status", "paid_at") == [
        ("PAID", at(1)),
        ("PENDING", None),
    ]


class FakeKafkaBroker(kafka.Broker):
    """Fake Kafka connector that stores records as Parquet in the directory given by ``servers``."""

    def stream(self, spark, topics):
        source_df = spark.readStream.schema(
            "topic string, key binary, value binary"
        ).parquet(self.servers)
        position_exprs = [
            "0 AS partition",
            "unix_millis(_metadata.file_modification_time) AS offset",
        ]
        records_df = source_df.selectExpr(
            "*", *position_exprs, "timestamp_seconds(0) AS timestamp"
        )
        return kafka.records_to_log(records_df.filter(records_df.topic.isin(*topics)))

    def writer(self, messages):
        return messages.writeStream.foreachBatch(
            lambda batch_df, _batch_id: self.send(batch_df)
        )

    def send(self, messages):
        kafka.messages_to_records(messages).write.mode("append").parquet(self.servers)


def test_bill_event_is_relayed_through_broker_to_analytics(
    spark, export, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(live, "Broker", FakeKafkaBroker)
    data_dir = export()
    servers = str(Path(tmp_path, "broker"))
    FakeKafkaBroker(servers).send(
        make_df(
            spark, "event_log", rows.make_event_log(rows.placed("a", ("tea", 1, "10")))
        )
    )

    live.consume_broker(spark, data_dir, out_dir, servers)
    for _ in range(2):
        live.relay_to_broker(spark, out_dir, servers)
    archived_counts_df = live.consume_broker(spark, data_dir, out_dir, servers)

    assert values(archived_counts_df, "topic", "message_count") == [
        ("bill.events", 1),
        ("order.events", 1),
    ]
    warehouse = Warehouse(spark, out_dir)
    assert values(KitchenConsumer(warehouse).added(), "order_id") == [uid("a")]
    assert values(AnalyticsConsumer(warehouse).bill_facts.read(), "total_amount") == [
        11
    ]
