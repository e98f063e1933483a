"""Jobs that connect to the live platform's database and Kafka broker.

They require the database's JDBC driver or Spark's Kafka package. Credentials and other connector options
are read from the Spark settings ``spark.platewise.jdbc.*`` and ``spark.platewise.kafka.*``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platewise.domain import BILL_TOPIC, ORDER_TOPIC, TOPICS
from platewise.operators.keyed import union_by_name
from platewise.operators.sequences import with_position
from platewise.plans.state import Platform
from platewise.schemas import SERVICE_TABLES
from platewise.session import materialize
from platewise.sources.database import Database
from platewise.sources.export import Export
from platewise.sources.kafka import Broker
from platewise.sources.warehouse import Warehouse
from platewise.streaming.archive import EventArchive
from platewise.streaming.consumer import CATCH_UP_TRIGGER, Pace, await_all
from platewise.streaming.services import (
    AnalyticsConsumer,
    BillingConsumer,
    KitchenConsumer,
)

# Mappings from exported table and column names to their names in the services' database.
DATABASE_TABLES = {
    "user_accounts": "auth.users",
    "restaurants": "restaurant.restaurants",
    "food_categories": "restaurant.food_categories",
    "foods": "restaurant.foods",
    "food_orders": "orders.orders",
    "order_items": "orders.order_items",
    "kitchen_tickets": "kitchen.kitchen_tickets",
    "bills": "billing.bills",
}
DATABASE_COLUMNS = {"user_role": "role", "items_json": "items"}


def export_database(spark: SparkSession, data_dir: str, url: str) -> DataFrame:
    """Export the eight service tables from the database to a new input directory and return their row counts."""
    database = Database(spark, url, _get_connector_options(spark, "jdbc"))
    export = Export(spark, data_dir)
    column_renames = {db_name: name for name, db_name in DATABASE_COLUMNS.items()}
    for name, table in DATABASE_TABLES.items():
        df = database.read(table).withColumnsRenamed(column_renames)
        if name == "order_items":
            # The database does not store line numbers for order items.
            df = with_position(
                materialize(df), "order_id", ["created_at", "id"], "line_no"
            )
        export.write(name, df)
    return _count_table_rows({name: export.read(name) for name in SERVICE_TABLES})


def update_database(
    spark: SparkSession, data_dir: str, out_dir: str, url: str
) -> DataFrame:
    """Upsert into the database the rows that jobs on ``data_dir`` inserted or updated in ``out_dir``.

    The write is idempotent and runs in one transaction, parent tables first. Rows that a service has modified
    since the export are skipped. Returns the submitted (``rows``) and ``applied`` row counts for each table.
    """
    platform = Platform(spark, data_dir, out_dir)
    changes = {name: materialize(platform.changes(name)) for name in DATABASE_TABLES}
    applied_counts = Database(spark, url, _get_connector_options(spark, "jdbc")).apply(
        {
            DATABASE_TABLES[name]: df.drop("line_no", "action").withColumnsRenamed(
                DATABASE_COLUMNS
            )
            for name, df in changes.items()
            if not df.isEmpty()
        }
    )
    return union_by_name(
        _count_table_rows({name: changes[name]}).withColumn(
            "applied", lit(applied_counts.get(table, 0))
        )
        for name, table in DATABASE_TABLES.items()
    )


def consume_broker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    servers: str,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Run the kitchen, billing, analytics and archive consumers against a Kafka broker's topics.

    Each consumer tracks its own offsets. Returns a summary of the archive's contents.
    """
    broker = Broker(servers, _get_connector_options(spark, "kafka"))
    export = Export(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    kitchen = KitchenConsumer(warehouse)
    billing = BillingConsumer(warehouse)
    kitchen.start_from(export.read("kitchen_tickets"))
    billing.start_from(export.read("bills"))
    archive = EventArchive(warehouse)
    subscriptions = {
        kitchen: [ORDER_TOPIC],
        billing: [ORDER_TOPIC],
        AnalyticsConsumer(warehouse): [ORDER_TOPIC, BILL_TOPIC],
        archive: TOPICS,
    }
    await_all(
        *[
            consumer.start(broker.stream(spark, topics), pace)
            for consumer, topics in subscriptions.items()
        ]
    )
    return archive.inventory()


def relay_to_broker(
    spark: SparkSession, data_dir: str, servers: str, pace: Pace = CATCH_UP_TRIGGER
) -> DataFrame:
    """Forward messages published in the warehouse at ``data_dir`` to Kafka with at-least-once delivery.

    A redelivered message keeps its event id. Returns the message count for each topic.
    """
    broker = Broker(servers, _get_connector_options(spark, "kafka"))
    warehouse = Warehouse(spark, data_dir)
    published_df = union_by_name(warehouse.topic(name).stream() for name in TOPICS)
    await_all(
        pace.start(
            broker.writer(published_df), warehouse.path("topics/_relay_position")
        )
    )
    return _count_table_rows({name: warehouse.topic(name).read() for name in TOPICS})


def _get_connector_options(spark: SparkSession, connector: str) -> dict[str, str]:
    prefix = f"spark.platewise.{connector}."
    settings = spark.sparkContext.getConf().getAll()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }


def _count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.selectExpr(f"'{name}' AS name", "count(*) AS rows")
        for name, df in tables.items()
    )
