"""Load exported tables, decode raw topics, and export and import tables as NDJSON."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from platewise.functions.money import MONEY_SUM_TYPE
from platewise.operators import events
from platewise.operators.event_types import BILL_EVENTS, ORDER_EVENTS
from platewise.operators.keyed import union_by_name
from platewise.operators.sequences import RunningSum, plan_running_measures
from platewise.schemas import SERVICE_TABLES
from platewise.session import run_concurrently
from platewise.sources.changes import ChangelogTable
from platewise.sources.export import Export
from platewise.sources.ndjson import append_ndjson, read_ndjson
from platewise.sources.tables import MonthPartitionedLayout, ValuePartitionedLayout
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import CATCH_UP_TRIGGER, Pace, await_all
from platewise.streaming.exports import FactExporter

# The column summed as each table's control total in the load manifest.
CONTROL_TOTAL_COLUMNS = {
    "foods": "price",
    "order_items": "subtotal",
    "food_orders": "total_amount",
    "bills": "total_amount",
}


def load_operational_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the eight service tables against their schemas and store them partitioned by month.

    Nothing is written unless all tables pass. Returns the load manifest, with one row per table and month.
    """
    export = Export(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(spark, *[partial(export.check, name) for name in SERVICE_TABLES])

    def load_table(name: str) -> DataFrame:
        loaded = warehouse.snapshot(
            f"loaded/{name}", MonthPartitionedLayout("created_at")
        ).replace(export.read(name))
        amount_expr = f"{CONTROL_TOTAL_COLUMNS.get(name, 'NULL')} AS amount"
        return loaded.selectExpr(
            f"'{name}' AS table_name", "month", "id", "created_at", amount_expr
        )

    return (
        union_by_name(
            run_concurrently(
                spark, *[partial(load_table, name) for name in SERVICE_TABLES]
            )
        )
        .groupBy("table_name", "month")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.max("created_at").alias("last_created_at"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("amount"),
        )
    )


def decode_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the order and bill topics into a typed table per event type and a dead-letter table.

    The tables are the partitions of ``events``, written in one pass; ``events.select_events_of_type`` and
    ``events.dead_letters`` each read one. Returns the outcome for every message.
    """
    event_types = ORDER_EVENTS + BILL_EVENTS
    table = Warehouse(spark, out_dir).snapshot(
        "events", ValuePartitionedLayout(events.TRAY_COLUMN)
    )
    messages = table.replace(
        events.classify_messages(Export(spark, data_dir).read("event_log"), event_types)
    )
    shared_fields = [
        events.coalesce_shared_field(name, event_types)
        for name in ("event_id", "order_id", "event_time")
    ]
    return messages.select("seq", "outcome", "event_type", *shared_fields)


def ndjson_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the orders as NDJSON, writing null optional text as empty strings, and return the reloaded orders.

    Malformed lines are quarantined in ``refused/ndjson_lines``.
    """
    warehouse = Warehouse(spark, out_dir)
    schema = SERVICE_TABLES["food_orders"]
    output_path = warehouse.next_version("ndjson/food_orders")
    append_ndjson(
        Export(spark, data_dir).read("food_orders").fillna("", schema.optional),
        output_path,
        schema,
    )
    orders, malformed_lines = read_ndjson(spark, output_path, schema)
    warehouse.log("refused/ndjson_lines").commit(malformed_lines)
    return orders


def export_fact_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally export the order, item and bill facts as NDJSON.

    A rerun reads only the log files that arrived since the last run and appends only new rows. Returns every
    exported line with its main fields parsed.
    """
    exporter = FactExporter(Warehouse(spark, out_dir))
    event_stream = Export(spark, data_dir).stream(
        "event_log", trigger.files_per_batch, bool(trigger.interval)
    )
    await_all(exporter.start(event_stream, trigger))
    lines = {
        name: feed.read().withColumn("fact_table", lit(name))
        for name, feed in exporter.feeds.items()
    }

    def number_versions(
        name: str, table: ChangelogTable, detail_column: str
    ) -> DataFrame:
        # A late event renumbers later versions, so exported lines carry the sort keys instead of a version number.
        sort_keys = ["is_update", "updated_at", "event_id"]
        # The table has the same keys as its exported lines, so use it to detect hot keys without parsing any JSON.
        add_running_measures = plan_running_measures(
            table.read().selectExpr(f"{table.key[0]} AS id", *sort_keys),
            "id",
            sort_keys,
        )
        numbered = add_running_measures(lines[name], row_no=RunningSum(lit(1)))
        return numbered.withColumnsRenamed(
            {"id": "entity_id", "total_amount": "amount", detail_column: "detail"}
        )

    item_renames = {
        "order_id": "entity_id",
        "line_no": "row_no",
        "subtotal": "amount",
        "food_name": "detail",
    }
    exported_facts = [
        number_versions("order_facts", exporter.order_facts, "special_instructions"),
        lines["order_item_facts"].withColumnsRenamed(item_renames),
        number_versions("bill_facts", exporter.bill_facts, "payment_method"),
    ]
    output_columns = ["status", "amount", "created_at", "paid_at", "detail", "line"]
    return union_by_name(exported_facts).select(
        "fact_table", "entity_id", col("row_no").cast("int"), *output_columns
    )
