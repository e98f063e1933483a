"""Jobs that replay the request logs through all services and capture the resulting table changes."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.domain import BILL_TOPIC, ORDER_TOPIC, TOPICS
from platewise.operators import change_sets
from platewise.operators.keyed import union_by_name
from platewise.plans.access.accounts import LoginStore
from platewise.plans.catalog.history import StoredCatalog
from platewise.plans.operations.ordering import process_orders
from platewise.plans.operations.orders import catch_up_orders, get_point_in_time_pricing
from platewise.plans.state import Platform
from platewise.schemas import SERVICE_TABLES
from platewise.session import PARQUET_CODEC, run_concurrently
from platewise.sources.export import Export
from platewise.sources.folders import Folder
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import await_all
from platewise.streaming.jobs import stream_bills, stream_tickets
from platewise.streaming.services import AnalyticsConsumer


def replay_all_services(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all services to update the eight service tables, four topics and three fact tables.

    The order, kitchen and billing services first catch up with the event log. All requests, including follow-ups,
    are then applied across services: orders use point-in-time catalog prices, each order immediately gets a
    ticket and a bill, and later commands apply to these new rows. The fact tables cover the exported log and
    all messages published by the replay. Returns the row count of each output.
    """
    platform = Platform(spark, data_dir, out_dir)
    _replay_services(platform)
    warehouse = platform.warehouse
    analytics = update_facts(platform.export, platform.warehouse)
    outputs = {
        **{("table", name): platform.current(name) for name in SERVICE_TABLES},
        **{("topic", name): warehouse.topic(name).read() for name in TOPICS},
        ("facts", "order_facts"): analytics.order_facts.read(),
        ("facts", "order_item_facts"): analytics.item_facts.read(),
        ("facts", "bill_facts"): analytics.bill_facts.read(),
    }
    return union_by_name(
        df.selectExpr(f"'{kind}' AS kind", f"'{name}' AS name", "count(*) AS row_count")
        for (kind, name), df in outputs.items()
    )


def database_change_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all services and write the inserts and updates to apply to the service databases.

    Each run atomically writes a complete change set, with one table of full rows per service table.
    It includes changes made to the warehouse by other jobs. Returns one row per change.
    """
    platform = Platform(spark, data_dir, out_dir)
    _replay_services(platform)
    staging_dir = platform.warehouse.path(f"change_sets/_draft-{uuid.uuid4().hex}")

    def write_changes(name: str) -> None:
        platform.changes(name).write.parquet(
            f"{staging_dir}/{name}", compression=PARQUET_CODEC
        )

    run_concurrently(spark, *[partial(write_changes, name) for name in SERVICE_TABLES])
    version_dir = platform.warehouse.next_version("change_sets")
    Folder(spark, staging_dir).rename(version_dir)
    return union_by_name(
        change_sets.outline(name, spark.read.parquet(f"{version_dir}/{name}"))
        for name in SERVICE_TABLES
    )


def _replay_services(platform: Platform) -> None:
    spark = platform.spark
    job_dirs = (platform.export.folder, platform.warehouse.folder)
    run_concurrently(
        spark,
        *[
            partial(job, spark, *job_dirs)
            for job in (catch_up_orders, stream_tickets, stream_bills)
        ],
        lambda: StoredCatalog(platform).update(platform.requests("catalog_changes")),
        lambda: LoginStore(platform).update(
            platform.requests("access_log"), announce=True
        ),
    )
    command_logs = map(platform.requests, ("order_commands", "followup_commands"))
    process_orders(platform, *command_logs, get_point_in_time_pricing(platform))


def update_facts(export: Export, warehouse: Warehouse) -> AnalyticsConsumer:
    """Run the analytics consumer over the exported event log and the messages published since the export."""
    # Published messages carry their request's seq, so offset it to order them after all exported messages.
    max_exported_seq = export.read("event_log").agg(F.max("seq")).first()[0] or 0
    published = union_by_name(
        warehouse.topic(name).stream() for name in (ORDER_TOPIC, BILL_TOPIC)
    )
    resequenced = published.withColumn("seq", col("seq") + max_exported_seq + 1)
    analytics = AnalyticsConsumer(warehouse)
    await_all(analytics.start(union_by_name([export.stream("event_log"), resequenced])))
    return analytics
