"""Streaming jobs over an input directory.

Each job consumes its log with the trigger given by ``pace``, by default until it has caught up, and returns
the table it maintains. When rerun with the same ``out_dir``, it resumes from its checkpoint.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from platewise.domain import TAX_RATE
from platewise.operators import billing, facts, kitchen
from platewise.plans.operations.ordering import get_ordering_outcomes
from platewise.plans.state import Platform
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse
from platewise.streaming.access import LoginCounters, SessionTracker
from platewise.streaming.archive import EventArchive
from platewise.streaming.commands import LifecycleConsumer
from platewise.streaming.consumer import CATCH_UP_TRIGGER, Consumer, Pace, await_all
from platewise.streaming.dashboards import HourlyRevenue, StatusBoard, TrendingFoods
from platewise.streaming.monitors import PaymentMatcher, StallMonitor
from platewise.streaming.ordering import OrderFlow
from platewise.streaming.services import (
    AnalyticsConsumer,
    BillingConsumer,
    KitchenConsumer,
)


def stream_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Create one kitchen ticket for every placed order that has none, and return the new tickets."""
    consumer = KitchenConsumer(Warehouse(spark, out_dir))
    consumer.start_from(Export(spark, data_dir).read("kitchen_tickets"))
    _run_consumer(consumer, data_dir, "event_log", pace)
    return kitchen.summarize_tickets(consumer.added())


def stream_bills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Create and publish one bill for every placed order that has none.

    Return the new bills, plus a row with status AMOUNT_OVERFLOW for each order too large to bill.
    """
    consumer = BillingConsumer(Warehouse(spark, out_dir), tax_rate)
    consumer.start_from(Export(spark, data_dir).read("bills"))
    _run_consumer(consumer, data_dir, "event_log", pace)
    return billing.summarize_bills(consumer.added())


def stream_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the order, item and bill fact tables, and return a monthly summary of each."""
    consumer = AnalyticsConsumer(Warehouse(spark, out_dir))
    _run_consumer(consumer, data_dir, "event_log", pace)
    return facts.summarize_facts_by_month(
        consumer.order_facts.read(),
        consumer.item_facts.read(),
        consumer.bill_facts.read(),
    )


def stream_lifecycles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Validate status and payment commands, publish their events, and return the state of each targeted entity."""
    consumer = LifecycleConsumer(Warehouse(spark, out_dir), Export(spark, data_dir))
    _run_consumer(consumer, data_dir, "order_commands", pace)
    return consumer.statuses()


def stream_lifecycle_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Run the ``stream_lifecycles`` consumer and return its outbox: status events, payments and ready notifications."""
    consumer = LifecycleConsumer(Warehouse(spark, out_dir), Export(spark, data_dir))
    _run_consumer(consumer, data_dir, "order_commands", pace)
    return consumer.outbox()


def stream_order_flow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Run ordering as a stream: place orders, create their tickets and bills, and apply commands to any stored row.

    Return each order, ticket and bill that was inserted or targeted by a command.
    """
    platform = Platform(spark, data_dir, out_dir)
    await_all(OrderFlow(platform).follow_logs(pace))
    return get_ordering_outcomes(platform)


def stream_event_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Archive all raw messages by topic and day, and return a summary of the archive."""
    archive = EventArchive(Warehouse(spark, out_dir))
    _run_consumer(archive, data_dir, "event_log", pace)
    return archive.inventory()


def stream_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain order count and revenue per restaurant and hour."""
    consumer = HourlyRevenue(Warehouse(spark, out_dir))
    _run_consumer(consumer, data_dir, "event_log", pace)
    return consumer.hours.read()


def stream_orders_by_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain order count and total amount per restaurant and status."""
    consumer = StatusBoard(Warehouse(spark, out_dir))
    _run_consumer(consumer, data_dir, "event_log", pace)
    return consumer.board.read()


def stream_trending_foods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    window_days: int = 7,
    limit: int = 10,
) -> DataFrame:
    """Maintain the best-selling foods for each sliding window."""
    consumer = TrendingFoods(Warehouse(spark, out_dir), window_days, limit)
    _run_consumer(consumer, data_dir, "event_log", pace)
    return consumer.top.read()


def stream_payment_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    within_minutes: int = 120,
) -> DataFrame:
    """Track which orders were paid within ``within_minutes`` of being placed."""
    consumer = PaymentMatcher(Warehouse(spark, out_dir), within_minutes * 60)
    _run_consumer(consumer, data_dir, "event_log", pace)
    return consumer.matches.read()


def stream_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    allowed_minutes: int = 45,
) -> DataFrame:
    """Maintain alerts for orders that were neither ready nor closed within ``allowed_minutes``."""
    consumer = StallMonitor(Warehouse(spark, out_dir), allowed_minutes * 60)
    _run_consumer(consumer, data_dir, "event_log", pace)
    return consumer.alerts.read()


def stream_verify_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Verify one-time codes as attempts arrive, and maintain login counters per email."""
    consumer = LoginCounters(Warehouse(spark, out_dir))
    _run_consumer(consumer, data_dir, "access_log", pace)
    return consumer.counters.read()


def stream_session_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Match gateway calls to their sessions, and count uses of a token after its session has ended."""
    consumer = SessionTracker(
        Warehouse(spark, out_dir), Export(spark, data_dir).read("user_accounts")
    )
    _run_consumer(consumer, data_dir, "access_log", pace)
    return consumer.sessions.read().drop("session_id", "valid_from")


def _run_consumer(
    consumer: Consumer | EventArchive, data_dir: str, log_name: str, pace: Pace
) -> None:
    log = Export(consumer.spark, data_dir).stream(
        log_name, pace.files_per_batch, bool(pace.interval)
    )
    for _ in range(
        consumer.catch_up_passes
        if isinstance(consumer, Consumer) and not pace.interval
        else 1
    ):
        await_all(consumer.start(log, pace))
