"""Reconciliation of the service tables and the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    sha2,
    some,
    unhex,
    when,
)

from platewise.functions.rules import Rule, first_matching_label
from platewise.functions.times import add_seconds, utc_date, whole_seconds_between
from platewise.operators.event_types import SERVICE_EVENTS
from platewise.operators.events import coalesce_shared_field, with_typed_events
from platewise.operators.facts import INITIAL_STATUS
from platewise.operators.keyed import union_by_name


def compare_orders(orders: DataFrame, order_facts: DataFrame) -> DataFrame:
    """Return every order in the table or the facts, with a ``verdict`` on whether the two match."""
    column_aliases = {"status": "status", "total_amount": "amount"}
    joined = _join_for_comparison(
        orders.withColumnRenamed("id", "order_id"),
        order_facts,
        "order_id",
        column_aliases,
    )
    has_initial_status = (col("table_status") == "PLACED") & (
        col("log_status") == INITIAL_STATUS
    )
    verdict = first_matching_label(
        *_presence_and_amount_rules(),
        ("STATUS_DIFFERS", _differs("status") & ~has_initial_status),
        otherwise="MATCH",
    )
    return joined.select("order_id", verdict.alias("verdict"), *joined.columns[1:])


def compare_bills(bills: DataFrame, bill_facts: DataFrame) -> DataFrame:
    """Return the bills that differ between the table and the facts, each with its first ``problem``."""
    column_aliases = {
        "status": "status",
        "payment_method": "method",
        "total_amount": "amount",
    }
    normalized_facts = bill_facts.withColumn(
        "payment_method", nullif("payment_method", lit(""))
    )
    joined = _join_for_comparison(
        bills.withColumnRenamed("id", "bill_id"),
        normalized_facts,
        "bill_id",
        column_aliases,
    )
    problem = first_matching_label(
        *_presence_and_amount_rules(),
        ("STATUS_DIFFERS", _differs("status")),
        ("METHOD_DIFFERS", _differs("method")),
        otherwise=None,
    )
    return joined.select(
        "bill_id", problem.alias("problem"), *joined.columns[1:]
    ).filter(isnotnull("problem"))


def compare_services(
    orders: DataFrame, items: DataFrame, tickets: DataFrame, bills: DataFrame
) -> DataFrame:
    """Check consistency across the order, kitchen and billing services, returning one row per order and ``problem``.

    The four tables are unioned and grouped once, so a skewed order is partially aggregated within
    each task and there is no join fan-out.
    """
    projections = [
        orders.selectExpr("id AS order_id", "status AS order_status", "total_amount"),
        items.selectExpr("order_id", "subtotal AS item_amount"),
        tickets.selectExpr("order_id", "status AS ticket_status"),
        bills.selectExpr("order_id", "status AS bill_status", "subtotal AS billed"),
    ]
    status = F.max("order_status")
    total = F.max("total_amount")
    is_cancelled = status == "CANCELLED"
    has_active_ticket = some(
        col("ticket_status").isin("NEW", "ACCEPTED", "IN_PROGRESS")
    )
    checks = {
        "NO_TICKET": count("ticket_status") == 0,
        "MANY_TICKETS": count("ticket_status") > 1,
        "NO_BILL": count("bill_status") == 0,
        "ITEMS_TOTAL": coalesce(F.sum("item_amount"), lit(0)) != total,
        "BILL_SUBTOTAL": (F.min("billed") != total) | (F.max("billed") != total),
        "CANCELLED_BUT_BILLED": is_cancelled
        & some(col("bill_status").isin("PENDING", "PAID")),
        "CANCELLED_BUT_COOKING": is_cancelled & has_active_ticket,
        "COMPLETED_UNPAID": (status == "COMPLETED")
        & some(col("bill_status") == "PENDING"),
    }
    failed_checks = array(
        *[when(condition, problem) for problem, condition in checks.items()]
    )
    has_ticket_or_bill = count("ticket_status") + count("bill_status") > 0
    problems = when(
        status.isNull(), array(when(has_ticket_or_bill, "NO_ORDER"))
    ).otherwise(failed_checks)
    per_order = (
        union_by_name(projections).groupBy("order_id").agg(problems.alias("problems"))
    )
    return per_order.select("order_id", explode("problems").alias("problem")).filter(
        isnotnull("problem")
    )


def compute_delivery_metrics(log: DataFrame, late_after_seconds: int) -> DataFrame:
    """Count unusable, redelivered and late messages per topic and arrival date."""
    with_day = log.withColumn("day", utc_date("received_at"))
    with_event_time = with_typed_events(with_day, SERVICE_EVENTS).select(
        "*", coalesce_shared_field("event_time", SERVICE_EVENTS)
    )
    daily_metrics = with_event_time.groupBy("topic", "day").agg(
        count("*").alias("messages"),
        count("payload").alias("payloads"),
        count_if(isnull("event_time")).alias("unusable"),
        count_if(
            col("received_at") > add_seconds("event_time", late_after_seconds)
        ).alias("late"),
        F.max(whole_seconds_between("event_time", "received_at")).alias(
            "max_delay_seconds"
        ),
    )
    # Any repeat of a payload within a topic is a redelivery. Group by digest to avoid shuffling full payloads.
    first_delivery_counts = (
        with_day.filter(isnotnull("payload"))
        .groupBy("topic", unhex(sha2("payload", 256)))
        .agg(min_by("day", "seq").alias("day"))
        .groupBy("topic", "day")
        .agg(count("*").alias("originals"))
    )
    redelivered = col("payloads") - coalesce("originals", lit(0))
    return daily_metrics.join(first_delivery_counts, ["topic", "day"], "left").select(
        "topic",
        "day",
        "messages",
        "unusable",
        redelivered.alias("redelivered"),
        "late",
        "max_delay_seconds",
    )


def _join_for_comparison(
    table: DataFrame, log: DataFrame, key: str, column_aliases: dict[str, str]
) -> DataFrame:
    """Full outer join on ``key``, returning each compared column as ``table_<alias>`` and ``log_<alias>``."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            key,
            *[
                f"{column} AS {prefix}_{alias}"
                for column, alias in column_aliases.items()
            ],
        )

    paired_columns = [
        f"{prefix}_{alias}"
        for alias in column_aliases.values()
        for prefix in ("table", "log")
    ]
    return (
        prefix_columns(table, "table")
        .join(prefix_columns(log, "log"), key, "full")
        .select(key, *paired_columns)
    )


def _differs(alias: str) -> Column:
    return ~col(f"table_{alias}").eqNullSafe(col(f"log_{alias}"))


def _presence_and_amount_rules() -> list[Rule]:
    return [
        ("ONLY_TABLE", isnull("log_status")),
        ("ONLY_LOG", isnull("table_status")),
        ("AMOUNT_DIFFERS", _differs("amount")),
    ]
