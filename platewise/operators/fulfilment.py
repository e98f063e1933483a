"""Order fulfilment metrics: wait times, kitchen load, status transitions, delays and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    some,
    struct,
    when,
)

from platewise.functions.rules import is_not_true
from platewise.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    whole_seconds_between,
)
from platewise.operators.facts import (
    EVENT_SORT_COLUMNS,
    INITIAL_STATUS,
    latest_event_struct,
    compute_order_milestones,
)
from platewise.operators.keyed import join_skewed
from platewise.operators.sequences import (
    PreviousNonNull,
    RunningSum,
    with_running_measures,
)
from platewise.session import materialize

KITCHEN_EXIT_STATUSES = ("READY", "DELIVERED_TO_SERVICE", "COMPLETED", "CANCELLED")


def with_wait_seconds(placements: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``wait_seconds`` from placement to the first READY event; null if never READY or negative (clock skew)."""
    wait_seconds = whole_seconds_between("placed_at", "ready_at")
    ready_times = compute_order_milestones(
        updates.filter(col("new_status") == "READY")
    ).select("order_id", "ready_at")
    return placements.join(ready_times, "order_id", "left").withColumn(
        "wait_seconds", when(wait_seconds >= 0, wait_seconds)
    )


def compute_wait_percentiles(waits: DataFrame) -> DataFrame:
    """Compute the exact nearest-rank p50 and p90, and the maximum wait time, per restaurant.

    Uses a histogram with one row per restaurant and wait in seconds, to avoid holding all waits in memory.
    """
    valid_waits = waits.filter(isnotnull("wait_seconds"))
    histogram = materialize(
        valid_waits.groupBy("restaurant_id", "wait_seconds").count()
    )
    totals = histogram.groupBy("restaurant_id").agg(
        F.sum("count").alias("ready_orders")
    )
    cumulative_counts = with_running_measures(
        histogram, "restaurant_id", ["wait_seconds"], rank=RunningSum(col("count"))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                col("rank") * 100 >= col("ready_orders") * percent, col("wait_seconds")
            )
        )

    return (
        join_skewed(cumulative_counts, totals, "restaurant_id")
        .groupBy("restaurant_id", "ready_orders")
        .agg(
            percentile(50).alias("p50_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max("wait_seconds").alias("max_seconds"),
        )
    )


def compute_peak_load(tickets: DataFrame) -> DataFrame:
    """Compute each kitchen's peak concurrent open tickets and when it first occurred, from delivered tickets only."""
    delivered = tickets.filter(
        "status = 'DELIVERED_TO_SERVICE' AND updated_at > created_at"
    )
    deltas = delivered.selectExpr(
        "restaurant_id", "stack(2, created_at, 1, updated_at, -1) AS (ts, step)"
    )
    net_deltas = materialize(
        deltas.groupBy("restaurant_id", "ts").agg(
            F.sum("step").alias("net"), count_if(col("step") > 0).alias("opened")
        )
    )
    return (
        with_running_measures(
            net_deltas, "restaurant_id", ["ts"], open=RunningSum(col("net"))
        )
        .groupBy("restaurant_id")
        .agg(
            F.sum("opened").alias("ticket_count"),
            F.max("open").alias("peak_open"),
            min_by("ts", struct(-col("open"), "ts")).alias("peak_at"),
        )
    )


def count_status_transitions(placements: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the count, distinct order count and mean elapsed time of each status transition."""
    status_events = materialize(
        updates.select("order_id", *EVENT_SORT_COLUMNS, "new_status")
    )
    event = struct("new_status", "event_time")
    transitions = with_running_measures(
        status_events, "order_id", EVENT_SORT_COLUMNS, before=PreviousNonNull(event)
    )
    elapsed_micros = micros_between(
        coalesce("before.event_time", "placed_at"), "event_time"
    ).cast("decimal(20,0)")
    return (
        join_skewed(transitions, placements.select("order_id", "placed_at"), "order_id")
        .groupBy(
            coalesce("before.new_status", lit(INITIAL_STATUS)).alias("from_status"),
            col("new_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            (
                F.sum(elapsed_micros).cast("double") / count("*") / MICROS_PER_SECOND
            ).alias("mean_seconds"),
        )
    )


def match_payments(
    placements: DataFrame, payments: DataFrame, within_seconds: int
) -> DataFrame:
    """Left join each order to its first payment made within ``within_seconds`` after placement."""
    orders = placements.select("order_id", "restaurant_id", "placed_at")
    first_payments = (
        join_skewed(payments, orders.drop("restaurant_id"), "order_id")
        .filter(
            col("paid_at").between(
                col("placed_at"), add_seconds("placed_at", within_seconds)
            )
        )
        .groupBy("order_id")
        .agg(
            F.min(struct("paid_at", "event_id", "bill_id", "payment_method")).alias(
                "payment"
            )
        )
    )
    return orders.join(first_payments, "order_id", "left").select(
        *orders.columns,
        col("payment").isNotNull().alias("paid_in_time"),
        "payment.bill_id",
        "payment.payment_method",
        "payment.paid_at",
    )


def unfinished_at_deadline(
    placements: DataFrame, updates: DataFrame, allowed_seconds: int
) -> DataFrame:
    """Return orders with no recorded kitchen exit status within ``allowed_seconds`` of placement."""
    deadline = add_seconds("placed_at", allowed_seconds).alias("deadline")
    orders = placements.select("order_id", "restaurant_id", deadline)
    is_done = col("new_status").isin(*KITCHEN_EXIT_STATUSES)
    status_at_deadline = (
        join_skewed(updates, orders.drop("restaurant_id"), "order_id")
        .filter("event_time <= deadline")
        .groupBy("order_id")
        .agg(
            latest_event_struct("new_status").alias("last"),
            some(is_done).alias("is_done"),
        )
    )
    return (
        orders.join(status_at_deadline, "order_id", "left")
        .filter(is_not_true(col("is_done")))
        .select(
            *orders.columns,
            coalesce("last.new_status", lit(INITIAL_STATUS)).alias("last_status"),
        )
    )
