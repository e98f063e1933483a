"""Food price history and auditing of charged prices against published prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, sha2, struct, when

from platewise.functions.rules import first_matching_label
from platewise.operators.event_types import FOOD_CREATED, FOOD_UPDATED
from platewise.operators.events import decode
from platewise.operators.keyed import first_per_key
from platewise.operators.sequences import (
    PreviousNonNull,
    RunningSum,
    join_as_of,
    with_running_measures,
)
from platewise.session import materialize


def extract_price_events(log: DataFrame) -> DataFrame:
    """Return all food price events, including redeliveries, each with the ``digest`` of its payload."""
    events = decode(log, FOOD_CREATED, FOOD_UPDATED, keep=["seq", "payload"])
    return events.select(
        "seq", "event_time", "food_id", "price", sha2("payload", 256).alias("digest")
    )


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Build one row per run of consecutive equal prices of a food. Each period ends where the next one starts.

    Menu events have no id, so redeliveries are deduplicated by payload digest.
    """
    sort_columns = ["event_time", "seq"]
    deduplicated = materialize(first_per_key(prices, "digest").drop("digest"))
    with_old_price = materialize(
        with_running_measures(
            deduplicated,
            "food_id",
            sort_columns,
            old_price=PreviousNonNull(col("price")),
        )
    )
    starts_period = ~col("price").eqNullSafe(col("old_price"))
    numbered = with_running_measures(
        with_old_price,
        "food_id",
        sort_columns,
        own_period=RunningSum(starts_period.cast("int")),
    )

    # An event that starts a period is also assigned to the previous period, to set its valid_to.
    own_period = col("own_period").cast("int")
    periods = when(
        starts_period & (own_period > 1), array(own_period, own_period - 1)
    ).otherwise(array(own_period))
    is_own_period = col("period_no") == own_period
    return (
        numbered.withColumn("period_no", explode(periods))
        .groupBy("food_id", "period_no")
        .agg(
            F.min(when(is_own_period, col("price"))).alias("price"),
            F.min("event_time").alias("valid_from"),
            F.min(when(~is_own_period, col("event_time"))).alias("valid_to"),
            count_if(is_own_period).alias("event_count"),
        )
    )


def audit_charged_prices(item_facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each sold line with the published price as of its order time, including late-arriving price events."""
    lines = item_facts.select(
        "order_id", "line_no", "food_id", "unit_price", "created_at"
    )
    price_versions = prices.withColumn("version", struct("price", "event_time"))
    verdict = first_matching_label(
        ("NO_PRICE", col("version").isNull()),
        ("MATCH", col("version.price") == col("unit_price")),
        otherwise="DIFFERENT",
    )
    return join_as_of(
        lines, price_versions, "food_id", at=col("created_at"), since=col("event_time")
    ).select(
        "order_id",
        "line_no",
        "food_id",
        "unit_price",
        col("version.price").alias("listed_price"),
        col("version.event_time").alias("listed_at"),
        verdict.alias("verdict"),
    )
