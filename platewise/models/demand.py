"""A top-down forecast of daily orders.

Most restaurants have too few daily orders to model individually, so the trend and weekly seasonality
are fitted to platform-wide totals and the forecast is allocated to restaurants by their share of orders.
The full history is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    get,
    lit,
    posexplode,
    when,
)

from platewise.functions.times import utc_date
from platewise.session import materialize

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 6 * DAYS_PER_WEEK
MIN_DAYS_FOR_TREND = 4 * DAYS_PER_WEEK


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count orders per restaurant and UTC day. Days without orders are omitted."""
    grouped = orders.groupBy("restaurant_id", utc_date("created_at").alias("day"))
    return grouped.agg(count("*").alias("orders"))


def forecast(history: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Forecast ``predicted_orders`` for each restaurant in ``history`` over ``horizon_days`` days from ``start``.

    ``baseline_orders`` is a seasonal naive forecast: the count on the same weekday in the week before ``start``.
    """
    age, orders = col("age"), col("orders")
    history_with_age = materialize(
        history.withColumn("age", date_diff(lit(start), "day"))
    )
    weight = orders * F.pow(0.5, age / HALF_LIFE_DAYS)
    # Safe to collect: one row per calendar day, regardless of order volume.
    daily_totals = (
        history_with_age.groupBy("age").agg(F.sum(orders), F.sum(weight)).collect()
    )
    platform_forecast = _forecast_platform_orders(
        {day_age: total for day_age, total, _ in daily_totals}, horizon_days
    )
    orders_per_weight = platform_forecast / (
        sum(day_weight for _, _, day_weight in daily_totals) or 1.0
    )

    last_week = [
        F.sum(when(age == DAYS_PER_WEEK - weekday, orders).otherwise(0))
        for weekday in range(DAYS_PER_WEEK)
    ]
    return (
        history_with_age.groupBy("restaurant_id")
        .agg(
            coalesce(F.sum(weight), lit(0.0)).alias("weight"),
            array(*last_week).alias("last_week"),
        )
        .select(
            "*",
            posexplode(lit(orders_per_weight.tolist())).alias("ahead", "per_weight"),
        )
        .select(
            "restaurant_id",
            date_add(lit(start), "ahead").alias("day"),
            F.round(col("weight") * col("per_weight"), 6).alias("predicted_orders"),
            get("last_week", col("ahead") % DAYS_PER_WEEK).alias("baseline_orders"),
        )
    )


def compute_error_metrics(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of its baseline against the actual daily counts."""
    joined = predictions.join(actuals, ["restaurant_id", "day"], "left").fillna(
        {"orders": 0}
    )
    return joined.selectExpr(
        "sqrt(avg(pow(predicted_orders - orders, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(baseline_orders - orders, 2))) AS baseline_root_mean_squared_error",
    )


def _forecast_platform_orders(
    orders_by_age: dict[int, int], horizon_days: int
) -> np.ndarray:
    """Forecast platform-wide daily orders as a linear trend multiplied by a day-of-week factor."""
    past = np.arange(-max([DAYS_PER_WEEK, *orders_by_age]), 0)
    future = np.arange(horizon_days)
    orders = np.array([orders_by_age.get(-day, 0) for day in past])
    weights = 0.5 ** (-past / HALF_LIFE_DAYS)
    # Add-one smoothing keeps a sparse history from producing a zero factor for any weekday.
    seasonality = (
        np.bincount(past % DAYS_PER_WEEK, weights * orders) + 1
    ) / np.bincount(past % DAYS_PER_WEEK, weights)
    degree = int(len(past) >= MIN_DAYS_FOR_TREND)
    trend = np.polyfit(
        past, orders / seasonality[past % DAYS_PER_WEEK], degree, w=np.sqrt(weights)
    )
    return np.polyval(trend, future).clip(min=0) * seasonality[future % DAYS_PER_WEEK]
