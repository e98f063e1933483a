"""Order preparation time model, with multiplicative effects for order size, hour of day and restaurant."""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_percentile,
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    size,
)

from platewise.models.regression import (
    OrderModel,
    RegressionConfig,
    build_feature_array,
    clipped_log1p,
)

TYPICAL_WAIT_SECONDS = 20 * 60
MODEL_CONFIG = RegressionConfig(
    "gaussian",
    feature_count=3 + 24,
    ridge=0.01,
    restaurant_penalty=0.5,
    prior_labels=(
        math.log1p(TYPICAL_WAIT_SECONDS / 2),
        math.log1p(TYPICAL_WAIT_SECONDS * 2),
    ),
)


def describe(placements: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the model features for each order, using only data from its own placement."""
    total_quantity = aggregate(
        "items.quantity", lit(0.0), lambda total, quantity: total + quantity
    )
    features = build_feature_array(
        clipped_log1p(total_quantity), total_quantity <= 1, clipped_log1p(size("items"))
    )
    created_at = col("placed_at").alias("created_at")
    return placements.select(
        "order_id", "restaurant_id", created_at, features, *extra_columns
    )


def train(orders: DataFrame) -> OrderModel:
    """Fit the model to log-transformed ``wait_seconds``, so that it predicts the median rather than the mean."""
    return OrderModel.fit(
        orders.withColumn("label", clipped_log1p("wait_seconds")), MODEL_CONFIG
    )


def predict(model: OrderModel, orders: DataFrame) -> DataFrame:
    """Add a finite, non-negative ``predicted_seconds`` column to orders returned by ``describe``."""
    seconds = least(greatest(expm1("score"), lit(0.0)), lit(sys.float_info.max))
    return model.with_score(orders).withColumn("predicted_seconds", seconds)


def errors(predictions: DataFrame, training_orders: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that always predicts the training median."""
    median = training_orders.agg(approx_percentile("wait_seconds", 0.5)).scalar()
    return predictions.withColumn("median", median).agg(
        count("wait_seconds").alias("orders"),
        avg(F.abs(col("predicted_seconds") - col("wait_seconds"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("median") - col("wait_seconds"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
