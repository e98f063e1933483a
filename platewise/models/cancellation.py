"""Predict the probability that an order is cancelled, using features available at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, isnotnull, lit, try_divide

from platewise.models.regression import (
    OrderModel,
    RegressionConfig,
    build_feature_array,
    clipped_log1p,
)
from platewise.operators.sequences import RunningSum, with_running_measures
from platewise.session import materialize

MODEL_CONFIG = RegressionConfig(
    "binomial",
    feature_count=5 + 24,
    ridge=0.02,
    restaurant_penalty=4.0,
    prior_labels=(0.0, 1.0),
)


def build_features(
    orders: DataFrame, items: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the features for each order. Its status and last update are excluded to avoid target leakage."""
    basket_stats = items.groupBy(col("order_id").alias("id")).agg(
        count("*").alias("lines"),
        F.sum(col("quantity").cast("double")).alias("portions"),
    )
    features = build_feature_array(
        clipped_log1p("total_amount"),
        clipped_log1p("lines"),
        clipped_log1p("portions"),
        isnotnull("delivery_address"),
        isnotnull("special_instructions"),
    )
    return orders.join(basket_stats, "id", "left").select(
        col("id").alias("order_id"),
        "restaurant_id",
        "created_at",
        features,
        *extra_columns,
    )


def train(orders: DataFrame) -> OrderModel:
    """Fit a logistic regression model with ``cancelled`` as the label."""
    return OrderModel.fit(
        orders.withColumn("label", col("cancelled").cast("double")), MODEL_CONFIG
    )


def predict(model: OrderModel, orders: DataFrame) -> DataFrame:
    """Add the cancellation ``probability`` to orders produced by ``build_features``."""
    return model.with_score(orders).withColumn(
        "probability", 1 / (1 + exp(-col("score")))
    )


def area_under_curve(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The random baseline is 0.5."""
    label_counts = predictions.groupBy(lit(0).alias("curve"), "probability").agg(
        count_if("cancelled").cast("double").alias("cancelled"),
        count_if(~col("cancelled")).alias("kept"),
    )
    cumulative_counts = with_running_measures(
        materialize(label_counts),
        "curve",
        ["probability"],
        kept_so_far=RunningSum(col("kept")),
    )
    concordant_pairs = F.sum(col("cancelled") * (col("kept_so_far") - col("kept") / 2))
    auc = try_divide(concordant_pairs, F.sum("cancelled") * F.sum("kept"))
    return cumulative_counts.agg(
        auc.alias("area_under_curve"), lit(0.5).alias("baseline_area_under_curve")
    )
