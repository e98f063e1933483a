"""Machine learning jobs trained on order history.

Jobs with a ``cutoff`` train only on orders before that UTC date, are evaluated on the remaining orders,
and store their metrics alongside a simple baseline's under ``metrics/``.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from platewise.functions.times import utc_midnight
from platewise.models import cancellation, demand, ready_time, recommendation, segments
from platewise.operators import events, fulfilment
from platewise.session import run_concurrently, materialize
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def recommend_foods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 12, 15),
    limit: int = 10,
) -> DataFrame:
    """Store each customer's top recommendations among the foods they have not ordered yet."""
    export = Export(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    purchase_lines = materialize(
        recommendation.build_purchase_lines(
            export.read("food_orders"), export.read("order_items")
        )
    )
    candidates = materialize(
        recommendation.generate_candidates(
            purchase_lines.filter(_is_before(cutoff)), limit
        )
    )
    personalized = warehouse.snapshot("recommendations").replace(
        recommendation.recommend_personalized(candidates, limit)
    )
    popular = recommendation.recommend_popular(candidates, limit)
    hit_rates = recommendation.compute_hit_rates(
        personalized, popular, purchase_lines, _is_before(cutoff)
    )
    _save_metrics(warehouse, "recommend_foods", hit_rates)
    return personalized


def forecast_daily_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
    days: int = 14,
) -> DataFrame:
    """Store a forecast of each restaurant's daily orders starting at the cutoff, for kitchen staffing."""
    orders = Export(spark, data_dir).read("food_orders")
    warehouse = Warehouse(spark, out_dir)
    forecast = demand.forecast(
        demand.count_daily_orders(orders.filter(_is_before(cutoff))), cutoff, days
    )
    stored_forecast = warehouse.snapshot("order_forecast").replace(forecast)
    actuals = demand.count_daily_orders(orders.filter(~_is_before(cutoff)))
    _save_metrics(
        warehouse,
        "forecast_daily_orders",
        demand.compute_error_metrics(stored_forecast, actuals),
    )
    return stored_forecast


def predict_ready_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Train and save a model of the time until an order is ready, and return its predictions for holdout orders."""
    event_log = Export(spark, data_dir).read("event_log")
    warehouse = Warehouse(spark, out_dir)
    wait_times = fulfilment.with_wait_seconds(
        events.get_placed_orders(event_log), events.get_status_updates(event_log)
    )
    features = materialize(ready_time.describe(wait_times, "wait_seconds"))
    training_data = features.filter(_is_before(cutoff)).filter(
        isnotnull("wait_seconds")
    )
    model = ready_time.train(training_data)
    predictions = ready_time.predict(model, features.filter(~_is_before(cutoff)))
    run_concurrently(
        spark,
        lambda: model.save(warehouse.next_version("models/ready_time")),
        lambda: _save_metrics(
            warehouse,
            "predict_ready_time",
            ready_time.errors(predictions, training_data),
        ),
    )
    return predictions.selectExpr(
        "order_id", "predicted_seconds", "wait_seconds AS actual_seconds"
    )


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 12, 15),
) -> DataFrame:
    """Train and save an order cancellation classifier, and return its predictions for holdout orders."""
    export = Export(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    labelled_orders = export.read("food_orders").withColumn(
        "cancelled", col("status") == "CANCELLED"
    )
    features = materialize(
        cancellation.build_features(
            labelled_orders, export.read("order_items"), "cancelled"
        )
    )
    model = cancellation.train(features.filter(_is_before(cutoff)))
    predictions = cancellation.predict(model, features.filter(~_is_before(cutoff)))
    run_concurrently(
        spark,
        lambda: model.save(warehouse.next_version("models/cancellation")),
        lambda: _save_metrics(
            warehouse,
            "predict_cancellation",
            cancellation.area_under_curve(predictions),
        ),
    )
    return predictions.select("order_id", "probability", "cancelled")


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segment_count: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM), and store the centroids."""
    profiles = segments.build_rfm_profiles(Export(spark, data_dir).read("food_orders"))
    segmented = segments.assign(profiles, segment_count)
    Warehouse(spark, out_dir).snapshot("customer_segments").commit(
        segments.summarize_segments(segmented)
    )
    return segmented.select("user_id", *segments.RFM_FEATURES, "segment")


def _is_before(cutoff: date) -> Column:
    return col("created_at") < utc_midnight(cutoff)


def _save_metrics(warehouse: Warehouse, job_name: str, metrics: DataFrame) -> None:
    """Store and log a job's single row of metrics."""
    stored_metrics = warehouse.snapshot(f"metrics/{job_name}").replace(metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", job_name, stored_metrics.first().asDict())
