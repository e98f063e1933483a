"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, date_diff, lit, stddev_pop

from platewise.functions.money import money_sum
from platewise.functions.times import utc_date
from platewise.models.regression import clipped_log1p
from platewise.session import run_concurrently, materialize

RFM_FEATURES = ("recency_days", "order_count", "total_spent")
# k-means only converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def build_rfm_profiles(orders: DataFrame) -> DataFrame:
    """Compute ``RFM_FEATURES`` per customer. Recency is relative to the latest order date in the dataset."""
    last_day = utc_date(F.max("created_at"))
    customers = orders.groupBy("user_id").agg(
        last_day.alias("last_day"),
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("total_spent"),
    )
    recency = date_diff(orders.agg(last_day).scalar(), "last_day")
    return customers.withColumn("recency_days", recency).select(
        "user_id", *RFM_FEATURES
    )


def assign(customers: DataFrame, segment_count: int) -> DataFrame:
    """Add ``point``, the log-transformed and standardised RFM features, and its k-means ``segment``."""
    customers = materialize(customers)
    log_features = [clipped_log1p(feature) for feature in RFM_FEATURES]
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = customers.withColumn("point", array(*scaled_features))
    if count == 0:
        return points.withColumn("segment", lit(0))

    features = points.withColumn("features", array_to_vector("point"))
    estimators = [
        KMeans(
            k=segment_count, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
        )
        for seed in SEEDS
    ]
    models = run_concurrently(
        customers.sparkSession,
        *[partial(estimator.fit, features) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def summarize_segments(segmented_customers: DataFrame) -> DataFrame:
    """Compute each segment's customer count, centroid and mean of each RFM feature."""
    centroid = array(*[avg(col("point")[axis]) for axis in range(len(RFM_FEATURES))])
    return segmented_customers.groupBy("segment").agg(
        F.count("*").alias("customers"),
        centroid.alias("centre"),
        *[
            avg(feature).cast("double").alias(f"mean_{feature}")
            for feature in RFM_FEATURES
        ],
    )
