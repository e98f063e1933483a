"""A generalised linear model over order features, with a per-restaurant offset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    transform,
)

from platewise.functions.times import utc_hour
from platewise.operators.keyed import join_skewed
from platewise.session import materialize


@dataclass(frozen=True)
class RegressionConfig:
    """Hyperparameters for fitting an ``OrderModel``.

    ``restaurant_penalty`` shrinks the offsets of restaurants with few orders towards 0.
    ``prior_labels`` are added to the training data as one pseudo-observation each, which keeps the
    fit finite when there are no orders yet or all have the same label.
    """

    family: str
    feature_count: int
    ridge: float
    restaurant_penalty: float
    prior_labels: tuple[float, ...]


@dataclass(frozen=True)
class OrderModel:
    """Shared coefficients for the ``features`` array, and a table of ``offset`` per ``restaurant_id``."""

    shared: GeneralizedLinearRegressionModel
    offsets: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame, config: RegressionConfig) -> OrderModel:
        """Fit the coefficients to ``label``, then take one Newton step for each restaurant's offset."""
        prior_rows = orders.sparkSession.range(1, numPartitions=1).select(
            array_repeat(lit(0.0), config.feature_count).alias("features"),
            explode(lit(list(config.prior_labels))).alias("label"),
        )
        estimator = GeneralizedLinearRegression(
            family=config.family,
            regParam=config.ridge,
            tol=1e-3,
            featuresCol="vector",
            linkPredictionCol="link",
        )
        shared = estimator.fit(
            _with_feature_vector(
                orders.select("features", "label").unionByName(prior_rows)
            )
        )

        mean = col("prediction")
        variance = mean * (1 - mean) if config.family == "binomial" else lit(1.0)
        step = F.sum(col("label") - mean) / (
            F.sum(variance) + config.restaurant_penalty
        )
        offsets = (
            shared.transform(_with_feature_vector(orders))
            .groupBy("restaurant_id")
            .agg(step.alias("offset"))
        )
        return cls(shared, materialize(offsets))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrderModel:
        shared = GeneralizedLinearRegressionModel.load(f"{path}/shared")
        return cls(shared, spark.read.parquet(f"{path}/offsets"))

    def save(self, path: str) -> None:
        self.shared.save(f"{path}/shared")
        self.offsets.write.parquet(f"{path}/offsets")

    def with_score(self, orders: DataFrame) -> DataFrame:
        """Add ``score``, the prediction on the link scale. Unseen restaurants get an offset of 0."""
        predictions = self.shared.transform(_with_feature_vector(orders))
        # Round so that reruns are reproducible: the last digits depend on the merge order of partial sums.
        score = F.round(col("link") + coalesce("offset", lit(0.0)), 5)
        return join_skewed(predictions, self.offsets, "restaurant_id", "left").select(
            *orders.columns, score.alias("score")
        )


def clipped_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + x)``, treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def build_feature_array(*features: Column) -> Column:
    """Build an array of the given features followed by the one-hot encoded UTC hour of ``created_at``."""
    hour = utc_hour("created_at")
    hour_one_hot = transform(
        sequence(lit(0), lit(23)), lambda h: (h == hour).cast("double")
    )
    return concat(
        array(*[feature.cast("double") for feature in features]), hour_one_hot
    ).alias("features")


def _with_feature_vector(orders: DataFrame) -> DataFrame:
    return orders.withColumn("vector", array_to_vector("features"))
