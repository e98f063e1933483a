"""Test that the models beat their baselines on held-out orders without data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from platewise.jobs import get_folder_jobs
from platewise.models import cancellation
from platewise.models.regression import OrderModel
from platewise.plans import learning
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse
from platewise.statements import has_statement
from tests import rows
from tests.rows import at, order, order_item, uid, values

CUTOFF = date(2025, 2, 1)
SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


def read_metrics(spark, out_dir: str, job_name: str):
    return Warehouse(spark, out_dir).snapshot(f"metrics/{job_name}").read().first()


def test_recommendations_beat_popularity_baseline(spark, sample_dir, out_dir):
    model_recs = defaultdict(list)
    recommendations_df = learning.recommend_foods(spark, sample_dir, out_dir)
    for user_id, food_id in values(
        recommendations_df, "user_id", "food_id", by=["user_id", "position"]
    ):
        model_recs[user_id].append(food_id)

    export = Export(spark, sample_dir)
    orders = {
        row[0]: row[1:]
        for row in values(export.read("food_orders"), "id", "user_id", "created_at")
    }
    train = defaultdict(set)
    holdout = defaultdict(set)
    for order_id, food_id in values(export.read("order_items"), "order_id", "food_id"):
        if order_id in orders:
            user_id, created_at = orders[order_id]
            (train if created_at.date() < date(2024, 12, 15) else holdout)[user_id].add(
                food_id
            )
    buyer_counts = Counter(
        food_id for food_ids in train.values() for food_id in food_ids
    )
    ranking = sorted(
        buyer_counts, key=lambda food_id: (-buyer_counts[food_id], food_id)
    )

    assert set(model_recs) == set(train)
    assert all(
        len((set(model_recs[user_id]) & buyer_counts.keys()) - purchased) == 10
        for user_id, purchased in train.items()
    )
    baseline_recs = {
        user_id: [food_id for food_id in ranking if food_id not in purchased][:10]
        for user_id, purchased in train.items()
    }
    hits, baseline_hits = (
        sum(bool(holdout[user_id] & set(recs[user_id])) for user_id in train)
        for recs in (model_recs, baseline_recs)
    )
    assert hits >= 2 * baseline_hits
    metrics = read_metrics(spark, out_dir, "recommend_foods")
    assert metrics.hit_rate * metrics.customers == pytest.approx(hits)
    assert metrics.baseline_hit_rate * metrics.customers == pytest.approx(baseline_hits)


def test_recommendations_handle_small_catalog_and_ignore_holdout_orders(spark, export):
    purchases = [
        ("ann", "soup", -9),
        ("ann", "tea", -9),
        ("bob", "tea", -9),
        ("bob", "pie", 0),
        ("cy", "tea", 0),
    ]
    data_dir = export(
        food_orders=[
            order(str(row), user_id=row[0], created_at=at(row[2])) for row in purchases
        ],
        order_items=[order_item(str(row), row[1]) for row in purchases],
    )
    recommendations_df = learning.recommend_foods(spark, data_dir, cutoff=CUTOFF)
    assert values(recommendations_df, "user_id", "position", "food_id") == [
        ("bob", 1, uid("soup"))
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, out_dir):
    forecast_df = learning.forecast_daily_orders(spark, sample_dir, out_dir)
    assert set(values(forecast_df.groupBy("restaurant_id").count(), "count")) == {14}
    assert all(
        0 <= predicted < math.inf
        for predicted in values(forecast_df, "predicted_orders")
    )
    rmse, baseline_rmse = read_metrics(spark, out_dir, "forecast_daily_orders")
    assert rmse <= 0.8 * baseline_rmse


def test_forecast_captures_weekly_seasonality_and_ignores_holdout_orders(
    spark, export, out_dir
):
    days = [day for day in range(-56, 0) for _ in range(30 if day % 7 == 2 else 10)] + [
        0
    ] * 24
    data_dir = export(
        food_orders=[
            order(str(n), created_at=at(day * SECONDS_PER_DAY))
            for n, day in enumerate(days)
        ]
    )
    forecast_df = learning.forecast_daily_orders(
        spark, data_dir, out_dir, CUTOFF, days=7
    )
    weekly_pattern = [10, 10, 30, 10, 10, 10, 10]
    assert values(forecast_df, "baseline_orders", by="day") == weekly_pattern
    assert values(forecast_df, "predicted_orders", by="day") == pytest.approx(
        weekly_pattern, rel=0.02
    )
    _, baseline_rmse = read_metrics(spark, out_dir, "forecast_daily_orders")
    assert baseline_rmse == pytest.approx(math.sqrt((14**2 + 30**2 + 5 * 10**2) / 7))


def test_ready_time_model_beats_median_baseline(spark, sample_dir, out_dir):
    predictions_pdf = learning.predict_ready_time(spark, sample_dir, out_dir).toPandas()
    assert predictions_pdf.predicted_seconds.between(0, SECONDS_PER_DAY).all()
    metrics = read_metrics(spark, out_dir, "predict_ready_time")
    mae = (
        (predictions_pdf.predicted_seconds - predictions_pdf.actual_seconds)
        .abs()
        .mean()
    )
    assert metrics.mean_absolute_error == pytest.approx(mae)
    assert mae <= 0.6 * metrics.baseline_mean_absolute_error


def test_unseen_restaurant_gets_average_ready_time(spark, export):
    log = []
    for index in range(60):
        restaurant, prep_seconds = [("quick", 300), ("slow", 2700)][index % 2]
        log.append(
            rows.placed(
                str(index),
                ("soup", 1, "1"),
                when=-SECONDS_PER_DAY,
                restaurant_id=uid(restaurant),
            )
        )
        log.append(rows.moved(str(index), "READY", prep_seconds - SECONDS_PER_DAY))
    log += [
        rows.placed(restaurant, ("soup", 1, "1"), restaurant_id=uid(restaurant))
        for restaurant in ("quick", "new", "slow")
    ]
    log.append(rows.moved("quick", "READY", 9999))
    predictions_df = learning.predict_ready_time(
        spark, export(event_log=rows.make_event_log(*log)), cutoff=CUTOFF
    )
    assert values(predictions_df, "predicted_seconds") == pytest.approx(
        [300, 900, 2700], rel=0.05
    )
    assert values(predictions_df, "actual_seconds", by="predicted_seconds") == [
        9999,
        None,
        None,
    ]


def test_cancellation_model_meets_auc_threshold_and_reproduces_scores_after_reload(
    spark, sample_dir, out_dir
):
    predictions_pdf = (
        learning.predict_cancellation(spark, sample_dir, out_dir)
        .toPandas()
        .set_index("order_id")
    )
    positive_scores, negative_scores = (
        predictions_pdf.probability[predictions_pdf.cancelled == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.72
    assert read_metrics(
        spark, out_dir, "predict_cancellation"
    ).area_under_curve == pytest.approx(auc)

    export = Export(spark, sample_dir)
    unlabeled_df = export.read("food_orders").drop("status", "updated_at")
    model = OrderModel.load(spark, f"{out_dir}/models/cancellation/version-1")
    scored_df = cancellation.predict(
        model, cancellation.build_features(unlabeled_df, export.read("order_items"))
    )
    reloaded_scores = dict(values(scored_df, "order_id", "probability"))
    assert [
        reloaded_scores[order_id] for order_id in predictions_pdf.index
    ] == pytest.approx(list(predictions_pdf.probability))


def test_training_without_cancellations_gives_low_probabilities(spark, export):
    training_orders = [order(str(n)) for n in range(50)]
    data_dir = export(
        food_orders=[
            *training_orders,
            order("later", "CANCELLED", created_at=at(0), total_amount=-1),
        ]
    )
    ((probability, cancelled),) = values(
        learning.predict_cancellation(spark, data_dir, cutoff=CUTOFF),
        "probability",
        "cancelled",
    )
    assert cancelled and 0 < probability < 0.5


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, sample_dir, out_dir
):
    customers_pdf = learning.segment_customers(spark, sample_dir, out_dir).toPandas()
    features = np.log1p(
        customers_pdf[["recency_days", "order_count", "total_spent"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), customers_pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )
    segments_df = Warehouse(spark, out_dir).snapshot("customer_segments").read()
    assert np.allclose(values(segments_df, "centre", by="segment"), centroids)


def test_identical_customers_share_one_segment(spark, export):
    data_dir = export(food_orders=[order(name, user_id=name) for name in "abc"])
    assert len(set(values(learning.segment_customers(spark, data_dir), "segment"))) == 1


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in get_folder_jobs()
        if not has_statement(name) and name != "replay_all_services"
    ],
)
def test_empty_input_returns_no_rows(spark, export, name):
    assert get_folder_jobs()[name](spark, export()).isEmpty()


def test_forecast_uses_full_order_history(spark, export):
    recent_orders = [
        order(f"recent {day}", created_at=at(-day * SECONDS_PER_DAY))
        for day in range(1, 30)
    ]
    old_orders = [
        order(
            f"old {n}", restaurant_id=uid("old"), created_at=at(-115 * SECONDS_PER_DAY)
        )
        for n in range(10)
    ]
    forecast_df = learning.forecast_daily_orders(
        spark, export(food_orders=recent_orders + old_orders), cutoff=CUTOFF
    )
    assert (
        min(
            values(
                forecast_df.where(forecast_df.restaurant_id == uid("old")),
                "predicted_orders",
            )
        )
        > 0
    )


def test_ready_time_model_predicts_multi_week_durations(spark, export):
    log = [rows.placed("new", ("ham", 1, "1"))]
    for name in map(str, range(200)):
        log += [
            rows.placed(name, ("ham", 1, "1"), when=-40 * SECONDS_PER_DAY),
            rows.moved(name, "READY", -10 * SECONDS_PER_DAY),
        ]
    predictions_df = learning.predict_ready_time(
        spark, export(event_log=rows.make_event_log(*log)), cutoff=CUTOFF
    )
    assert values(predictions_df, "predicted_seconds") == pytest.approx(
        [30 * SECONDS_PER_DAY], rel=0.15
    )
