"""Tests for model accuracy on holdout data and for data leakage."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    item,
    order,
    collect_sorted_rows,
)
from tillhouse.layers.silver import SilverLayer
from tillhouse.models import (
    delivery,
    forecast,
    queries,
    recommendations,
    segments,
    sentiment,
)
from tillhouse.models.evaluation import METRICS_TABLE
from tillhouse.schemas import ORDER_REVIEWS


def _read_metrics(warehouse):
    return dict(collect_rows(warehouse.read(METRICS_TABLE), "metric", "value"))


def test_sentiment_ranks_negative_reviews_higher(spark, large_sample_dir, warehouse):
    rows = collect_rows(
        queries.review_sentiment_model(spark, large_sample_dir, warehouse),
        "is_negative",
        "p_negative",
    )
    negative_probs, other_probs = (
        sorted(prob for label, prob in rows if label is target)
        for target in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(other_probs, prob) + bisect_right(other_probs, prob)
            for prob in negative_probs
        )
        / 2
    )
    auc = u_statistic / (len(negative_probs) * len(other_probs))
    assert all(0 <= prob <= 1 for _, prob in rows)
    assert auc >= 0.8
    assert _read_metrics(warehouse) == {"auc": pytest.approx(auc)}


def test_sentiment_uses_full_text_and_ignores_case_and_holdout_scores(spark, extracts):
    # Synthetic comments in which only the last words distinguish the classes.
    filler = "so " * 5000
    training = [
        (
            "t",
            f"o{n}",
            1 + 4 * (n % 2),
            None,
            ["not good", "not bad"][n % 2],
            "2017-01-01",
        )
        for n in range(20)
    ]
    holdout = [
        ("a", 5, filler + "not good"),
        ("b", 1, filler + "NOT GOOD"),
        ("c", 1, filler + "not bad"),
        ("d", 1, "!"),
    ]
    reviews = training + [
        (review_id, "o1", score, None, text, "2018-07-01")
        for review_id, score, text in holdout
    ]
    result = sentiment.predict_review_sentiment(
        SilverLayer.open(spark, extracts(order_reviews=reviews)).table(ORDER_REVIEWS)
    )
    probs = dict(collect_rows(result.predictions, "review_id", "p_negative"))
    assert probs["a"] == probs["b"] > probs["d"] > probs["c"]


def test_sentiment_trained_on_single_class_predicts_that_class(
    spark, extracts, warehouse
):
    input_dir = extracts(
        order_reviews=[
            ("r1", "o1", 5, None, "ok", day) for day in ("2017-01-01", "2018-08-01")
        ]
    )
    assert collect_sorted_rows(
        queries.review_sentiment_model(spark, input_dir, warehouse)
    ) == [("r1", "o1", False, 0.0)]
    assert _read_metrics(warehouse) == {"auc": None}


def test_delivery_model_beats_median_baseline(spark, sample_dir, warehouse):
    rows = collect_rows(queries.delivery_days_model(spark, sample_dir, warehouse))
    metrics = _read_metrics(warehouse)
    assert metrics["mae"] == pytest.approx(
        np.mean([abs(actual - predicted) for _, actual, predicted in rows])
    )
    assert metrics["mae"] <= 0.9 * metrics["baseline_mae"]


def test_holdout_delivery_date_does_not_leak_into_prediction(spark, extracts):
    def predict_days(delivery_date):
        order_dates = {
            "o1": ("2017-03-01", "2017-03-09"),
            "o2": ("2018-08-01", delivery_date),
        }
        orders = [
            order(order_id, start, approved=start, carrier=start, delivered=end)
            for order_id, (start, end) in order_dates.items()
        ]
        silver = SilverLayer.open(
            spark, extracts(orders=orders, order_items=[item("o1"), item("o2")])
        )
        return delivery.predict_delivery_days(silver).predictions.first().predicted_days

    assert predict_days("2018-08-02") == predict_days("2018-12-01") == pytest.approx(8)


def test_identical_customers_share_a_segment(spark):
    profiles_df = create_df(
        spark, "recency_days int, order_count bigint, revenue double", [(3, 1, 0.1)] * 7
    )
    assert (
        collect_sorted_rows(segments.segment_customers(profiles_df), "segment")
        == [(0,)] * 7
    )


def test_forecast_beats_mean_baseline(spark, large_sample_dir, warehouse):
    rows = collect_rows(
        queries.category_revenue_forecast(spark, large_sample_dir, warehouse)
    )
    metrics = _read_metrics(warehouse)
    assert set(Counter(category for category, *_ in rows).values()) == {28}
    assert metrics["squared_error"] == pytest.approx(
        sum((float(row[2]) - row[3]) ** 2 for row in rows)
    )
    assert metrics["squared_error"] <= 0.9 * metrics["baseline_squared_error"]


def test_forecast_recovers_trend_and_weekly_seasonality_without_leakage(spark):
    def true_revenue(day):
        return (100 + (day - date(2016, 1, 1)).days) * (
            0.5 if day.weekday() >= 5 else 1.0
        )

    training_dates = [date(2016, 1, 1) + timedelta(offset) for offset in range(1004)]
    sales = [("toys", day, 1, true_revenue(day)) for day in training_dates]
    sales += [("toys", date(2018, 10, 2), 1, 1e6), ("new", date(2018, 10, 2), 1, 5.0)]
    sales += [("gone", date(2016, 2, 1), 1, 9.0)]
    schema = "category string, day date, lines bigint, revenue double"
    result = forecast.forecast_category_revenue(create_df(spark, schema, sales))
    rows = collect_sorted_rows(result.predictions)
    assert Counter(category for category, *_ in rows) == {"gone": 28, "toys": 28}
    for category, day, actual, predicted in rows:
        assert actual == (1e6 if (category, day) == ("toys", date(2018, 10, 2)) else 0)
        assert predicted == pytest.approx(
            true_revenue(day) if category == "toys" else 0, rel=0.03
        )


def _create_history_df(spark, rows):
    schema = "customer_unique_id string, product_id string, category string, order_purchase_time_key int"
    return create_df(spark, schema, rows)


def test_recommendation_hits_count_first_time_holdout_purchases_without_leakage(spark):
    training = [("ann", "hit"), ("bo", "hit"), ("bo", "rare"), ("cy", "hit")]
    holdout = [
        ("ann", "rare"),
        ("ann", "rare"),
        ("ann", "hit"),
        ("cy", "launched later"),
        ("newcomer", "hit"),
    ]
    history = [(*row, "toys", 20180630) for row in training] + [
        (*row, "toys", 20180701) for row in holdout
    ]
    assert collect_sorted_rows(
        recommendations.evaluate_recommendations(_create_history_df(spark, history))
    ) == [
        ("best_sellers", 2, 1, 2, 0.5),
        ("category_taste", 2, 1, 2, 0.5),
    ]


@pytest.mark.parametrize("loyalty", [0.0, 0.9])
def test_fitted_prior_reflects_category_loyalty(spark, loyalty):
    rng = random.Random(3)
    customers = [*range(300)] * 6
    purchases = [
        (customer, customer % 8 if rng.random() < loyalty else rng.randrange(8))
        for customer in customers
    ]
    history = [
        (f"u{customer}", f"p{category}-{rng.randrange(50)}", f"c{category}")
        for customer, category in purchases
    ]
    prior = recommendations.Recommender(_create_history_df(spark, history)).fit_prior()
    assert prior <= 1 if loyalty else prior >= 64


@pytest.mark.usefixtures("many_slices")
def test_candidates_for_hot_customer_key_are_spread_across_partitions(spark):
    history_df = spark.range(15_000).selectExpr(
        "IF(id < 5000, 'collector', string(id)) AS customer_unique_id",
        "string(id % 5002) AS product_id",
        "'' AS category",
    )
    model = recommendations.Recommender(history_df)
    start_ranks_df = create_df(
        spark, "customer_unique_id string, first_place long", [("collector", 1)]
    )
    partition_sizes = Counter(
        collect_rows(
            model._first_unowned(start_ranks_df, model._best_sellers, 5),
            "spark_partition_id()",
        )
    )
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()
    recommendations_df = model.recommend(5, 30.0).filter(
        "customer_unique_id = 'collector'"
    )
    assert collect_sorted_rows(recommendations_df, "product_id") == [
        ("5000",),
        ("5001",),
    ]


def test_recommendations_match_brute_force_scoring(spark):
    rng, prior = random.Random(2), 30.0
    products = [int(rng.paretovariate(0.4)) % 90 for _ in range(900)]
    customers = [0 if rng.random() < 0.2 else rng.randint(1, 150) for _ in products]
    purchases = {
        (f"u{customer}", f"p{product:02d}", f"c{product % 11}")
        for customer, product in zip(customers, products)
    }
    buyer_counts = Counter(row[1:] for row in purchases)
    category_totals = Counter(category for _, _, category in purchases)

    expected = []
    for customer in {row[0] for row in purchases}:
        customer_category_counts = Counter(
            category for buyer, _, category in purchases if buyer == customer
        )
        scores = {
            product: (
                count * (prior / len(purchases))
                + customer_category_counts[category] * count / category_totals[category]
            )
            / (customer_category_counts.total() + prior)
            for (product, category), count in buyer_counts.items()
            if (customer, product, category) not in purchases
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (customer, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]

    history_df = create_df(
        spark,
        "customer_unique_id string, product_id string, category string",
        purchases,
    )
    result_df = recommendations.recommend_products(history_df, prior=prior)
    assert_same_rows(collect_rows(result_df.drop("reason")), expected)
    assert set(collect_rows(result_df, "reason")) == {
        ("best_seller",),
        ("own_category",),
    }
