"""Entry points that train and apply each model on a directory of Parquet extracts, using default parameters.

Held-out metrics are logged and stored in ``warehouse``, or in a scratch warehouse if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analytics.customers import build_buyer_profiles
from tillhouse.analytics.mart import ExtractMart
from tillhouse.layers.silver import SilverLayer
from tillhouse.models import delivery, forecast, recommendations, segments, sentiment
from tillhouse.models.evaluation import log_metrics
from tillhouse.sources.warehouse import Warehouse


def review_sentiment_model(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict the probability that each review from July 2018 onward is negative, training on earlier reviews."""
    result = sentiment.predict_review_sentiment(
        SilverLayer.open(spark, source_dir).table(schemas.ORDER_REVIEWS)
    )
    return log_metrics(
        warehouse or Warehouse.scratch(spark), "review_sentiment", result
    )


def delivery_days_model(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return predicted and actual delivery days for orders from July 2018 onward, training on earlier deliveries."""
    result = delivery.predict_delivery_days(SilverLayer.open(spark, source_dir))
    return log_metrics(warehouse or Warehouse.scratch(spark), "delivery_days", result)


def category_revenue_forecast(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return forecast and actual daily revenue per category for the first four weeks of October 2018."""
    result = forecast.forecast_category_revenue(
        forecast.daily_category_sales(ExtractMart.open(spark, source_dir))
    )
    return log_metrics(
        warehouse or Warehouse.scratch(spark), "category_revenue", result
    )


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each buyer's recency, order count and revenue, clustered into five segments."""
    return segments.segment_customers(
        build_buyer_profiles(ExtractMart.open(spark, source_dir))
    )


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five product recommendations for each buyer."""
    return recommendations.recommend_products(
        recommendations.purchases(SilverLayer.open(spark, source_dir))
    )


def evaluate_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute hit rates for the recommender and the best-seller baseline on purchases from July 2018 onward."""
    return recommendations.evaluate_recommendations(
        recommendations.purchases(SilverLayer.open(spark, source_dir))
    )
