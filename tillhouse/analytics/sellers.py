"""Seller revenue, on-time delivery and rating metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.mart import Mart
from tillhouse.functions.dates import UNKNOWN_DATE_KEY
from tillhouse.functions.numbers import safe_divide, total, safe_int_divide
from tillhouse.operators.columns import summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ordering import rank_descending
from tillhouse.session import materialize


def risky_sellers(mart: Mart, count: int = 10, rating_below: int = 3) -> DataFrame:
    """Return the top sellers by revenue whose integer average product rating is below ``rating_below``.

    Each sales line is weighted by its product's review count. ``total_revenue``, which ranks the sellers, counts a
    line's price once per review (at least once); ``true_revenue`` is unweighted. Multiplying pre-aggregated counts
    avoids the fan-out of joining a best-selling product's lines to its individual reviews.
    """
    activity_df = materialize(mart.product_activity())
    sales_df = activity_df.filter("lines > 0").select(
        "seller_key", "product_key", "lines", "revenue"
    )
    ratings_df = activity_df.filter("review_count > 0").select(
        "product_key", "review_count", "score_sum"
    )
    sales_with_ratings_df = join_skewed(sales_df, ratings_df, "product_key", "left")
    line_count_expr = "CAST(lines AS decimal(17,0))"
    review_count_expr = "CAST(review_count AS decimal(17,0))"
    seller_metrics_df = summarize(
        sales_with_ratings_df,
        "seller_key",
        total_revenue=f"sum(revenue * coalesce({review_count_expr}, 1))",
        avg_seller_rating=safe_int_divide(
            f"sum({line_count_expr} * score_sum)",
            f"sum({line_count_expr} * {review_count_expr})",
        ),
        true_revenue=total("revenue"),
    )
    low_rated_df = mart.sellers().join(
        seller_metrics_df.filter(f"avg_seller_rating < {rating_below:d}"), "seller_key"
    )
    return (
        low_rated_df.drop("seller_key")
        .orderBy(F.desc("total_revenue"), "seller_id")
        .limit(count)
    )


def seller_scorecard(mart: Mart) -> DataFrame:
    """Return revenue rank, delivery counts and average review score per seller.

    An order and its reviews count once for each seller on the order.
    """
    seller_orders_df = summarize(
        mart.lines(),
        "seller_key",
        "order_id",
        revenue="sum(price)",
        delivered=f"bool_or(order_delivered_time_key <> {UNKNOWN_DATE_KEY})",
        late="bool_or(order_delivered_time_key > order_estimated_time_key)",
    )
    valid_reviews_df = mart.reviews().filter("review_score BETWEEN 1 AND 5")
    order_reviews_df = summarize(
        valid_reviews_df, "order_id", reviews="count(*)", scores="sum(review_score)"
    )
    service_metrics = {
        "order_count": "count(*)",
        "delivered_orders": "count_if(delivered)",
        "late_orders": "count_if(late)",
        "review_count": "coalesce(sum(reviews), 0)",
        "avg_score": safe_divide("sum(scores)", "sum(reviews)"),
    }
    orders_with_reviews_df = join_skewed(
        seller_orders_df, order_reviews_df, "order_id", "left"
    )
    seller_metrics_df = summarize(
        orders_with_reviews_df,
        "seller_key",
        revenue=total("revenue"),
        **service_metrics,
    ).join(mart.sellers(), "seller_key")
    ranked_df = rank_descending(seller_metrics_df, "revenue", "seller_id")
    return ranked_df.selectExpr(
        "seller_id", "revenue", "first_rank AS revenue_rank", *service_metrics
    )
