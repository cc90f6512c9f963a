"""Revenue, freight and rating metrics by product and category.

Sales lines are pre-aggregated per product before joining the product table, so best sellers don't skew the join.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.mart import Mart
from tillhouse.functions.dates import date_key
from tillhouse.functions.numbers import (
    money,
    percentage,
    safe_divide,
    total,
    safe_int_divide,
)
from tillhouse.layers.facts import LINE_AGGREGATES
from tillhouse.layers.repairs import UNKNOWN_CATEGORY, UNKNOWN_PRODUCT_ID
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.ordering import rank_descending


def _aggregate_sales_by_category(mart: Mart, **measures: str) -> DataFrame:
    product_sales_df = summarize(mart.lines(), "product_key", **LINE_AGGREGATES)
    return summarize(
        product_sales_df.join(mart.product_categories(), "product_key"),
        "product_category_name",
        **measures,
    )


def top_categories(mart: Mart, count: int = 5) -> DataFrame:
    """Return the top ``count`` categories by revenue."""
    categories_df = _aggregate_sales_by_category(
        mart, category_revenue=total("revenue")
    )
    return categories_df.orderBy(
        F.desc("category_revenue"), "product_category_name"
    ).limit(count)


def freight_ratio(mart: Mart) -> DataFrame:
    """Return average freight as a percentage of average price per category, in descending order."""
    categories_df = _aggregate_sales_by_category(
        mart,
        avg_shipping=safe_divide("sum(freight)", "sum(line_count)"),
        avg_price=safe_divide("sum(revenue)", "sum(line_count)"),
        freight_percentage=percentage("sum(freight)", "sum(revenue)"),
    )
    return categories_df.orderBy(F.desc("freight_percentage"), "product_category_name")


def product_revenue_concentration(mart: Mart, share: float = 0.1) -> DataFrame:
    """Return the revenue contribution of products whose percent rank is at most ``share``.

    Unknown products are grouped as a single product.
    """
    product_sales_df = summarize(mart.lines(), "product_key", revenue="sum(price)")
    product_revenue_df = summarize(
        product_sales_df.join(mart.products(), "product_key", "left"),
        "product_id",
        revenue=total("revenue"),
    )
    totals_df = summarize(
        rank_descending(product_revenue_df, "revenue", "product_id"),
        revenue_from_top_10_percent=money(
            f"sum(revenue) FILTER (WHERE first_rank - 1 <= {share} * (row_count - 1))"
        ),
        total_global_revenue=total("revenue"),
    )
    return assign(
        totals_df,
        percentage_contribution=percentage(
            "revenue_from_top_10_percent", "total_global_revenue"
        ),
    )


def lowest_rated_products(
    mart: Mart, count: int = 10, more_reviews_than: int = 5
) -> DataFrame:
    """Return the products with the lowest integer average review score. The unknown member is ranked too."""
    eligible_df = mart.product_ratings().filter(f"review_count > {more_reviews_than:d}")
    ratings_df = project(
        eligible_df,
        "product_id",
        avg_rating=safe_int_divide("score_sum", "review_count"),
    )
    return ratings_df.orderBy("avg_rating", "product_id").limit(count)


def dead_inventory(
    mart: Mart, as_of: datetime | None = None, months: int = 6
) -> DataFrame:
    """Return products with no sales since ``months`` months before ``as_of``, plus the unknown member.

    Only sales within the calendar range count. ``as_of`` defaults to the start of the calendar's last day.
    """
    as_of = as_of or datetime.combine(mart.calendar.end, time.min)
    cutoff_expr = f"TIMESTAMP_NTZ '{as_of}' - INTERVAL {months:d} MONTHS"
    # The date key predicate is pushed down to the scan; the full_date predicate cannot be.
    recent_lines_df = mart.lines_since(date_key(cutoff_expr))
    active_products_df = (
        mart.on_calendar(recent_lines_df)
        .filter(f"full_date >= {cutoff_expr}")
        .select("product_key")
        .distinct()
    )
    inactive_products_df = (
        mart.product_categories()
        .join(active_products_df, "product_key", "left_anti")
        .drop("product_key")
    )
    return inactive_products_df.union(
        mart.spark.sql(f"SELECT '{UNKNOWN_PRODUCT_ID}', '{UNKNOWN_CATEGORY}'")
    )
