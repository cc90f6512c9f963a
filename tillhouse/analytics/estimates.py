"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tillhouse.analytics.mart import Mart
from tillhouse.functions.dates import elapsed_hours
from tillhouse.operators.columns import alias_expressions, project, summarize
from tillhouse.operators.joins import join_skewed

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# At this capacity, the frequent-items sketch has a count error below 0.04% of the total row count.
MAX_ITEMS_TRACKED = 10_000


def approx_buyers(mart: Mart) -> DataFrame:
    """Count orders and estimate distinct buyers by state and month, merging HyperLogLog sketches for subtotals."""
    buyers = mart.customers().filter(
        "customer_unique_id IS NOT NULL AND customer_state IS NOT NULL"
    )
    orders = project(
        mart.on_calendar(mart.headers()),
        "customer_key",
        purchase_month="trunc(full_date, 'month')",
    )
    sketches = summarize(
        join_skewed(orders, buyers, "customer_key"),
        "customer_state AS state",
        "purchase_month",
        orders="count(*)",
        sketch=f"hll_sketch_agg(customer_unique_id, {HLL_LG_CONFIG_K})",
    )
    measures = alias_expressions(
        total_orders="sum(orders)",
        approx_buyers="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return sketches.cube("state", "purchase_month").agg(*measures)


def approx_delivery_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase-to-delivery time in hours for each customer state."""
    hours_expr = elapsed_hours(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    delivery_times = project(orders, "customer_id", hours=hours_expr).filter(
        "hours IS NOT NULL"
    )
    states = project(customers, "customer_id", state="customer_state").filter(
        "state IS NOT NULL"
    )
    estimates = summarize(
        join_skewed(delivery_times, states, "customer_id"),
        "state",
        delivered_orders="count(*)",
        hours=f"approx_percentile(hours, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    percentiles = {
        "p50_hours": "hours[0]",
        "p90_hours": "hours[1]",
        "p99_hours": "hours[2]",
    }
    return project(estimates, "state", "delivered_orders", **percentiles)


def approx_best_selling_products(
    items: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find products on approximately ``min_share`` or more of order lines, in one pass that shuffles only sketches.

    The threshold is ``min_share`` minus the sketch's error bound, so there are no false negatives.
    """
    threshold = min_share - 4 / MAX_ITEMS_TRACKED
    if threshold < 1 / MAX_ITEMS_TRACKED:
        raise ValueError(
            f"A share of {min_share} is within the sketch's error; count products exactly instead."
        )
    top_k_summary = summarize(
        items.filter("product_id IS NOT NULL"),
        total_lines="count(*)",
        leaders=f"approx_top_k(product_id, {min(2 * math.ceil(1 / threshold), MAX_ITEMS_TRACKED)}, {MAX_ITEMS_TRACKED})",
    )
    top_products = top_k_summary.selectExpr(
        "inline(leaders) AS (product_id, approx_lines)", "total_lines"
    )
    return top_products.filter(f"approx_lines >= {threshold} * total_lines")
