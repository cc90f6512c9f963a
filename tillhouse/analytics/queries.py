"""Entry points that run each analytics query directly on a directory of Parquet extracts, with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analytics import (
    baskets,
    customers,
    estimates,
    geography,
    logistics,
    orders,
    products,
    revenue,
    sellers,
)
from tillhouse.analytics.mart import ExtractMart
from tillhouse.layers.silver import SilverLayer


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and sales line count per purchase month."""
    return revenue.monthly_revenue(ExtractMart.open(spark, source_dir))


def revenue_growth_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return month-over-month revenue growth, skipping months without sales."""
    return revenue.revenue_growth_mom(ExtractMart.open(spark, source_dir))


def revenue_growth_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return year-over-year revenue growth for each month."""
    return revenue.revenue_growth_yoy(ExtractMart.open(spark, source_dir))


def revenue_mtd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily and month-to-date revenue."""
    return revenue.revenue_mtd(ExtractMart.open(spark, source_dir))


def weekly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, line count and revenue per Sunday-to-Saturday week."""
    return revenue.weekly_sales(ExtractMart.open(spark, source_dir))


def weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count and revenue for weekends and weekdays."""
    return revenue.weekend_vs_weekday(ExtractMart.open(spark, source_dir))


def average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average revenue per order."""
    return revenue.average_ticket(ExtractMart.open(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total revenue, order count and average order value."""
    return revenue.kpi_summary(ExtractMart.open(spark, source_dir))


def payment_type_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales line count and revenue per payment type."""
    return orders.payment_type_usage(ExtractMart.open(spark, source_dir))


def canceled_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the sales lines of canceled orders per payment type."""
    return orders.canceled_by_payment_type(ExtractMart.open(spark, source_dir))


def approval_time_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hours from purchase to approval per payment type."""
    return orders.approval_time_by_payment_type(ExtractMart.open(spark, source_dir))


def orders_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per hour of the day."""
    return orders.orders_by_hour(ExtractMart.open(spark, source_dir))


def customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer accounts per state."""
    return geography.customers_by_state(ExtractMart.open(spark, source_dir))


def freight_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average freight per sales line by customer state."""
    return geography.freight_by_state(ExtractMart.open(spark, source_dir))


def sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and revenue share per customer state."""
    return geography.sales_by_state(ExtractMart.open(spark, source_dir))


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten cities by revenue."""
    return geography.top_cities(ExtractMart.open(spark, source_dir))


def city_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20% of cities by revenue."""
    return geography.city_pareto(ExtractMart.open(spark, source_dir))


def customer_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count repeat customers and one-time buyers."""
    return customers.customer_loyalty(ExtractMart.open(spark, source_dir))


def top_percent_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 1% of buyers by lifetime revenue."""
    return customers.top_percent_customers(ExtractMart.open(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly buyer retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(ExtractMart.open(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five categories by revenue."""
    return products.top_categories(ExtractMart.open(spark, source_dir))


def freight_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return freight as a percentage of price per category."""
    return products.freight_ratio(ExtractMart.open(spark, source_dir))


def product_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the revenue share of the top 10% of products."""
    return products.product_revenue_concentration(ExtractMart.open(spark, source_dir))


def lowest_rated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten lowest-rated products among those with more than five reviews."""
    return products.lowest_rated_products(ExtractMart.open(spark, source_dir))


def dead_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with no sales in the last six months of the calendar."""
    return products.dead_inventory(ExtractMart.open(spark, source_dir))


def risky_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue among those with an average product rating below three."""
    return sellers.risky_sellers(ExtractMart.open(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue rank, late delivery count and average review score per seller."""
    return sellers.seller_scorecard(ExtractMart.open(spark, source_dir))


def logistics_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts, average delivery days and average freight per destination state."""
    return logistics.logistics_summary(ExtractMart.open(spark, source_dir))


def reviews_by_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average review score and comment length for on-time, late and undelivered orders."""
    return logistics.reviews_by_punctuality(ExtractMart.open(spark, source_dir))


def order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders per purchase month, with the average hours to each stage."""
    return logistics.order_funnel(
        SilverLayer.open(spark, source_dir).table(schemas.ORDERS)
    )


def shipping_distance_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return shipping distance and freight by seller state and customer state."""
    return logistics.shipping_distance_by_route(SilverLayer.open(spark, source_dir))


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how often each pair of categories co-occurs in an order."""
    return baskets.basket_pairs(ExtractMart.open(spark, source_dir))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three co-purchased products for each product, with confidence and lift."""
    return baskets.bought_together(ExtractMart.open(spark, source_dir))


def product_affinity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of products connected by repeated co-purchases."""
    return baskets.product_affinity_groups(ExtractMart.open(spark, source_dir))


def frequent_category_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return frequent itemsets of categories purchased in the same order."""
    return baskets.frequent_category_bundles(ExtractMart.open(spark, source_dir))


def approx_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts by state and month, with subtotals."""
    return estimates.approx_buyers(ExtractMart.open(spark, source_dir))


def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of delivery time per customer state."""
    silver = SilverLayer.open(spark, source_dir)
    return estimates.approx_delivery_percentiles(
        silver.table(schemas.ORDERS), silver.table(schemas.CUSTOMERS)
    )


def approx_best_selling_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most frequent products in the raw order lines, with approximate counts."""
    return estimates.approx_best_selling_products(
        SilverLayer.open(spark, source_dir).bronze(schemas.ORDER_ITEMS)
    )
