"""Loyalty and value of buyers. A person is a ``customer_unique_id`` and may have many accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.mart import Mart
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ordering import number_rows


def customer_loyalty(mart: Mart) -> DataFrame:
    """Count repeat customers (multiple accounts) and one-time buyers (a single account)."""
    customer_types = summarize(
        mart.customers(),
        "customer_unique_id",
        customer_type="IF(count(*) > 1, 'Repeat Customer', 'One-time Buyer')",
    )
    return summarize(customer_types, "customer_type", total_customers="count(*)")


def top_percent_customers(mart: Mart, percent: float = 1) -> DataFrame:
    """Return the top ``percent`` of buyers by lifetime revenue, rounding the number of buyers up."""
    account_revenue = summarize(mart.sales(), "customer_key", revenue="sum(revenue)")
    revenue_with_customer = account_revenue.join(mart.customers(), "customer_key")
    lifetime_values = summarize(
        revenue_with_customer, "customer_unique_id", lifetime_value=total("revenue")
    )
    ranked = number_rows(
        lifetime_values,
        [F.desc("lifetime_value"), "customer_unique_id"],
        "place",
        count_as="buyers",
    )
    top_customers = ranked.filter(f"(place - 1) * 100 < buyers * {percent}")
    return top_customers.orderBy("place").select("customer_unique_id", "lifetime_value")


def cohort_retention(mart: Mart) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first order month."""
    customers = mart.customers().filter("customer_unique_id IS NOT NULL")
    orders = project(
        mart.on_calendar(mart.headers()),
        "customer_key",
        month="trunc(full_date, 'month')",
    )
    # Deduplicate to one row per customer and month, which bounds the size of the window partitions below.
    monthly_activity = (
        join_skewed(orders, customers, "customer_key")
        .select("customer_unique_id", "month")
        .distinct()
    )
    cohort_activity = assign(
        monthly_activity,
        cohort_month="min(month) OVER (PARTITION BY customer_unique_id)",
    )
    months_since = "CAST(months_between(month, cohort_month) AS int) AS months_since"
    active_counts = summarize(
        cohort_activity, "cohort_month", months_since, active_persons="count(*)"
    )
    with_cohort_size = assign(
        active_counts,
        cohort_size="min_by(active_persons, months_since) OVER (PARTITION BY cohort_month)",
    )
    return assign(
        with_cohort_size, retention=safe_divide("active_persons", "cohort_size")
    )


def build_buyer_profiles(mart: Mart) -> DataFrame:
    """Compute recency, order count and revenue (RFM) for each customer with sales in the calendar range.

    Recency is the number of days from the last purchase to the calendar's end date.
    """
    orders = mart.on_calendar(mart.order_totals())
    account_totals = summarize(
        orders,
        "customer_key",
        last_day="max(full_date)",
        orders="count(*)",
        revenue="sum(revenue)",
    )
    return summarize(
        account_totals.join(
            mart.customers().filter("customer_unique_id IS NOT NULL"), "customer_key"
        ),
        "customer_unique_id",
        recency_days=f"datediff(DATE '{mart.calendar.end}', max(last_day))",
        order_count="sum(orders)",
        revenue=total("revenue"),
    )
