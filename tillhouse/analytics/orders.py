"""Order timing and payment type metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.mart import Mart
from tillhouse.functions.numbers import mean, total
from tillhouse.operators.columns import summarize
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import materialize_to_parquet

CANCELED_STATUS = "canceled"


def payment_type_usage(mart: Mart) -> DataFrame:
    """Return the sales line count and revenue per payment type, ordered by line count descending."""
    usage_df = summarize(
        mart.paid_sales(),
        "payment_type",
        usage_count="sum(line_count)",
        total_paid=total("revenue"),
    )
    return usage_df.orderBy(F.desc("usage_count"), "payment_type")


def canceled_by_payment_type(mart: Mart) -> DataFrame:
    """Count the sales lines of canceled orders per payment type, in descending order.

    Lines and payments are filtered to canceled orders before aggregation.
    """
    canceled_ids_df = materialize_to_parquet(
        mart.purchases()
        .filter(f"order_status = '{CANCELED_STATUS}'")
        .select("order_id")
    )
    paid_sales_df = mart.of_orders(broadcast_if_small(canceled_ids_df)).paid_sales()
    line_counts_df = summarize(
        paid_sales_df, "payment_type", canceled_orders="sum(line_count)"
    )
    return line_counts_df.orderBy(F.desc("canceled_orders"), "payment_type")


def approval_time_by_payment_type(mart: Mart) -> DataFrame:
    """Return approval time statistics, in clock hours, per payment type for orders with sales."""
    approval_times_df = mart.headers().select("order_id", "time_to_approve_hours")
    return summarize(
        mart.paid_orders().join(approval_times_df, "order_id"),
        "payment_type",
        total_orders="count(*)",
        approved_orders="count(time_to_approve_hours)",
        approved_within_a_day="count_if(time_to_approve_hours <= 24)",
        avg_hours=mean("time_to_approve_hours"),
        max_hours="max(time_to_approve_hours)",
    )


def orders_by_hour(mart: Mart) -> DataFrame:
    """Return the order count per hour of the day, highest first."""
    hourly_counts_df = summarize(
        mart.purchases(),
        "hour(order_purchase_timestamp) AS hour_of_day",
        total_orders="count(*)",
    )
    return hourly_counts_df.orderBy(F.desc("total_orders"), "hour_of_day")
