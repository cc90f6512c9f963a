"""Revenue trends and summary KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.analytics.mart import Mart
from tillhouse.functions.numbers import mean, money, percentage, total
from tillhouse.operators.columns import assign, project, summarize

_MONTH_COLUMNS = ("calendar_year", "calendar_month")


def _aggregate_sales_by_month(mart: Mart, **measures: str) -> DataFrame:
    return summarize(mart.on_calendar(mart.sales()), *_MONTH_COLUMNS, **measures)


def monthly_revenue(mart: Mart) -> DataFrame:
    """Return revenue per purchase month in chronological order. ``total_orders`` counts sales lines, not orders."""
    return _aggregate_sales_by_month(
        mart, monthly_revenue=total("revenue"), total_orders="sum(line_count)"
    ).orderBy(*_MONTH_COLUMNS)


def revenue_growth_mom(mart: Mart) -> DataFrame:
    """Return month-over-month revenue growth, relative to the previous month with sales.

    The window is unpartitioned but holds at most one row per calendar month.
    """
    current_col = "current_month_revenue"
    previous_col = "previous_month_revenue"
    monthly_df = _aggregate_sales_by_month(mart, current_month_revenue=total("revenue"))
    comparison_df = assign(
        monthly_df,
        previous_month_revenue=f"lag({current_col}) OVER (ORDER BY calendar_year, calendar_month)",
    )
    return assign(
        comparison_df,
        growth_percentage=percentage(f"{current_col} - {previous_col}", previous_col),
    )


def revenue_growth_yoy(mart: Mart) -> DataFrame:
    """Return year-over-year revenue growth per month. Growth is null if the prior-year month had no sales."""
    prior_year_window = "PARTITION BY calendar_month ORDER BY calendar_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    comparison_df = assign(
        _aggregate_sales_by_month(mart, revenue=total("revenue")),
        prior_year_revenue=f"max(revenue) OVER ({prior_year_window})",
    )
    return assign(
        comparison_df,
        growth_percentage=percentage(
            "revenue - prior_year_revenue", "prior_year_revenue"
        ),
    )


def revenue_mtd(mart: Mart) -> DataFrame:
    """Return daily and month-to-date revenue for every day in the calendar."""
    daily_sales_df = summarize(
        mart.sales(), "order_purchase_time_key AS time_key", revenue="sum(revenue)"
    )
    all_days_df = project(
        mart.days().join(daily_sales_df, "time_key", "left"),
        "*",
        daily_revenue=money("coalesce(revenue, 0)"),
    )
    running_total_expr = "sum(daily_revenue) OVER (PARTITION BY calendar_year, calendar_month ORDER BY full_date)"
    return project(
        all_days_df, "full_date", "daily_revenue", mtd_revenue=money(running_total_expr)
    )


def weekly_sales(mart: Mart) -> DataFrame:
    """Return order count, line count and revenue per week. Weeks start on Sunday and never cross a year boundary."""
    return summarize(
        mart.on_calendar(mart.order_totals()),
        "calendar_year",
        "week_of_year",
        total_orders="count(*)",
        line_count="sum(line_count)",
        revenue=total("revenue"),
    )


def weekend_vs_weekday(mart: Mart) -> DataFrame:
    """Return distinct order count and revenue for weekends (Saturday and Sunday) and weekdays."""
    orders_df = assign(
        mart.on_calendar(mart.order_totals()),
        day_type="IF(is_weekend, 'Weekend', 'Weekday')",
    )
    return summarize(
        orders_df, "day_type", total_orders="count(*)", total_revenue=total("revenue")
    )


def average_ticket(mart: Mart) -> DataFrame:
    """Return the average revenue per order, counting only orders with sales lines."""
    return summarize(mart.order_totals(), avg_ticket_size=mean("revenue"))


def kpi_summary(mart: Mart) -> DataFrame:
    """Return all-time revenue, order count and average order value."""
    return summarize(
        mart.order_totals(),
        total_revenue=money("coalesce(sum(revenue), 0)"),
        total_orders="count(*)",
        avg_order_value=mean("revenue"),
    )
