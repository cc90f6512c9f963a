"""Forecasts daily revenue per category as a linear trend with multiplicative weekday and month seasonality.

Seasonal estimates for small categories are noisy, so they are shrunk toward the marketplace-wide factors. After the
first aggregation a category has one row per day, which bounds the size of every window partition.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.analytics.mart import Mart
from tillhouse.functions.numbers import money, total
from tillhouse.models.evaluation import EvaluationResult
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.session import materialize

SEASONS = {"day_of_week": "weekday(day)", "month_of_year": "month(day)"}

# Number of order lines in a season at which the category factor and the marketplace factor have equal weight.
EVEN_WEIGHT_LINES = 2000


def daily_category_sales(mart: Mart) -> DataFrame:
    """Aggregate sold line counts and revenue by category and purchase date."""
    lines = join_skewed(
        mart.on_calendar(mart.lines()), mart.product_categories(), "product_key"
    )
    group_keys = ("product_category_name AS category", "full_date AS day")
    return summarize(lines, *group_keys, lines="count(*)", revenue=total("price"))


def _with_trend(daily_sales: DataFrame) -> DataFrame:
    """Add each category's least-squares trend and mean. Held-out days have null ``known`` and do not affect the fit."""
    args_over_window = "(known, unix_date(day)) OVER (PARTITION BY category)"
    mean_expr = "avg(known) OVER (PARTITION BY category)"
    trend_expr = f"regr_intercept{args_over_window} + regr_slope{args_over_window} * unix_date(day)"
    return assign(
        daily_sales,
        trend=f"greatest(coalesce({trend_expr}, {mean_expr}), 0)",
        baseline=mean_expr,
    )


def _with_seasonal_factor(
    daily_sales: DataFrame, history: DataFrame, season: str
) -> DataFrame:
    """Add ``<season>_factor``, the smoothed ratio of actual revenue to trend in that season."""
    category_stats = summarize(
        history,
        "category",
        season,
        sold="sum(known)",
        expected="sum(trend)",
        weight="sum(lines)",
    )
    global_factors = summarize(
        history, season, overall="coalesce(try_divide(sum(known), sum(trend)), 1)"
    )
    smoothed_factor = f"""(weight * coalesce(try_divide(sold, expected), overall) + {EVEN_WEIGHT_LINES} * overall)
                / (weight + {EVEN_WEIGHT_LINES})"""
    # Safe to broadcast: the global factors have at most twelve rows.
    factors = category_stats.join(global_factors.hint("broadcast"), season).selectExpr(
        "category", season, f"{smoothed_factor} AS {season}_factor"
    )
    return daily_sales.join(factors, ["category", season], "left")


def forecast_category_revenue(
    sales: DataFrame,
    train_start: date = date(2016, 1, 1),
    train_end: date = date(2018, 9, 30),
    horizon: int = 28,
) -> EvaluationResult:
    """Forecast ``horizon`` days after ``train_end`` for each category with sales from ``train_start`` to ``train_end``.

    ``sales`` has the schema returned by ``daily_category_sales``. The metrics are the total squared error of the model
    and of a baseline that predicts each category's mean over the training period.
    """
    start, cutoff, end = (
        f"DATE '{day}'"
        for day in (train_start, train_end, train_end + timedelta(horizon))
    )
    in_range = sales.filter(f"day BETWEEN {start} AND {end}")
    # Fill date gaps: each row spans the days without sales after it, and a category's first row also those before it.
    window = "OVER (PARTITION BY category ORDER BY day)"
    spans = assign(
        in_range,
        opened=f"min(day) {window}",
        span_start=f"IF(row_number() {window} = 1, {start}, day)",
        span_end=f"coalesce(date_sub(lead(day) {window}, 1), {end})",
    ).filter(f"opened <= {cutoff}")
    day_expr = "explode(sequence(span_start, span_end))"
    date_spine = project(
        spans, "category", "lines", "revenue", sold_on="day", day=day_expr
    )
    zero_filled = assign(
        date_spine,
        lines="IF(day = sold_on, lines, 0)",
        revenue=money("IF(day = sold_on, revenue, 0)"),
    )
    daily_sales = materialize(
        _with_trend(
            assign(
                zero_filled,
                known=f"IF(day <= {cutoff}, double(revenue), NULL)",
                **SEASONS,
            )
        )
    )

    future = daily_sales.filter("known IS NULL")
    for season in SEASONS:
        future = _with_seasonal_factor(
            future, daily_sales.filter("known IS NOT NULL"), season
        )
    forecast = materialize(
        project(
            future,
            "category",
            forecast_date="day",
            actual_revenue="revenue",
            forecast_revenue=" * ".join(
                ["trend", *(f"{season}_factor" for season in SEASONS)]
            ),
            baseline="baseline",
        )
    )
    metrics = summarize(
        forecast,
        squared_error="sum(pow(forecast_revenue - actual_revenue, 2))",
        baseline_squared_error="sum(pow(baseline - actual_revenue, 2))",
    )
    return EvaluationResult(forecast.drop("baseline"), metrics.first().asDict())
