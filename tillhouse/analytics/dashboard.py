"""Dashboard extract: a sales cube by month, state and category, including all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.mart import Mart
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.layers.facts import LINE_AGGREGATES
from tillhouse.operators.columns import alias_expressions, project, summarize
from tillhouse.operators.joins import join_skewed


def sales_cube(mart: Mart) -> DataFrame:
    """Aggregate lines, distinct orders, revenue and freight for all eight grouping sets of month, state and category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category. An order has
    one month and one state, so order counts are additive across both and only category needs a distinct count. Lines
    are therefore expanded into two grouping sets instead of eight, and the other subtotals are derived from the
    smaller pre-aggregated result.
    """
    lines = project(
        mart.on_calendar(mart.lines()), "*", purchase_month="trunc(full_date, 'month')"
    )
    categories = project(
        mart.product_categories(), "product_key", category="product_category_name"
    )
    order_cols = ["order_id", "customer_key", "purchase_month"]
    order_totals = (
        join_skewed(lines, categories, "product_key", "left")
        .groupingSets([[*order_cols, "category"], order_cols], *order_cols, "category")
        .agg(
            F.grouping("category").alias("all_categories"),
            *alias_expressions(**LINE_AGGREGATES),
        )
    )

    states = project(mart.customer_places(), "customer_key", state="geolocation_state")
    sum_exprs = {
        "line_count": "sum(line_count)",
        "revenue": total("revenue"),
        "freight": total("freight"),
    }
    category_cols = ["category", "all_categories"]
    grain_cols = ["purchase_month", "state", *category_cols]
    base_totals = summarize(
        join_skewed(order_totals, states, "customer_key", "left"),
        *grain_cols,
        order_count="count(*)",
        **sum_exprs,
    )

    level_expr = "4 * grouping(purchase_month) + 2 * grouping(state) + all_categories"
    grouping_sets = [
        grain_cols,
        ["purchase_month", *category_cols],
        ["state", *category_cols],
        category_cols,
    ]
    measures = alias_expressions(
        rollup_level=level_expr, order_count="sum(order_count)", **sum_exprs
    )
    cube = base_totals.groupingSets(grouping_sets, *grain_cols).agg(*measures)
    output_cols = (
        "rollup_level",
        "purchase_month",
        "state",
        "category",
        "line_count",
        "order_count",
        "revenue",
        "freight",
    )
    return project(
        cube, *output_cols, avg_order_value=safe_divide("revenue", "order_count")
    )
