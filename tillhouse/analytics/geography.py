"""Customer, sales and freight metrics by location. Only accounts with both a city and a state are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.mart import Mart
from tillhouse.functions.numbers import money, safe_divide, total
from tillhouse.operators.columns import project, summarize
from tillhouse.operators.joins import with_global_aggregates
from tillhouse.operators.ordering import rank_descending


def _aggregate_sales_by_location(
    mart: Mart, location_col: str, **measures: str
) -> DataFrame:
    """Aggregate sales by ``location_col``, pre-aggregating per account so high-volume accounts don't skew the join."""
    sum_exprs = {name: f"sum({name})" for name in ("line_count", "revenue", "freight")}
    customer_sales_df = summarize(mart.sales(), "customer_key", **sum_exprs)
    return summarize(
        customer_sales_df.join(mart.customer_places(), "customer_key"),
        location_col,
        **measures,
    )


def customers_by_state(mart: Mart) -> DataFrame:
    """Return the number of customer accounts per state, in descending order."""
    states_df = summarize(
        mart.customer_places(), "geolocation_state", customer_count="count(*)"
    )
    return states_df.orderBy(F.desc("customer_count"), "geolocation_state")


def freight_by_state(mart: Mart) -> DataFrame:
    """Return the average freight per sales line by customer state, in descending order."""
    states_df = _aggregate_sales_by_location(
        mart,
        "geolocation_state",
        average_shipping_cost=safe_divide("sum(freight)", "sum(line_count)"),
    )
    return states_df.orderBy(F.desc("average_shipping_cost"), "geolocation_state")


def sales_by_state(mart: Mart) -> DataFrame:
    """Return each state's revenue and its share of the total across all states."""
    states_df = with_global_aggregates(
        _aggregate_sales_by_location(
            mart, "geolocation_state", revenue=total("revenue")
        ),
        overall="sum(revenue)",
    )
    return project(
        states_df,
        "geolocation_state",
        "revenue",
        revenue_share=safe_divide("revenue", "overall"),
    )


def top_cities(mart: Mart, count: int = 10) -> DataFrame:
    """Return the top ``count`` cities by revenue. Same-named cities in different states are grouped together."""
    cities_df = _aggregate_sales_by_location(
        mart, "geolocation_city", total_sales=total("revenue")
    )
    return cities_df.orderBy(F.desc("total_sales"), "geolocation_city").limit(count)


def city_pareto(mart: Mart, share: float = 0.2) -> DataFrame:
    """Return the top ``share`` of city names by revenue, along with the total revenue of all cities.

    Tied cities are either all included or all excluded.
    """
    cities_df = _aggregate_sales_by_location(
        mart, "geolocation_city", revenue=total("revenue")
    )
    ranked_df = rank_descending(cities_df, "revenue", "geolocation_city")
    return project(
        ranked_df.filter(f"last_rank <= {share} * row_count"),
        "geolocation_city",
        "revenue",
        total_global_revenue=money("value_total"),
        revenue_rank=safe_divide("last_rank", "row_count"),
    )
