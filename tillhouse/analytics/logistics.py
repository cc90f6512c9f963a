"""Freight, delivery time and shipping distance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.analytics.mart import Mart
from tillhouse.functions.dates import UNKNOWN_DATE_KEY, elapsed_hours
from tillhouse.functions.numbers import distance_km, mean, safe_divide
from tillhouse.layers.facts import SALE_DATE_KEYS, sale_lines
from tillhouse.layers.silver import ORDER_STAGE_COLUMNS, SilverLayer
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import join_skewed

ROUTE_DISTANCE = distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def logistics_summary(mart: Mart) -> DataFrame:
    """Return order counts, average delivery days and average freight per order by the destination zip code's state."""
    return summarize(
        mart.shipments(),
        "geolocation_state",
        total_orders="count(*)",
        delivered_orders="count(delivery_time_days)",
        avg_delivery_days=mean("delivery_time_days"),
        avg_freight=mean("total_freight_value"),
    )


def reviews_by_punctuality(mart: Mart) -> DataFrame:
    """Return the average review score and comment length for on-time, late and undelivered orders with sales."""
    punctuality_expr = f"""CASE WHEN order_delivered_time_key = {UNKNOWN_DATE_KEY} THEN 'undelivered'
                           WHEN order_delivered_time_key > order_estimated_time_key THEN 'late'
                           ELSE 'on_time' END"""
    orders_df = summarize(
        mart.lines(), "order_id", **{key: f"max({key})" for key in SALE_DATE_KEYS}
    )
    reviews_df = summarize(
        mart.reviews().filter("review_score BETWEEN 1 AND 5"),
        "order_id",
        reviews="count(*)",
        scores="sum(review_score)",
        characters="sum(review_comment_length)",
    )
    return summarize(
        orders_df.join(reviews_df, "order_id", "left"),
        f"{punctuality_expr} AS punctuality",
        total_orders="count(*)",
        review_count="coalesce(sum(reviews), 0)",
        avg_score=safe_divide("sum(scores)", "sum(reviews)"),
        avg_comment_length=safe_divide("sum(characters)", "sum(reviews)"),
    )


def order_funnel(orders_df: DataFrame) -> DataFrame:
    """Count the silver orders that reached each stage per purchase month, with the average hours since purchase."""
    purchase_col, *later_stage_cols = ORDER_STAGE_COLUMNS
    stage_to_col = dict(zip(("approved", "shipped", "delivered"), later_stage_cols))
    return summarize(
        orders_df.filter(f"{purchase_col} IS NOT NULL"),
        f"trunc({purchase_col}, 'month') AS purchase_month",
        total_orders="count(*)",
        **{
            f"{stage}_orders": f"count({ts_col})"
            for stage, ts_col in stage_to_col.items()
        },
        **{
            f"hours_until_{stage}": f"avg({elapsed_hours(purchase_col, ts_col)})"
            for stage, ts_col in stage_to_col.items()
        },
    )


def get_party_locations(silver: SilverLayer, party: str) -> DataFrame:
    """Return <party>_id, _state, _lat and _lng for each account, where ``party`` is 'customer' or 'seller'.

    Coordinates are looked up by zip code and are null when there is no valid match.
    """
    accounts_df = silver.table(
        {"customer": schemas.CUSTOMERS, "seller": schemas.SELLERS}[party]
    )
    valid_zips_df = silver.table(schemas.GEOLOCATION).filter(
        "abs(geolocation_lat) <= 90 AND geolocation_lng IS NOT NULL"
    )
    coordinates_df = project(
        valid_zips_df,
        **{
            f"{party}_{name}": f"geolocation_{name}"
            for name in ("zip_code_prefix", "lat", "lng")
        },
    )
    geocoded_df = join_skewed(
        accounts_df, coordinates_df, f"{party}_zip_code_prefix", "left"
    )
    return geocoded_df.selectExpr(
        *(f"{party}_{name}" for name in ("id", "state", "lat", "lng"))
    )


def shipping_distance_by_route(silver: SilverLayer) -> DataFrame:
    """Aggregate sales line distance and freight by seller state and customer state.

    Reads from the silver layer because gold stores neither coordinates nor seller zip codes.
    """
    customers_df, sellers_df = (
        get_party_locations(silver, party).filter(
            f"{party}_state IS NOT NULL AND {party}_lat IS NOT NULL"
        )
        for party in ("customer", "seller")
    )
    orders_df = join_skewed(silver.table(schemas.ORDERS), customers_df, "customer_id")
    lines_df = sale_lines(
        silver.table(schemas.ORDER_ITEMS),
        orders_df,
        "customer_state",
        "customer_lat",
        "customer_lng",
    )
    return summarize(
        assign(join_skewed(lines_df, sellers_df, "seller_id"), distance=ROUTE_DISTANCE),
        "seller_state",
        "customer_state",
        line_count="count(*)",
        avg_distance_km="avg(distance)",
        max_distance_km="max(distance)",
        avg_freight=mean("freight_value"),
    )
