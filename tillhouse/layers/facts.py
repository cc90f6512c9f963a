"""The four gold fact tables, plus business key variants for queries that do not need surrogate keys.

Dimension lookups preserve the row count: unmatched rows get key 0. Long business IDs are replaced with surrogate keys
as early as possible, and the few rejected rows are identified without shuffling the inputs a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key, days_between, hours_between
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import (
    UNMATCHED_KEY,
    KeySet,
    broadcast_if_small,
    join_skewed,
    lookup_surrogate_key,
)
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.screening import (
    ValidationResult,
    any_null,
    filter_valid_rows,
    validate_rows,
)
from tillhouse.session import materialize_to_parquet

MAX_REVIEW_ID_LENGTH = 150
FREIGHT_TOTAL_LIMIT = 100_000_000

HEADER_REJECT_RULES = {"missing_date": any_null("order_purchase_timestamp")}
SALE_ORDER_REJECT_RULES = {
    "missing_date": any_null(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
}
SALE_ITEM_REJECT_RULES = {"bad_amount": any_null("price", "freight_value")}
SALE_REJECT_RULES = SALE_ORDER_REJECT_RULES | SALE_ITEM_REJECT_RULES
REVIEW_REJECT_RULES = {"missing_review_id": any_null("review_id")}
SHIPMENT_REJECT_RULES = {
    "missing_freight": any_null("total_freight_value"),
    "freight_too_large": f"coalesce(total_freight_value, 0) >= {FREIGHT_TOTAL_LIMIT}",
    **HEADER_REJECT_RULES,
}

# Maps each sales date key to its source timestamp column in orders.
SALE_DATE_KEYS = {
    "order_purchase_time_key": "order_purchase_timestamp",
    "order_estimated_time_key": "order_estimated_delivery_date",
    "order_delivered_time_key": "order_delivered_customer_date",
}
REVIEW_AGGREGATES = {
    "review_count": "count(*)",
    "score_sum": "sum(coalesce(review_score, 0))",
}
LINE_AGGREGATES = {
    "line_count": "count(*)",
    "revenue": "sum(price)",
    "freight": "sum(freight_value)",
}


def _with_date_keys(df: DataFrame) -> DataFrame:
    return assign(
        df, **{key: date_key(column) for key, column in SALE_DATE_KEYS.items()}
    )


def _join_items_to_orders(
    items: DataFrame, orders: DataFrame, *order_columns: str
) -> DataFrame:
    order_dates = orders.selectExpr(
        "order_id", *SALE_DATE_KEYS.values(), *order_columns
    )
    return join_skewed(items.drop("shipping_limit_date"), order_dates, "order_id")


def sale_lines(items: DataFrame, orders: DataFrame, *order_columns: str) -> DataFrame:
    """Return the order lines that pass sales validation, with their date keys and ``order_columns``."""
    return _with_date_keys(
        filter_valid_rows(
            _join_items_to_orders(items, orders, *order_columns), SALE_REJECT_RULES
        )
    )


def order_totals(items: DataFrame, orders: DataFrame, *order_columns: str) -> DataFrame:
    """Aggregate sale lines per order and include ``order_columns``, which may reference date keys.

    Both sides of the join have one row per order, so it cannot skew and reuses the aggregation's partitioning.
    """
    valid_orders = _with_date_keys(
        filter_valid_rows(orders, SALE_ORDER_REJECT_RULES)
    ).selectExpr("order_id", *order_columns)
    return valid_orders.join(
        summarize(
            filter_valid_rows(items, SALE_ITEM_REJECT_RULES),
            "order_id",
            **LINE_AGGREGATES,
        ),
        "order_id",
    )


def with_customer_key(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add ``customer_key`` to orders unless it is already present, so multiple facts can share one lookup."""
    if "customer_key" in orders.columns:
        return orders
    return lookup_surrogate_key(orders, dim_customer, "customer_id", "customer_key")


def fact_sales(
    items: DataFrame,
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> ValidationResult:
    """Build the sales fact with one row per sale line, dropping lines with no matching order.

    The customer key is looked up once per order. Orders are joined last, which co-locates each order's lines for
    storage and for downstream per-order aggregations.
    """
    seller_keys = broadcast_if_small(dim_seller.select("seller_id", "seller_key"))
    lines = lookup_surrogate_key(items, seller_keys, "seller_id", "seller_key")
    lines = lookup_surrogate_key(lines, dim_product, "product_id", "product_key")
    valid_orders, invalid_orders = validate_rows(orders, SALE_ORDER_REJECT_RULES)
    invalid_items = validate_rows(items, SALE_ITEM_REJECT_RULES).rejected
    date_rejects = _join_items_to_orders(
        KeySet(invalid_orders, "order_id").candidates(items),
        invalid_orders,
        "reject_reason",
    )
    amount_rejects = _join_items_to_orders(
        invalid_items, KeySet(invalid_items, "order_id").candidates(valid_orders)
    )
    sales = sale_lines(lines, with_customer_key(orders, dim_customer), "customer_key")
    return ValidationResult(sales, date_rejects.unionByName(amount_rejects))


def build_order_headers(orders: DataFrame, *order_columns: str) -> DataFrame:
    """Return orders that have a purchase timestamp, with ``order_columns``, date keys and hours to approval."""
    return project(
        filter_valid_rows(orders, HEADER_REJECT_RULES),
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        *order_columns,
        purchase_time_key=date_key("order_purchase_timestamp"),
        approved_time_key=date_key("order_approved_at"),
        time_to_approve_hours=hours_between(
            "order_purchase_timestamp", "order_approved_at"
        ),
    )


def fact_order_header(orders: DataFrame, dim_customer: DataFrame) -> ValidationResult:
    """Build one surrogate-keyed row per order with a purchase timestamp, including orders with no lines."""
    headers = build_order_headers(
        with_customer_key(orders, dim_customer), "customer_key"
    ).drop("customer_id")
    fact_df = number_rows(headers, ["order_id"], "order_header_sk")
    return ValidationResult(
        fact_df,
        validate_rows(orders.drop("customer_key"), HEADER_REJECT_RULES).rejected,
    )


def _join_reviews_to_orders(
    reviews: DataFrame, orders: DataFrame, customer_column: str = "customer_id"
) -> DataFrame:
    """Join reviews to orders, computing comment lengths first to avoid shuffling the comment text."""
    review_metrics = project(
        reviews,
        "order_id",
        review_id=f"left(review_id, {MAX_REVIEW_ID_LENGTH})",
        review_creation_time_key=date_key("review_creation_date"),
        review_score="coalesce(review_score, 0)",
        review_comment_length="coalesce(length(review_comment_message), 0)",
    )
    joined_df = join_skewed(
        review_metrics, orders.selectExpr("order_id", customer_column), "order_id"
    )
    return assign(joined_df, order_id=f"left(order_id, {MAX_REVIEW_ID_LENGTH})")


def order_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return reviews that have an ID and a matching order. Null scores default to 0."""
    return filter_valid_rows(
        _join_reviews_to_orders(reviews, orders), REVIEW_REJECT_RULES
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Count reviews that have an ID and sum their scores per order ID, whether or not the order exists."""
    return summarize(
        filter_valid_rows(reviews, REVIEW_REJECT_RULES).filter("order_id IS NOT NULL"),
        "order_id",
        **REVIEW_AGGREGATES,
    )


def fact_order_reviews(
    reviews: DataFrame, orders: DataFrame, dim_customer: DataFrame
) -> ValidationResult:
    """Build one row per review with a matching order. Reviews are order-level, so ``product_key`` is a placeholder."""
    valid_reviews, invalid_reviews = validate_rows(reviews, REVIEW_REJECT_RULES)
    fact_df = _join_reviews_to_orders(
        valid_reviews, with_customer_key(orders, dim_customer), "customer_key"
    )
    rejected_df = _join_reviews_to_orders(
        invalid_reviews, KeySet(invalid_reviews, "order_id").candidates(orders)
    )
    return ValidationResult(
        assign(fact_df, product_key=str(UNMATCHED_KEY)),
        validate_rows(rejected_df, REVIEW_REJECT_RULES).rejected,
    )


def _join_orders_to_freight(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    deliveries = project(
        orders,
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        order_purchase_time_key=date_key("order_purchase_timestamp"),
        order_delivered_time_key=date_key("order_delivered_customer_date"),
        delivery_time_days=days_between(
            "order_purchase_timestamp", "order_delivered_customer_date"
        ),
    )
    freight_totals = summarize(
        items, "order_id", total_freight_value="sum(freight_value)"
    )
    destinations = project(
        customers, "customer_id", geolocation_zip_code_prefix="customer_zip_code_prefix"
    )
    return join_skewed(
        deliveries.join(freight_totals, "order_id"), destinations, "customer_id"
    )


def shipments(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Return total freight, delivery days and destination zip code per order.

    Only orders with a purchase timestamp, valid freight and a matching customer are included.
    """
    return filter_valid_rows(
        _join_orders_to_freight(orders, items, customers), SHIPMENT_REJECT_RULES
    )


def fact_geolocation(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    dim_geolocation: DataFrame,
) -> ValidationResult:
    """Build the logistics fact. Silver sellers have no zip code, so both location keys use the customer's location."""
    valid_df, rejected_df = validate_rows(
        materialize_to_parquet(_join_orders_to_freight(orders, items, customers)),
        SHIPMENT_REJECT_RULES,
    )
    location_keys = broadcast_if_small(
        dim_geolocation.select("geolocation_zip_code_prefix", "geolocation_key")
    )
    joined_df = lookup_surrogate_key(
        valid_df, location_keys, "geolocation_zip_code_prefix", "geolocation_key"
    )
    fact_df = assign(
        joined_df,
        customer_geolocation_key="geolocation_key",
        seller_geolocation_key="geolocation_key",
    )
    return ValidationResult(fact_df, rejected_df)
