"""Idempotent post-load repairs that backfill foreign keys and missing data in the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.imputation import impute_overall_mean
from tillhouse.operators.joins import (
    broadcast_if_small,
    join_skewed,
    with_global_aggregates,
)
from tillhouse.operators.ordering import number_rows

# Defaults for a missing category, the unknown product referenced by orphaned rows, and a backfilled city's zip code.
DEFAULT_CATEGORY = "Uncategorized"
UNKNOWN_PRODUCT_KEY = -1
UNKNOWN_PRODUCT_ID = "UNKNOWN"
UNKNOWN_CATEGORY = "Unknown"
RECOVERED_ZIP = 0

MEAN_IMPUTED_MEASURES = ("product_name_length", "product_description_length")

# Date keys, by fact table, for which reporting tools expect null instead of 0.
NULLABLE_DATE_KEYS = {
    "gold.fact_order_header": ("purchase_time_key", "approved_time_key"),
    "gold.fact_sales": ("order_estimated_time_key", "order_delivered_time_key"),
}


def fill_missing_category(products: DataFrame) -> DataFrame:
    """Replace null product categories with the default. Empty strings are left unchanged."""
    return assign(
        products,
        product_category_name=f"coalesce(product_category_name, '{DEFAULT_CATEGORY}')",
    )


def fill_product_gaps(dim_product: DataFrame) -> DataFrame:
    """Default null categories and mean-impute name and description lengths, leaving the unknown member unchanged."""
    is_known = f"product_key <> {UNKNOWN_PRODUCT_KEY}"
    imputed_df = impute_overall_mean(
        fill_missing_category(dim_product.filter(is_known)), MEAN_IMPUTED_MEASURES
    )
    return imputed_df.unionByName(dim_product.filter(f"NOT {is_known}"))


def get_first_payment_types(payments: DataFrame) -> DataFrame:
    """Return each order's first non-null payment type by ``payment_sequential``."""
    valid_payments = payments.filter("payment_type IS NOT NULL")
    return summarize(
        valid_payments,
        "order_id",
        payment_type="min_by(payment_type, payment_sequential)",
    )


def with_payment_key(
    sales: DataFrame, payments: DataFrame, dim_payment_type: DataFrame
) -> DataFrame:
    """Set each sale line's ``payment_key``, which is null if its order has no payment type."""
    joined_df = join_skewed(
        payments,
        dim_payment_type.selectExpr("payment_type", "payment_key"),
        "payment_type",
    )
    order_payment_keys = summarize(
        joined_df, "order_id", payment_key="min_by(payment_key, payment_sequential)"
    )
    return join_skewed(
        sales.drop("payment_key"), order_payment_keys, "order_id", "left"
    )


def missing_locations(dim_geolocation: DataFrame, customers: DataFrame) -> DataFrame:
    """Return new rows for customer (city, state) pairs missing from the geolocation dimension.

    Surrogate keys continue from the current maximum. The join is null-safe, so a pair with nulls is added only once.
    """
    location_columns = ["geolocation_city", "geolocation_state"]
    customer_locations = customers.selectExpr(
        "customer_city", "customer_state"
    ).distinct()
    join_condition = F.expr(
        "customer_city <=> geolocation_city AND customer_state <=> geolocation_state"
    )
    new_locations = number_rows(
        customer_locations.join(dim_geolocation, join_condition, "left_anti").toDF(
            *location_columns
        ),
        location_columns,
        "position",
    )
    with_max_key_df = with_global_aggregates(
        new_locations, dim_geolocation, last_key="coalesce(max(geolocation_key), 0)"
    )
    return with_max_key_df.selectExpr(
        "last_key + position AS geolocation_key",
        f"{RECOVERED_ZIP} AS geolocation_zip_code_prefix",
        *location_columns,
    )


def with_geolocation_key(
    dim_customer: DataFrame, dim_geolocation: DataFrame
) -> DataFrame:
    """Set ``geolocation_key`` to the minimum key for each customer's city and state, or null if either is null."""
    locations = summarize(
        dim_geolocation,
        "geolocation_city",
        "geolocation_state",
        geolocation_key="min(geolocation_key)",
    )
    join_keys = ["customer_city", "customer_state"]
    lookup_df = broadcast_if_small(locations.toDF(*join_keys, "geolocation_key"))
    return join_skewed(
        dim_customer.drop("geolocation_key"), lookup_df, join_keys, "left"
    )


def missing_unknown_product(dim_product: DataFrame) -> DataFrame:
    """Return the unknown member row, or an empty DataFrame if the dimension already contains it."""
    count_df = summarize(
        dim_product.filter(f"product_key = {UNKNOWN_PRODUCT_KEY}"), copies="count(*)"
    )
    unknown_member = project(
        count_df.filter("copies = 0"),
        product_key=f"CAST({UNKNOWN_PRODUCT_KEY} AS bigint)",
        product_id=f"'{UNKNOWN_PRODUCT_ID}'",
        product_category_name=f"'{UNKNOWN_CATEGORY}'",
    )
    return dim_product.filter("false").unionByName(
        unknown_member, allowMissingColumns=True
    )


def order_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct (order_id, product_key, product_id) rows. Unmatched products have a null key and ID."""
    joined_df = join_skewed(
        items, products.selectExpr("product_id", "product_key"), "product_id", "left"
    )
    product_id_expr = "IF(product_key IS NULL, NULL, product_id)"
    return project(
        joined_df, "order_id", "product_key", product_id=product_id_expr
    ).distinct()


def link_to_products(reviews: DataFrame, order_products_df: DataFrame) -> DataFrame:
    """Join each review to every product in its order, defaulting ``product_id`` to the unknown member's ID.

    Either side can be skewed on ``order_id``, and Spark splits skewed partitions on both sides only for inner joins.
    Reviews of orders with no lines are therefore unioned in separately instead of using an outer join.
    """
    matched_df = join_skewed(reviews, order_products_df, "order_id")
    unmatched_df = join_skewed(
        reviews,
        order_products_df.select("order_id").distinct(),
        "order_id",
        "left_anti",
    )
    combined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return assign(
        combined_df, product_id=f"coalesce(product_id, '{UNKNOWN_PRODUCT_ID}')"
    )
