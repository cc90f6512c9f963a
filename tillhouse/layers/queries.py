"""Build individual bronze, silver and gold tables directly from a directory of Parquet extracts.

Rejected rows are written to quarantine tables in ``warehouse``, or in a scratch warehouse if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.layers import dimensions, facts, repairs, salvage
from tillhouse.layers.silver import SilverLayer
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.screening import ValidationResult
from tillhouse.schemas import TABLE_SCHEMAS, Source
from tillhouse.session import run_concurrently, materialize_to_parquet
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.warehouse import Warehouse, quarantine_of


def _conform_accepted_rows(
    table: str, rows: ValidationResult, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(rows.accepted.sparkSession)
    warehouse.replace(quarantine_of(table), rows.rejected)
    return conform_to_schema(rows.accepted, TABLE_SCHEMAS[table])


def _build_silver_table(
    silver: SilverLayer, source: Source, warehouse: Warehouse | None
) -> DataFrame:
    return _conform_accepted_rows(
        f"silver.{source.name}",
        ValidationResult(silver.table(source), silver.rejected(source)),
        warehouse,
    )


def _keys(silver: SilverLayer, source: Source, key: str) -> DataFrame:
    """Return a dimension's business and surrogate keys without computing its other columns."""
    return number_rows(silver.leading(source, source.key[-1]), source.key, key)


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all order rows with cleaned IDs. Unparseable timestamps become null."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.ORDERS)


def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all order lines with cleaned IDs. Unparseable numbers, timestamps and amounts become null."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.ORDER_ITEMS)


def bronze_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all payment rows with numbers parsed, and quotes and carriage returns stripped from order IDs."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.ORDER_PAYMENTS)


def bronze_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all review rows, including those with shifted fields, with types parsed and comments unchanged."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.ORDER_REVIEWS)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all customer rows with cleaned IDs and numeric zip codes."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.CUSTOMERS)


def bronze_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all seller rows with cleaned IDs and numeric zip codes."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.SELLERS)


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all product rows with cleaned IDs and integer measures."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.PRODUCTS)


def bronze_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all geolocation points with numeric zip codes and bounded coordinates."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.GEOLOCATION)


def bronze_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all category translations with cleaned source category names."""
    return SilverLayer.open(spark, source_dir).bronze(schemas.CATEGORY_TRANSLATION)


def silver_orders(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per order, with a standardized status and out-of-order stage timestamps set to null."""
    return _build_silver_table(
        SilverLayer.open(spark, source_dir), schemas.ORDERS, warehouse
    )


def silver_order_items(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per order line, with negative amounts set to null."""
    return _build_silver_table(
        SilverLayer.open(spark, source_dir), schemas.ORDER_ITEMS, warehouse
    )


def silver_order_payments(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per payment, with a standardized type and negative values set to null."""
    return _build_silver_table(
        SilverLayer.open(spark, source_dir), schemas.ORDER_PAYMENTS, warehouse
    )


def silver_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all reviews with unquoted IDs, trimmed comments, creation dates and second-precision answer timestamps."""
    return SilverLayer.open(spark, source_dir).table(schemas.ORDER_REVIEWS)


def silver_customers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per customer account, with standardized city and state."""
    return _build_silver_table(
        SilverLayer.open(spark, source_dir), schemas.CUSTOMERS, warehouse
    )


def silver_sellers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per seller, with standardized city and state."""
    return _build_silver_table(
        SilverLayer.open(spark, source_dir), schemas.SELLERS, warehouse
    )


def silver_products(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per product, with an English category and missing measures imputed with the category median."""
    return _build_silver_table(
        SilverLayer.open(spark, source_dir), schemas.PRODUCTS, warehouse
    )


def silver_geolocation(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per zip code, with mean coordinates and a single city and state."""
    return _build_silver_table(
        SilverLayer.open(spark, source_dir), schemas.GEOLOCATION, warehouse
    )


def silver_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exactly one English name per source category."""
    return SilverLayer.open(spark, source_dir).table(schemas.CATEGORY_TRANSLATION)


def salvage_spilled_reviews(
    spark: SparkSession, source_dir: str, use_row_order: bool = True
) -> DataFrame:
    """Recover reviews split by newlines in their comments, flagging those merged based on stored row order."""
    raw_df = Extracts(spark, source_dir).read_with_positions(schemas.ORDER_REVIEWS)
    return salvage.salvage_spilled_reviews(raw_df, use_row_order)


def reassemble_review_lines(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reassemble reviews and their multiline comments from an export staged line by line."""
    lines = spark.read.schema(salvage.LINES_SCHEMA).parquet(
        f"{source_dir}/raw_review_lines.parquet"
    )
    records, rejected_df = salvage.reassemble_review_lines(lines)
    (warehouse or Warehouse.scratch(spark)).replace(
        "quarantine.review_lines", rejected_df
    )
    return records


def gold_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return dimensions.dim_customer(
        SilverLayer.open(spark, source_dir).table(schemas.CUSTOMERS)
    )


def gold_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension, without post-load imputation."""
    return dimensions.dim_product(
        SilverLayer.open(spark, source_dir).table(schemas.PRODUCTS)
    )


def gold_dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the seller dimension."""
    return dimensions.dim_seller(
        SilverLayer.open(spark, source_dir).table(schemas.SELLERS)
    )


def gold_dim_payment_type(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the payment type dimension, classifying each type as card or other."""
    payments = SilverLayer.open(spark, source_dir).table(schemas.ORDER_PAYMENTS)
    return _conform_accepted_rows(
        "gold.dim_payment_type", dimensions.dim_payment_type(payments), warehouse
    )


def gold_dim_geolocation(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the geolocation dimension, without post-load repairs: one row per zip code with a city and state."""
    zips = SilverLayer.open(spark, source_dir).table(schemas.GEOLOCATION)
    return _conform_accepted_rows(
        "gold.dim_geolocation", dimensions.dim_geolocation(zips), warehouse
    )


def order_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a time dimension covering the full years spanned by all order timestamps."""
    timestamp_columns = [
        column for column, kind in schemas.ORDERS.kinds.items() if kind == "time"
    ]
    calendar = dimensions.Calendar.covering(
        SilverLayer.open(spark, source_dir).table(schemas.ORDERS), timestamp_columns
    )
    return (
        dimensions.dim_time(spark, calendar)
        if calendar
        else dimensions.dim_time(spark).filter("false")
    )


def gold_fact_order_header(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per order that has a purchase timestamp, with its keys and hours to approval."""
    silver = SilverLayer.open(spark, source_dir)
    headers = facts.fact_order_header(
        silver.table(schemas.ORDERS), _keys(silver, schemas.CUSTOMERS, "customer_key")
    )
    return _conform_accepted_rows("gold.fact_order_header", headers, warehouse)


def gold_fact_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per sale line, with dimension keys, date keys, price and freight."""
    silver = SilverLayer.open(spark, source_dir)
    inputs = run_concurrently(
        spark,
        [
            lambda: materialize_to_parquet(silver.table(schemas.ORDER_ITEMS)),
            lambda: materialize_to_parquet(silver.table(schemas.ORDERS)),
            lambda: _keys(silver, schemas.CUSTOMERS, "customer_key"),
            lambda: _keys(silver, schemas.PRODUCTS, "product_key"),
            lambda: _keys(silver, schemas.SELLERS, "seller_key"),
        ],
    )
    return _conform_accepted_rows(
        "gold.fact_sales", facts.fact_sales(*inputs), warehouse
    )


def gold_fact_order_reviews(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per review that matches an order, with its keys, score and comment length."""
    silver = SilverLayer.open(spark, source_dir)
    customer_keys = _keys(silver, schemas.CUSTOMERS, "customer_key")
    reviews = facts.fact_order_reviews(
        silver.table(schemas.ORDER_REVIEWS), silver.table(schemas.ORDERS), customer_keys
    )
    return _conform_accepted_rows("gold.fact_order_reviews", reviews, warehouse)


def gold_fact_geolocation(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per order that has lines, with its freight, delivery days and location."""
    silver = SilverLayer.open(spark, source_dir)
    locations = dimensions.dim_geolocation(silver.table(schemas.GEOLOCATION)).accepted
    tables = map(silver.table, (schemas.ORDERS, schemas.ORDER_ITEMS, schemas.CUSTOMERS))
    return _conform_accepted_rows(
        "gold.fact_geolocation", facts.fact_geolocation(*tables, locations), warehouse
    )


def link_reviews_to_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per review and distinct product in its order, falling back to the unknown product."""
    silver = SilverLayer.open(spark, source_dir)
    reviews = facts.order_reviews(
        silver.table(schemas.ORDER_REVIEWS), silver.table(schemas.ORDERS)
    )
    products = repairs.order_products(
        silver.table(schemas.ORDER_ITEMS),
        _keys(silver, schemas.PRODUCTS, "product_key"),
    )
    product_key_expr = (
        f"coalesce(product_key, {repairs.UNKNOWN_PRODUCT_KEY}) AS product_key"
    )
    joined_df = repairs.link_to_products(reviews, products)
    return joined_df.selectExpr(
        "review_id", "order_id", product_key_expr, "product_id", "review_score"
    )
