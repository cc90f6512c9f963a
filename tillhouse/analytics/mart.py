"""Data mart views for analytics queries, backed by either the stored gold layer or the source extracts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions.dates import UNKNOWN_DATE_KEY, date_key_to_month_key
from tillhouse.functions.numbers import total
from tillhouse.layers import facts, repairs
from tillhouse.layers.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    dim_time,
    validate_zips,
)
from tillhouse.layers.silver import SilverLayer, translate_categories
from tillhouse.operators.columns import (
    assign,
    alias_expressions,
    project,
    standardize_text,
    summarize,
    union_all,
)
from tillhouse.operators.joins import broadcast_if_small, join_skewed
from tillhouse.operators.screening import reject_reason_expr, filter_valid_rows
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.tables import MONTH_COLUMN
from tillhouse.sources.warehouse import Warehouse

_LINE_COLUMNS = (
    "order_id",
    "customer_key",
    "product_key",
    "seller_key",
    *facts.SALE_DATE_KEYS,
    "price",
    "freight_value",
)
_ORDER_COLUMNS = ("order_id", "customer_key", "order_purchase_time_key")
_LINE_MEASURES = {"line_count": "1L", "revenue": "price", "freight": "freight_value"}
_REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_length")
_PURCHASE_COLUMNS = ("order_id", "order_status", "order_purchase_timestamp")
_HEADER_COLUMNS = (
    *_PURCHASE_COLUMNS,
    "time_to_approve_hours",
    "purchase_time_key AS order_purchase_time_key",
)
_REVIEW_SUM_EXPRS = {name: f"sum({name})" for name in facts.REVIEW_AGGREGATES}


def _select_line_columns(sales_df: DataFrame) -> DataFrame:
    delivered_key_expr = f"coalesce(order_delivered_time_key, {UNKNOWN_DATE_KEY})"
    return assign(
        sales_df.select(*_LINE_COLUMNS), order_delivered_time_key=delivered_key_expr
    )


def _filter_by_order_ids(df: DataFrame, order_ids: DataFrame) -> DataFrame:
    return (
        join_skewed(df, order_ids, "order_id", "left_semi")
        if "order_id" in df.columns
        else df
    )


class Mart(ABC):
    """Query interface to the star schema. Keys are only compared, so their data type is up to the implementation."""

    spark: SparkSession
    calendar: Calendar

    @abstractmethod
    def days(self) -> DataFrame:
        """Return the time dimension."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return sales lines: order_id, customer_key, product_key, seller_key, three date keys, price, freight_value."""

    @abstractmethod
    def order_totals(self) -> DataFrame:
        """Orders with sold lines: order_id, customer_key, order_purchase_time_key, line_count, revenue, freight."""

    @abstractmethod
    def paid_orders(self) -> DataFrame:
        """Return ``order_totals`` with a ``payment_type`` column, excluding orders that have no payment type."""

    @abstractmethod
    def of_orders(self, order_ids: DataFrame) -> Mart:
        """Return a mart filtered at read time to a small, materialized set of ``order_ids``."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return headers of orders with a purchase date.

        Includes order_id, customer_key, status, purchase timestamp and date key, and hours to approval.
        """

    @abstractmethod
    def shipments(self) -> DataFrame:
        """Return orders with a known destination zip: geolocation_state, total_freight_value, delivery_time_days."""

    @abstractmethod
    def reviews(self) -> DataFrame:
        """Return reviews of known orders: review_id, order_id, review_score, review_comment_length."""

    @abstractmethod
    def order_products(self) -> DataFrame:
        """Return each order's products, sold or not: order_id, product_key, product_id (last two null if unknown)."""

    @abstractmethod
    def product_activity(self) -> DataFrame:
        """Return sales and review aggregates per product_key.

        There is one row per seller_key with lines and revenue. Known products with reviews also have a row with
        review_count and score_sum.
        """

    @abstractmethod
    def customers(self) -> DataFrame:
        """Accounts: customer_key, customer_unique_id (the person), customer_state."""

    @abstractmethod
    def customer_places(self) -> DataFrame:
        """Return customer accounts with a location: customer_key, geolocation_city, geolocation_state."""

    @abstractmethod
    def product_categories(self) -> DataFrame:
        """Return products, excluding the unknown member: product_key, product_id, product_category_name.

        product_key has the same sort order as product_id.
        """

    @abstractmethod
    def sellers(self) -> DataFrame:
        """Return sellers: seller_key, seller_id."""

    def products(self) -> DataFrame:
        """Return products, excluding the unknown member: product_key, product_id."""
        return self.product_categories().drop("product_category_name")

    def purchases(self) -> DataFrame:
        """Dated orders: order_id, order_status, order_purchase_timestamp."""
        return self.headers().select(*_PURCHASE_COLUMNS)

    def lines_since(self, start_date_key: str) -> DataFrame:
        """Return the ``lines`` purchased on or after ``start_date_key``."""
        return self.lines().filter(f"order_purchase_time_key >= {start_date_key}")

    def review_totals(self) -> DataFrame:
        """Return aggregates for each known order with reviews: order_id, review_count, score_sum."""
        return facts.review_totals(self.reviews())

    def sales(self) -> DataFrame:
        """Return the ``order_totals`` columns at the cheapest grain to compute, for queries that only sum them."""
        return self.order_totals()

    def paid_sales(self) -> DataFrame:
        """Return the ``paid_orders`` columns at the cheapest grain to compute."""
        return self.paid_orders()

    def on_calendar(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the time dimension on purchase date, dropping rows outside the calendar range.

        The dimension has one row per day, so it is small enough to broadcast.
        """
        days_df = self.days().withColumnRenamed("time_key", "order_purchase_time_key")
        return df.join(days_df.hint("broadcast"), "order_purchase_time_key")

    def product_ratings(self) -> DataFrame:
        """Return the review_count and score_sum of each product_id's orders. Orphan reviews map to the unknown member.

        Reviews are pre-aggregated per order to avoid join fan-out. Finding orders without lines would require either
        an outer join that cannot split a skewed order or a second scan of the lines. Instead, every order's totals are
        added to the unknown member, then offset by a negative entry for each order that has lines.
        """
        review_totals_df = self.review_totals()
        group_keys = ["order_id", "product_id"]
        grouped = self.order_products().groupingSets(
            [group_keys, ["order_id"]], *group_keys
        )
        signs_df = grouped.agg(*alias_expressions(sign="1 - 2 * grouping(product_id)"))
        signed_totals_df = union_all(
            [
                join_skewed(signs_df, review_totals_df, "order_id"),
                assign(review_totals_df, sign="1"),
            ]
        )
        product_id_expr = (
            f"coalesce(product_id, '{repairs.UNKNOWN_PRODUCT_ID}') AS product_id"
        )
        return summarize(
            signed_totals_df,
            product_id_expr,
            **{name: f"sum(sign * {name})" for name in facts.REVIEW_AGGREGATES},
        )


class StoredMart(Mart):
    """Mart backed by a snapshot of the gold layer, suited to running many queries against the same data."""

    def __init__(self, warehouse: Warehouse, order_ids: DataFrame | None = None):
        self.spark = warehouse.spark
        self._warehouse = warehouse.snapshot()
        self._order_ids = order_ids

    def _gold(self, table: str, *columns: str) -> DataFrame:
        df = self._warehouse.read(f"gold.{table}")
        return (
            df if self._order_ids is None else _filter_by_order_ids(df, self._order_ids)
        ).selectExpr(*columns)

    def of_orders(self, order_ids: DataFrame) -> Mart:
        return StoredMart(self._warehouse, order_ids)

    def _paid_lines(self) -> DataFrame:
        payment_types_df = self._gold("dim_payment_type", "payment_key", "payment_type")
        return join_skewed(
            self._gold("fact_sales", "*"), payment_types_df, "payment_key"
        )

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar(
            *summarize(
                self.days(), start="min(full_date)", last="max(full_date)"
            ).first()
        )

    def days(self) -> DataFrame:
        return self._gold("dim_time", *schemas.TABLE_SCHEMAS["gold.dim_time"])

    def lines(self) -> DataFrame:
        return _select_line_columns(self._gold("fact_sales", "*"))

    def lines_since(self, start_date_key: str) -> DataFrame:
        pruned_sales_df = self._gold("fact_sales", "*").filter(
            f"{MONTH_COLUMN} >= {date_key_to_month_key(start_date_key)}"
        )
        return _select_line_columns(pruned_sales_df).filter(
            f"order_purchase_time_key >= {start_date_key}"
        )

    def order_totals(self) -> DataFrame:
        return summarize(self.lines(), *_ORDER_COLUMNS, **facts.LINE_AGGREGATES)

    def paid_orders(self) -> DataFrame:
        return summarize(
            self._paid_lines(), *_ORDER_COLUMNS, "payment_type", **facts.LINE_AGGREGATES
        )

    def sales(self) -> DataFrame:
        return project(self.lines(), *_ORDER_COLUMNS, **_LINE_MEASURES)

    def paid_sales(self) -> DataFrame:
        return project(
            self._paid_lines(), *_ORDER_COLUMNS, "payment_type", **_LINE_MEASURES
        )

    def headers(self) -> DataFrame:
        return self._gold("fact_order_header", "customer_key", *_HEADER_COLUMNS)

    def shipments(self) -> DataFrame:
        states_df = self._gold(
            "dim_geolocation",
            "geolocation_key AS customer_geolocation_key",
            "geolocation_state",
        )
        return join_skewed(
            self._gold("fact_geolocation", "*"),
            broadcast_if_small(states_df),
            "customer_geolocation_key",
        )

    def reviews(self) -> DataFrame:
        return self._gold("fact_order_reviews", *_REVIEW_COLUMNS)

    def order_products(self) -> DataFrame:
        return self._gold("bridge_order_products", "*")

    def product_activity(self) -> DataFrame:
        sales_df = summarize(
            self.lines(),
            "product_key",
            "seller_key",
            lines="count(*)",
            revenue=total("price"),
        )
        reviews_df = join_skewed(
            self.order_products().filter("product_key IS NOT NULL"),
            self.review_totals(),
            "order_id",
        )
        return union_all(
            [sales_df, summarize(reviews_df, "product_key", **_REVIEW_SUM_EXPRS)]
        )

    def customers(self) -> DataFrame:
        return self._gold(
            "dim_customer", "customer_key", "customer_unique_id", "customer_state"
        )

    def customer_places(self) -> DataFrame:
        locations_df = self._gold(
            "dim_geolocation",
            "geolocation_key",
            "geolocation_city",
            "geolocation_state",
        )
        customers_df = self._gold("dim_customer", "customer_key", "geolocation_key")
        return join_skewed(
            customers_df, broadcast_if_small(locations_df), "geolocation_key"
        ).drop("geolocation_key")

    def product_categories(self) -> DataFrame:
        products_df = self._gold(
            "dim_product", "product_key", "product_id", "product_category_name"
        )
        return products_df.filter(f"product_key <> {repairs.UNKNOWN_PRODUCT_KEY}")

    def sellers(self) -> DataFrame:
        return self._gold("dim_seller", "seller_key", "seller_id")


class ExtractMart(Mart):
    """Mart computed directly from the extracts, suited to ad hoc queries without loading a warehouse.

    Applies the same cleaning rules as the warehouse load but uses natural keys instead of surrogate keys, so a query
    reads and shuffles only the extracts it needs.
    """

    def __init__(self, extracts: Extracts, calendar: Calendar = DEFAULT_CALENDAR):
        self.spark = extracts.spark
        self.calendar = calendar
        self.silver = SilverLayer.from_extracts(extracts)

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> ExtractMart:
        """Create a mart from a directory of Parquet extracts, using the default calendar."""
        return cls(Extracts(spark, source_dir))

    @property
    def _orders(self) -> DataFrame:
        return project(
            self.silver.table(schemas.ORDERS), "*", customer_key="customer_id"
        )

    def of_orders(self, order_ids: DataFrame) -> Mart:
        filtered_mart = copy(self)
        filtered_mart.silver = SilverLayer(
            self.silver.text,
            lambda source: _filter_by_order_ids(self.silver.bronze(source), order_ids),
        )
        return filtered_mart

    def days(self) -> DataFrame:
        return dim_time(self.spark, self.calendar)

    def lines(self) -> DataFrame:
        items_df = project(
            self.silver.table(schemas.ORDER_ITEMS),
            "*",
            product_key="product_id",
            seller_key="seller_id",
        )
        return facts.sale_lines(items_df, self._orders, "customer_key").selectExpr(
            *_LINE_COLUMNS
        )

    def order_totals(self) -> DataFrame:
        items_df = self.silver.table(schemas.ORDER_ITEMS)
        return facts.order_totals(
            items_df, self._orders, "customer_key", "order_purchase_time_key"
        )

    def paid_orders(self) -> DataFrame:
        payments_df = standardize_text(
            self.silver.leading(schemas.ORDER_PAYMENTS, "payment_type"),
            ["payment_type"],
        )
        return self.order_totals().join(
            repairs.get_first_payment_types(payments_df), "order_id"
        )

    def purchases(self) -> DataFrame:
        orders_df = standardize_text(
            self.silver.leading(schemas.ORDERS, "order_purchase_timestamp"),
            ["order_status"],
        )
        return filter_valid_rows(orders_df, facts.HEADER_REJECT_RULES).select(
            *_PURCHASE_COLUMNS
        )

    def headers(self) -> DataFrame:
        headers_df = facts.build_order_headers(self.silver.table(schemas.ORDERS))
        return headers_df.selectExpr("customer_id AS customer_key", *_HEADER_COLUMNS)

    def shipments(self) -> DataFrame:
        sources = (schemas.ORDERS, schemas.ORDER_ITEMS, schemas.CUSTOMERS)
        shipments_df = facts.shipments(*map(self.silver.table, sources))
        valid_zips_df = validate_zips(self.silver.table(schemas.GEOLOCATION)).accepted
        return join_skewed(shipments_df, valid_zips_df, "geolocation_zip_code_prefix")

    def reviews(self) -> DataFrame:
        reviews_df = facts.order_reviews(
            self.silver.table(schemas.ORDER_REVIEWS), self._orders
        )
        return reviews_df.selectExpr(*_REVIEW_COLUMNS)

    def review_totals(self) -> DataFrame:
        known_orders_df = self.silver.leading(schemas.ORDERS, "order_id")
        return facts.review_totals(self.silver.table(schemas.ORDER_REVIEWS)).join(
            known_orders_df, "order_id"
        )

    def order_products(self) -> DataFrame:
        items_df = project(
            self.silver.leading(schemas.ORDER_ITEMS, "product_id"),
            "order_id",
            product_key="product_id",
        )
        return join_skewed(items_df, self.products(), "product_key", "left")

    def product_activity(self) -> DataFrame:
        # Compute sales and review metrics in a single scan of the lines, and join products only after aggregating.
        orders_with_reviews_df = self._orders.join(
            facts.review_totals(self.silver.table(schemas.ORDER_REVIEWS)),
            "order_id",
            "left",
        )
        stacked_df = project(
            join_skewed(
                self.silver.table(schemas.ORDER_ITEMS),
                orders_with_reviews_df,
                "order_id",
            ),
            f"stack(2, seller_id, IF({reject_reason_expr(facts.SALE_REJECT_RULES)} IS NULL, price, NULL), NULL, NULL, NULL,"
            " NULL, NULL, order_id, review_count, score_sum) AS (seller_key, price, order_id, review_count, score_sum)",
            product_key="product_id",
        ).filter("price IS NOT NULL OR review_count IS NOT NULL")
        group_keys = ("product_key", "seller_key")
        deduplicated_df = summarize(
            stacked_df,
            *group_keys,
            "order_id",
            *facts.REVIEW_AGGREGATES,
            lines="count(price)",
            revenue="sum(price)",
        )
        totals_df = summarize(
            deduplicated_df,
            *group_keys,
            lines="sum(lines)",
            revenue=total("revenue"),
            **_REVIEW_SUM_EXPRS,
        )
        enriched_df = join_skewed(totals_df, self.products(), "product_key", "left")
        return assign(
            enriched_df,
            **{
                name: f"IF(product_id IS NULL, NULL, {name})"
                for name in _REVIEW_SUM_EXPRS
            },
        )

    def customers(self) -> DataFrame:
        customers_df = self.silver.table(schemas.CUSTOMERS)
        return customers_df.selectExpr(
            "customer_id AS customer_key", "customer_unique_id", "customer_state"
        )

    def customer_places(self) -> DataFrame:
        # No lookup is needed: the gold repairs map every non-null (city, state) pair to a location with the same name.
        customers_df = self.silver.table(schemas.CUSTOMERS)
        return project(
            customers_df.filter(
                "customer_city IS NOT NULL AND customer_state IS NOT NULL"
            ),
            customer_key="customer_id",
            geolocation_city="customer_city",
            geolocation_state="customer_state",
        )

    def products(self) -> DataFrame:
        return self.silver.leading(schemas.PRODUCTS, "product_id").selectExpr(
            "product_id AS product_key", "product_id"
        )

    def product_categories(self) -> DataFrame:
        lookup_df = self.silver.bronze(schemas.CATEGORY_TRANSLATION)
        translated_df = translate_categories(
            self.silver.leading(schemas.PRODUCTS, "product_category_name"), lookup_df
        )
        category_expr = "product_category_name_english AS product_category_name"
        return repairs.fill_missing_category(
            translated_df.selectExpr(
                "product_id AS product_key", "product_id", category_expr
            )
        )

    def sellers(self) -> DataFrame:
        return self.silver.table(schemas.SELLERS).selectExpr(
            "seller_id AS seller_key", "seller_id"
        )
