"""Schema definitions for the source extracts and the silver and gold tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Source:
    """A source extract definition: columns in file order, their logical types, and the expected primary key, if any."""

    name: str
    kinds: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.kinds)


ORDERS = Source(
    "orders",
    {
        "order_id": "id",
        "customer_id": "id",
        "order_status": "text",
        "order_purchase_timestamp": "time",
        "order_approved_at": "time",
        "order_delivered_carrier_date": "time",
        "order_delivered_customer_date": "time",
        "order_estimated_delivery_date": "time",
    },
    key=("order_id",),
)
ORDER_ITEMS = Source(
    "order_items",
    {
        "order_id": "id",
        "order_item_id": "int",
        "product_id": "id",
        "seller_id": "id",
        "shipping_limit_date": "time",
        "price": "money",
        "freight_value": "money",
    },
    key=("order_id", "order_item_id"),
)
ORDER_PAYMENTS = Source(
    "order_payments",
    {
        "order_id": "id_without_cr",
        "payment_sequential": "int",
        "payment_type": "text",
        "payment_installments": "int",
        "payment_value": "money",
    },
    key=("order_id", "payment_sequential"),
)
ORDER_REVIEWS = Source(
    "order_reviews",
    {
        "review_id": "id",
        "order_id": "id",
        "review_score": "int",
        "review_comment_title": "text",
        "review_comment_message": "text",
        "review_creation_date": "time",
        "review_answer_timestamp": "time",
    },
)
CUSTOMERS = Source(
    "customers",
    {
        "customer_id": "id",
        "customer_unique_id": "id",
        "customer_zip_code_prefix": "zip",
        "customer_city": "text",
        "customer_state": "text",
    },
    key=("customer_id",),
)
SELLERS = Source(
    "sellers",
    {
        "seller_id": "id",
        "seller_zip_code_prefix": "zip",
        "seller_city": "text",
        "seller_state": "text",
    },
    key=("seller_id",),
)
PRODUCTS = Source(
    "products",
    {
        "product_id": "id",
        "product_category_name": "text",
        "product_name_length": "int",
        "product_description_length": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    key=("product_id",),
)
GEOLOCATION = Source(
    "geolocation",
    {
        "geolocation_zip_code_prefix": "zip",
        "geolocation_lat": "coordinate",
        "geolocation_lng": "coordinate",
        "geolocation_city": "text",
        "geolocation_state": "text",
    },
)
CATEGORY_TRANSLATION = Source(
    "category_translation",
    {"product_category_name": "id", "product_category_name_english": "text"},
)

# CDC feeds: each record is the full after-image of a row plus its change timestamp.
ORDER_UPDATES = Source("order_updates", {**ORDERS.kinds, "changed_at": "time"})
CUSTOMER_UPDATES = Source("customer_updates", {**CUSTOMERS.kinds, "changed_at": "time"})

# Extracts included in a full load, largest first.
SOURCES = (
    ORDER_ITEMS,
    ORDERS,
    GEOLOCATION,
    ORDER_PAYMENTS,
    CUSTOMERS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    CATEGORY_TRANSLATION,
)

MONEY = "decimal(10,2)"
TIME = "timestamp_ntz"

PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Table schemas at load time. The gold repair steps add the payment and location keys later.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "silver.orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    "silver.order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "silver.order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY,
    },
    "silver.order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "date",
        "review_answer_timestamp": TIME,
    },
    "silver.customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    "silver.sellers": {
        "seller_id": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "silver.products": {
        "product_id": "string",
        "product_category_name_english": "string",
        **dict.fromkeys(PRODUCT_MEASURES, "int"),
    },
    "silver.geolocation": {
        "geolocation_zip_code_prefix": "int",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "silver.category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "gold.dim_customer": {
        "customer_key": "bigint",
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
        "is_current": "boolean",
    },
    "gold.dim_product": {
        "product_key": "bigint",
        "product_id": "string",
        "product_category_name": "string",
        **dict.fromkeys(PRODUCT_MEASURES, "int"),
    },
    "gold.dim_seller": {
        "seller_key": "bigint",
        "seller_id": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "gold.dim_payment_type": {
        "payment_key": "bigint",
        "payment_type": "string",
        "payment_type_group": "string",
    },
    "gold.dim_geolocation": {
        "geolocation_key": "bigint",
        "geolocation_zip_code_prefix": "int",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "gold.dim_time": {
        "time_key": "int",
        "full_date": "date",
        "calendar_year": "int",
        "calendar_quarter": "int",
        "calendar_month": "int",
        "day_of_month": "int",
        "day_of_week": "string",
        "week_of_year": "int",
        "is_weekend": "boolean",
    },
    "gold.fact_order_header": {
        "order_header_sk": "bigint",
        "customer_key": "bigint",
        "purchase_time_key": "int",
        "approved_time_key": "int",
        "order_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "time_to_approve_hours": "int",
    },
    "gold.fact_sales": {
        "order_id": "string",
        "order_item_id": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "seller_key": "bigint",
        "order_purchase_time_key": "int",
        "order_estimated_time_key": "int",
        "order_delivered_time_key": "int",
        "price": MONEY,
        "freight_value": MONEY,
    },
    "gold.fact_order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "customer_key": "bigint",
        "product_key": "bigint",
        "review_creation_time_key": "int",
        "review_score": "int",
        "review_comment_length": "int",
    },
    "gold.fact_geolocation": {
        "order_id": "string",
        "customer_geolocation_key": "bigint",
        "seller_geolocation_key": "bigint",
        "order_purchase_time_key": "int",
        "order_delivered_time_key": "int",
        "total_freight_value": MONEY,
        "delivery_time_days": "int",
    },
}
GOLD_TABLES = tuple(table for table in TABLE_SCHEMAS if table.startswith("gold."))
