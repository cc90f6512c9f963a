"""Merge order updates into silver orders and propagate them to the sale lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key_to_month_key
from tillhouse.incremental.upsert import quarantine_updates, validate_updates, upsert
from tillhouse.layers import facts
from tillhouse.layers.silver import clean_orders
from tillhouse.operators.columns import project, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.schemas import ORDER_UPDATES, ORDERS
from tillhouse.session import run_concurrently, staged
from tillhouse.sources.tables import MONTH_COLUMN, to_storage_schema
from tillhouse.sources.warehouse import Warehouse

SILVER_ORDERS_TABLE = "silver.orders"
SALES_FACT_TABLE = "gold.fact_sales"

# Sort an order's updates by change time, breaking ties on the parsed column values. The highest takes precedence.
UPDATE_SORT_KEY = f"struct(changed_at, {', '.join(ORDERS.columns[1:])})"


def merge_order_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert one batch of the raw order feed into the silver orders table.

    Each updated order stores the applied update's uncleaned values in ``last_update``, and only an update with a higher
    sort key replaces it. Batches can therefore be split, reordered and replayed safely. Only the purchase month
    partitions of changed orders are rewritten.
    """
    valid_updates = validate_updates(updates, ORDER_UPDATES, "order_id").accepted
    latest_updates = summarize(
        valid_updates, "order_id", last_update=f"max({UPDATE_SORT_KEY})"
    )
    applied_updates = project(
        warehouse.read(SILVER_ORDERS_TABLE).filter("changed_at IS NOT NULL"),
        "order_id",
        applied="last_update",
    )
    newer_updates = latest_updates.join(applied_updates, "order_id", "left").filter(
        "applied IS NULL OR last_update > applied"
    )
    updated_orders = clean_orders(
        newer_updates.selectExpr("order_id", "last_update.*", "last_update")
    )

    def upsert_orders() -> None:
        with staged(
            warehouse.spark, to_storage_schema(SILVER_ORDERS_TABLE, updated_orders)
        ) as staged_orders:
            upsert(warehouse, SILVER_ORDERS_TABLE, staged_orders, "order_id")

    run_concurrently(
        warehouse.spark,
        [
            upsert_orders,
            lambda: quarantine_updates(warehouse, updates, ORDER_UPDATES, "order_id"),
        ],
    )


def build_dated_sale_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build sale lines with month and date keys, for a warehouse without dimension tables."""
    month_expr = f"{date_key_to_month_key('order_purchase_time_key')} AS {MONTH_COLUMN}"
    lines = facts.sale_lines(items, orders)
    return lines.selectExpr(
        "order_id",
        "order_item_id",
        month_expr,
        *facts.SALE_DATE_KEYS,
        "price",
        "freight_value",
    )


def get_affected_order_ids(updates: DataFrame) -> DataFrame:
    """Return the distinct IDs of the orders that a batch of the raw feed may change."""
    return (
        validate_updates(updates, ORDER_UPDATES, "order_id")
        .accepted.select("order_id")
        .distinct()
    )


def refresh_changed_sales(warehouse: Warehouse, updates: DataFrame) -> None:
    """Rebuild the stored sale lines for the orders in ``updates``, which must already be merged into silver.

    Lines may be inserted, deleted or moved between month partitions. Partitions that lose rows are overwritten, even if
    they end up empty. Partitions that only gain rows have a file appended, and all others are left untouched.
    """
    with staged(warehouse.spark, get_affected_order_ids(updates)) as affected_ids:
        items, orders = (
            join_skewed(warehouse.read(table), affected_ids, "order_id", "left_semi")
            for table in ("silver.order_items", SILVER_ORDERS_TABLE)
        )
        with staged(warehouse.spark, build_dated_sale_lines(items, orders)) as lines:
            upsert(warehouse, SALES_FACT_TABLE, lines, "order_id", affected_ids)
