"""Run the incremental jobs on a directory of Parquet extracts that also contains the change feeds.

Tables are written to a new warehouse in the empty directory ``root``, or in a temporary directory by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.incremental import customers, orders
from tillhouse.incremental.upsert import validate_updates
from tillhouse.layers.silver import SilverLayer
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import MONTH_COLUMN, store_table
from tillhouse.sources.warehouse import Warehouse


def refresh_changed_sales(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write the sale lines partitioned by purchase month, apply the order feed, and return the resulting table."""
    warehouse = Warehouse.empty(spark, root)
    silver = SilverLayer.open(spark, source_dir)
    items = silver.table(schemas.ORDER_ITEMS)
    initial_orders = silver.table(schemas.ORDERS)
    initial_writes = [
        lambda: store_table(warehouse, "silver.order_items", items),
        lambda: store_table(warehouse, orders.SILVER_ORDERS_TABLE, initial_orders),
        lambda: warehouse.replace(
            orders.SALES_FACT_TABLE,
            orders.build_dated_sale_lines(items, initial_orders),
            MONTH_COLUMN,
        ),
    ]
    run_concurrently(spark, initial_writes)

    updates = silver.text(schemas.ORDER_UPDATES)
    orders.merge_order_updates(warehouse, updates)
    orders.refresh_changed_sales(warehouse, updates)
    return warehouse.read(orders.SALES_FACT_TABLE)


def customer_history(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Initialize the customer history, merge the customer feed, and return every version with its validity period."""
    warehouse = Warehouse.empty(spark, root)
    silver = SilverLayer.open(spark, source_dir)
    customers.initialize_customer_history(warehouse, silver.table(schemas.CUSTOMERS))
    customers.merge_customer_updates(warehouse, silver.text(schemas.CUSTOMER_UPDATES))
    return customers.read_history(warehouse)


def sales_by_state_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's state of residence at purchase time and their current state."""
    silver = SilverLayer.open(spark, source_dir)
    updates = validate_updates(
        silver.text(schemas.CUSTOMER_UPDATES), schemas.CUSTOMER_UPDATES, "customer_id"
    ).accepted
    snapshots = customers.build_customer_snapshots(
        silver.table(schemas.CUSTOMERS), updates
    )
    return customers.sales_by_state_at_purchase(
        silver.table(schemas.ORDER_ITEMS), silver.table(schemas.ORDERS), snapshots
    )
