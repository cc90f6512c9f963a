"""Idempotent jobs that repair the stored gold tables after a load."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.layers import repairs
from tillhouse.operators.columns import assign, null_if_no_date, project
from tillhouse.operators.joins import remap_orphans
from tillhouse.plans.run import LoadRun
from tillhouse.quality.constraints import verify_gold
from tillhouse.schemas import GOLD_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import to_storage_schema
from tillhouse.sources.warehouse import Counts, quarantine_of

REPAIRS = (
    "payment_keys",
    "recovered_locations",
    "customer_locations",
    "unknown_product",
    "orphan_reviews",
)
ORDER_PRODUCTS_TABLE = "gold.bridge_order_products"

Transform = Callable[..., DataFrame]


def _update_table(
    run: LoadRun,
    job: str,
    table: str,
    change: Transform,
    *inputs: str,
    changed: str | None = None,
    rebalance: bool = True,
) -> None:
    """Overwrite ``table`` with ``change(table, *inputs)``, counting output rows matching the ``changed`` predicate."""
    warehouse = run.warehouse

    def overwrite_table() -> Counts:
        updated_df = change(*map(warehouse.read, (table, *inputs)))
        counters = {"rows_changed": f"count_if({changed})"} if changed else {}
        partition_by = warehouse.version(table).partition_by
        return warehouse.replace(
            table, updated_df, partition_by, counters=counters, rebalance=rebalance
        )

    run.step(job, table, overwrite_table)


def _insert_missing_rows(
    run: LoadRun, job: str, table: str, find_missing: Transform, *inputs: str
) -> None:
    """Append ``find_missing(table, *inputs)`` to ``table``."""
    warehouse = run.warehouse

    def append_rows() -> Counts:
        missing_df = to_storage_schema(
            table, find_missing(*map(warehouse.read, (table, *inputs))), run.loaded_at
        )
        inserted_count = warehouse.append(table, missing_df)["rows"]
        return {"rows": warehouse.read(table).count(), "rows_changed": inserted_count}

    run.step(job, table, append_rows)


def clean_dim_product(run: LoadRun) -> None:
    """Fill missing categories, name lengths and description lengths in the product dimension."""
    _update_table(
        run, "clean_dim_product", "gold.dim_product", repairs.fill_product_gaps
    )


def backfill_payment_keys(run: LoadRun) -> None:
    """Backfill each sale line's payment key from its order's first payment type."""
    inputs = ("silver.order_payments", "gold.dim_payment_type")
    predicate = "payment_key IS NOT NULL"
    _update_table(
        run,
        "payment_keys",
        "gold.fact_sales",
        repairs.with_payment_key,
        *inputs,
        changed=predicate,
    )


def recover_geolocations(run: LoadRun) -> None:
    """Insert customer cities that are missing from the geolocation dimension."""
    _insert_missing_rows(
        run,
        "recovered_locations",
        "gold.dim_geolocation",
        repairs.missing_locations,
        "gold.dim_customer",
    )


def backfill_geolocation_keys(run: LoadRun) -> None:
    """Insert missing locations, then backfill each customer's geolocation key."""
    recover_geolocations(run)
    transform = repairs.with_geolocation_key
    predicate = "geolocation_key IS NOT NULL"
    _update_table(
        run,
        "customer_locations",
        "gold.dim_customer",
        transform,
        "gold.dim_geolocation",
        changed=predicate,
    )


def add_seller_location_key(run: LoadRun) -> None:
    """Add a geolocation key to the seller dimension. It is always null because seller locations are not modelled."""
    _update_table(
        run,
        "seller_locations",
        "gold.dim_seller",
        partial(assign, geolocation_key="CAST(NULL AS bigint)"),
    )


def adopt_orphan_reviews(run: LoadRun) -> None:
    """Insert the product dimension's unknown member and remap orphaned reviews to it."""
    _insert_missing_rows(
        run, "unknown_product", "gold.dim_product", repairs.missing_unknown_product
    )
    transform = partial(
        remap_orphans, key="product_key", fallback=repairs.UNKNOWN_PRODUCT_KEY
    )
    table = "gold.fact_order_reviews"
    predicate = f"product_key = {repairs.UNKNOWN_PRODUCT_KEY}"
    _update_table(
        run,
        "orphan_reviews",
        table,
        transform,
        "gold.dim_product",
        changed=predicate,
        rebalance=False,
    )


def bridge_orders_to_products(run: LoadRun) -> None:
    """Write the bridge table of distinct order-product pairs, used to join order reviews to products."""
    warehouse = run.warehouse

    def write_bridge() -> Counts:
        products_df = warehouse.read("gold.dim_product").filter(
            f"product_key <> {repairs.UNKNOWN_PRODUCT_KEY}"
        )
        return warehouse.replace(
            ORDER_PRODUCTS_TABLE,
            repairs.order_products(warehouse.read("silver.order_items"), products_df),
        )

    run.step("order_products", ORDER_PRODUCTS_TABLE, write_bridge)


def publish_gold(run: LoadRun) -> None:
    """Atomically publish this load's gold tables and their quarantine tables to readers."""
    run.warehouse.release(
        [*GOLD_TABLES, ORDER_PRODUCTS_TABLE, *map(quarantine_of, GOLD_TABLES)]
    )


def repair_gold(run: LoadRun) -> None:
    """Apply all repairs, validate the keys and publish the layer. Repairs of independent tables run concurrently."""
    jobs = (
        backfill_payment_keys,
        backfill_geolocation_keys,
        adopt_orphan_reviews,
        add_seller_location_key,
        bridge_orders_to_products,
    )
    with run.audited("repair_gold"):
        run_concurrently(run.spark, [partial(job, run) for job in jobs])
        verify_gold(run.warehouse)
        publish_gold(run)


def repair_report(run: LoadRun) -> DataFrame:
    """Report the number of rows each repair updated or inserted, and its table's resulting row count."""
    return project(
        run.tables_done(*REPAIRS),
        repair_name="job",
        rows_changed="counters['rows_changed']",
        table_rows="row_count",
    )


def nullify_placeholder_dates(run: LoadRun) -> None:
    """Replace the sentinel date key 0 with null in the header and sales facts. Not run as part of a refresh."""
    updates = [
        partial(
            _update_table,
            run,
            "placeholder_dates",
            table,
            partial(null_if_no_date, date_keys=keys),
        )
        for table, keys in repairs.NULLABLE_DATE_KEYS.items()
    ]
    run_concurrently(run.spark, updates)
    publish_gold(run)
