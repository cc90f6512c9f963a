"""Data quality reports for a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.layers.silver import SilverLayer
from tillhouse.quality import constraints, reconciliation
from tillhouse.sources.warehouse import Warehouse


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the null and duplicate keys in the typed rows of the six sources that have a primary key."""
    silver = SilverLayer.open(spark, source_dir)
    bronze_tables = {
        source: silver.bronze(source) for source in schemas.SOURCES if source.key
    }
    return constraints.find_source_key_violations(bronze_tables)


def check_columns(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count length and not-null violations in silver and write the invalid rows to ``warehouse``."""
    silver = SilverLayer.open(spark, source_dir)
    tables = {source.name: silver.table(source) for source in schemas.SOURCES}
    return constraints.check_columns(
        warehouse or Warehouse.scratch(spark), tables, strict
    )


def find_source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the IDs and zip code prefixes that have no match in their parent source."""
    return reconciliation.find_orphan_keys(SilverLayer.open(spark, source_dir))


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw order lines and sum their prices by outcome: loaded into the sales fact, or the reject reason."""
    silver = SilverLayer.open(spark, source_dir)
    return reconciliation.reconcile_revenue(
        silver.bronze(schemas.ORDER_ITEMS), silver.table(schemas.ORDERS)
    )


def reconcile_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the orders whose total payments do not match their item prices plus freight."""
    sources = (schemas.ORDERS, schemas.ORDER_ITEMS, schemas.ORDER_PAYMENTS)
    return reconciliation.reconcile_order_payments(
        *map(SilverLayer.open(spark, source_dir).table, sources)
    )
