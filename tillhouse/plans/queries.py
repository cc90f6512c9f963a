"""Standalone entry points that run each batch job on a directory of Parquet extracts.

Each function first writes the job's input tables to a new warehouse, in the empty directory ``root`` if given or in a
temporary directory otherwise. It then runs the job and returns the job's report or the updated table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analytics.mart import ExtractMart
from tillhouse.layers import dimensions, facts
from tillhouse.layers.repairs import NULLABLE_DATE_KEYS
from tillhouse.layers.silver import SilverLayer
from tillhouse.operators.joins import join_skewed
from tillhouse.plans import loads, publish, refresh, repair
from tillhouse.plans.run import LoadRun
from tillhouse.quality import constraints
from tillhouse.schemas import TABLE_SCHEMAS, SOURCES
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import to_storage_schema
from tillhouse.sources.warehouse import Warehouse

TableBuilders = Mapping[str, Callable[[SilverLayer], DataFrame]]


def _prepare_run(
    spark: SparkSession, source_dir: str, root: str | None, tables: TableBuilders
) -> LoadRun:
    """Build ``tables`` directly from the extracts, write them to a new warehouse and start a run."""
    warehouse = Warehouse.empty(spark, root)
    silver = SilverLayer.open(spark, source_dir)

    def write_table(table: str) -> None:
        warehouse.replace(table, tables[table](silver))

    run_concurrently(spark, [partial(write_table, table) for table in tables])
    return LoadRun.start(warehouse)


def _build_bronze_table(source: schemas.Source, silver: SilverLayer) -> DataFrame:
    return silver.bronze(source)


def _build_silver_table(source: schemas.Source, silver: SilverLayer) -> DataFrame:
    return to_storage_schema(f"silver.{source.name}", silver.in_place().table(source))


def _build_payment_types(silver: SilverLayer) -> DataFrame:
    return dimensions.dim_payment_type(silver.table(schemas.ORDER_PAYMENTS)).accepted


def _build_sale_lines(silver: SilverLayer) -> DataFrame:
    """Build the sales fact without dimension keys, for jobs that do not need them."""
    lines_df = facts.sale_lines(
        silver.table(schemas.ORDER_ITEMS), silver.table(schemas.ORDERS)
    )
    return lines_df.selectExpr(
        "order_id", "order_item_id", *facts.SALE_DATE_KEYS, "price", "freight_value"
    )


_BRONZE_BUILDERS: TableBuilders = {
    **{
        f"bronze.{source.name}": partial(_build_bronze_table, source)
        for source in SOURCES
    },
    "staging.order_reviews": lambda silver: silver.text(schemas.ORDER_REVIEWS),
}
_SILVER_BUILDERS: TableBuilders = {
    f"silver.{source.name}": partial(_build_silver_table, source) for source in SOURCES
}
_LOCATION_BUILDERS: TableBuilders = {
    "gold.dim_customer": lambda silver: dimensions.dim_customer(
        silver.table(schemas.CUSTOMERS)
    ),
    "gold.dim_geolocation": lambda silver: dimensions.dim_geolocation(
        silver.table(schemas.GEOLOCATION)
    ).accepted,
}


def _build_repaired_gold(
    spark: SparkSession, source_dir: str, root: str | None
) -> LoadRun:
    return refresh.build_from_silver(
        SilverLayer.open(spark, source_dir), Warehouse.empty(spark, root)
    )


def load_silver(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Load silver from the stored bronze layer and return a report that accounts for every input row."""
    run = _prepare_run(spark, source_dir, root, _BRONZE_BUILDERS)
    loads.load_silver(run)
    return loads.silver_report(run)


def load_gold(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Build the dimensions and facts from the stored silver layer and report written, rejected and unmatched rows."""
    run = _prepare_run(spark, source_dir, root, _SILVER_BUILDERS)
    loads.load_gold(run)
    return loads.gold_report(run)


def clean_dim_product(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Fill missing categories and lengths in the product dimension and return the updated table."""
    tables = {
        "gold.dim_product": lambda silver: dimensions.dim_product(
            silver.table(schemas.PRODUCTS)
        )
    }
    run = _prepare_run(spark, source_dir, root, tables)
    repair.clean_dim_product(run)
    return run.warehouse.read("gold.dim_product")


def repair_gold(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill keys and repair a newly loaded gold layer, then report the rows affected by each repair."""
    return repair.repair_report(_build_repaired_gold(spark, source_dir, root))


def check_foreign_keys(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Report nulls and orphans per foreign key of a repaired gold layer. Raise if an enforced key is violated."""
    return _build_repaired_gold(spark, source_dir, root).warehouse.read(
        constraints.FOREIGN_KEY_REPORT_TABLE
    )


def check_gold_constraints(
    spark: SparkSession, source_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Report checked rows and violations for each key, not-null and length constraint of a repaired gold layer."""
    return constraints.check_gold_constraints(
        _build_repaired_gold(spark, source_dir, root).warehouse, strict
    )


def backfill_payment_key(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill each sale line with its order's first payment type and return the updated lines."""
    tables = {
        "gold.fact_sales": _build_sale_lines,
        "silver.order_payments": _SILVER_BUILDERS["silver.order_payments"],
        "gold.dim_payment_type": _build_payment_types,
    }
    run = _prepare_run(spark, source_dir, root, tables)
    repair.backfill_payment_keys(run)
    sales_df, payment_types_df = map(
        run.warehouse.read, ("gold.fact_sales", "gold.dim_payment_type")
    )
    joined_df = join_skewed(sales_df, payment_types_df, "payment_key", "left")
    return joined_df.selectExpr(
        "order_id", "order_item_id", "price", "payment_key", "payment_type"
    )


def recover_geolocations(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Insert missing customer cities into the geolocation dimension and return the updated table."""
    run = _prepare_run(spark, source_dir, root, _LOCATION_BUILDERS)
    repair.recover_geolocations(run)
    return run.warehouse.read("gold.dim_geolocation").selectExpr(
        *TABLE_SCHEMAS["gold.dim_geolocation"]
    )


def backfill_geolocation_key(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill each customer with one location in their city and return the customers with its zip code prefix."""
    run = _prepare_run(spark, source_dir, root, _LOCATION_BUILDERS)
    repair.backfill_geolocation_keys(run)
    customers_df, locations_df = map(run.warehouse.read, _LOCATION_BUILDERS)
    customer_columns = (
        "customer_key",
        "customer_id",
        "customer_city",
        "customer_state",
    )
    joined_df = join_skewed(customers_df, locations_df, "geolocation_key", "left")
    return joined_df.selectExpr(
        *customer_columns, "geolocation_key", "geolocation_zip_code_prefix"
    )


def sentinel_to_null(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Replace the sentinel date key 0 with null and return the date keys of every order and its lines."""
    tables = {
        "gold.fact_order_header": lambda silver: facts.build_order_headers(
            silver.table(schemas.ORDERS)
        ),
        "gold.fact_sales": _build_sale_lines,
    }
    run = _prepare_run(spark, source_dir, root, tables)
    repair.nullify_placeholder_dates(run)
    headers_df, sales_df = map(run.warehouse.read, tables)
    # Avoid an outer join from headers to lines: it could not split a skewed order with very many lines.
    unmatched_df = headers_df.join(
        sales_df.select("order_id").distinct(), "order_id", "left_anti"
    )
    orders_df = join_skewed(sales_df, headers_df, "order_id").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    date_keys = (key for table in tables for key in NULLABLE_DATE_KEYS[table])
    return orders_df.selectExpr("order_id", "order_item_id", *date_keys)


def publish_business_answers(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the results of all business queries from one stored gold layer and report their row counts."""
    run = _build_repaired_gold(spark, source_dir, root)
    publish.publish_business_answers(run)
    return publish.answers_report(run)


def publish_dashboard_measures(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Publish all dashboard measures from one stored gold layer and report their row counts and control totals."""
    run = _build_repaired_gold(spark, source_dir, root)
    publish.publish_dashboard_measures(run)
    return publish.measures_report(run.warehouse)


def publish_dashboard_cube(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Publish and return the dashboard's sales cube by month, state and category, including all subtotals."""
    return publish.publish_dashboard_cube(
        Warehouse.empty(spark, root), ExtractMart.open(spark, source_dir)
    )
