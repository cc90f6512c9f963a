"""Storage conventions for the declared silver and gold tables: schema, load timestamp and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_key, date_key_to_month_key
from tillhouse.operators.columns import conform_to_schema
from tillhouse.schemas import TABLE_SCHEMAS, TIME
from tillhouse.sources.warehouse import Counts, Warehouse

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"
CUSTOMER_TIMESTAMP_COLUMN = "dwh_start_date"

# Provenance columns identify the update or source file a row came from. They are null for rows from a full load.
_UPDATE_FIELDS = ", ".join(
    f"{name}: {dtype}"
    for name, dtype in TABLE_SCHEMAS["silver.orders"].items()
    if name != "order_id"
)
PROVENANCE_COLUMNS = {
    "silver.orders": {
        "changed_at": TIME,
        "last_update": f"struct<changed_at: {TIME}, {_UPDATE_FIELDS}>",
    },
    "silver.order_reviews": {"source_file": "string"},
}

# These tables are partitioned by month so that updates and date range queries can prune partitions.
MONTH_COLUMN = "purchase_month"
MONTH_EXPRS = {
    "silver.orders": month_key("order_purchase_timestamp"),
    "gold.fact_sales": date_key_to_month_key("order_purchase_time_key"),
    "gold.fact_order_header": date_key_to_month_key("purchase_time_key"),
    "gold.fact_geolocation": date_key_to_month_key("order_purchase_time_key"),
    "gold.fact_order_reviews": date_key_to_month_key("review_creation_time_key"),
}
PARTITION_BY = dict.fromkeys(MONTH_EXPRS, MONTH_COLUMN) | {
    "gold.fact_order_reviews": "review_month"
}


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_storage_schema(
    table: str, df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Conform ``df`` to the table's schema and add its provenance, load timestamp and partition columns."""
    extra_columns = {
        column: column if column in df.columns else f"CAST(NULL AS {dtype})"
        for column, dtype in PROVENANCE_COLUMNS.get(table, {}).items()
    }
    timestamp_column = (
        CUSTOMER_TIMESTAMP_COLUMN
        if table == "gold.dim_customer"
        else LOAD_TIMESTAMP_COLUMN
    )
    extra_columns[timestamp_column] = f"TIMESTAMP_NTZ '{loaded_at or utc_now()}'"
    if table in MONTH_EXPRS:
        extra_columns[PARTITION_BY[table]] = MONTH_EXPRS[table]
    return conform_to_schema(df, TABLE_SCHEMAS[table], **extra_columns)


def store_table(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    loaded_at: datetime | None = None,
    counters: Mapping[str, str] | None = None,
) -> Counts:
    """Overwrite a declared silver or gold table."""
    return warehouse.replace(
        table,
        to_storage_schema(table, df, loaded_at),
        PARTITION_BY.get(table),
        counters=counters,
    )
