"""Streaming daily sales metrics from incoming order lines.

A resent line can replace an earlier one, which a streaming aggregation cannot retract. Processed lines are therefore
stored in an append-only table, and each batch applies its deltas to the stored metrics. The lines and order dates are
hash-partitioned by order ID, so a batch reads only the partitions that contain its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import month_key
from tillhouse.functions.numbers import money, safe_divide, total
from tillhouse.incremental.upsert import (
    HashPartitioner,
    filter_partitions,
    get_partition_values,
)
from tillhouse.layers.bronze import parse_fields
from tillhouse.layers.facts import SALE_ITEM_REJECT_RULES, SALE_ORDER_REJECT_RULES
from tillhouse.layers.silver import clean_order_items
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.screening import filter_valid_rows
from tillhouse.schemas import ORDER_ITEMS
from tillhouse.session import staged
from tillhouse.sources.tables import MONTH_COLUMN
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import Inbox, start_stream

DAILY_SALES_TABLE = "live.daily_sales"
SEEN_LINES_TABLE = "live.seen_order_lines"
ORDER_DATES_TABLE = "live.order_dates"


def compute_sales_deltas(seen_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the per-order deltas in line count, order count and revenue caused by ``new_lines``.

    ``seen_lines`` must include all previously processed lines for the affected orders.
    """
    all_lines = assign(seen_lines, is_new="false").unionByName(
        assign(new_lines, is_new="true")
    )
    line_versions = summarize(
        all_lines,
        "purchase_date",
        *ORDER_ITEMS.key,
        earlier="max(IF(is_new, NULL, line))",
        later="max(line)",
    )
    signed_lines = line_versions.selectExpr(
        "purchase_date", "order_id", "stack(2, -1, earlier, 1, later) AS (sign, line)"
    )
    sales = filter_valid_rows(
        clean_order_items(signed_lines.selectExpr("*", "line.*")),
        SALE_ITEM_REJECT_RULES,
    )
    return summarize(
        sales,
        "purchase_date",
        "order_id",
        line_count="sum(sign)",
        total_orders="int(bool_or(sign = 1)) - int(bool_or(sign = -1))",
        total_revenue=money("sum(sign * price)"),
    ).drop("order_id")


def _update_figures(warehouse: Warehouse, new_lines: DataFrame, batch: int) -> None:
    seen_lines = new_lines.filter("false")
    if warehouse.exists(SEEN_LINES_TABLE):
        same_month_lines = filter_partitions(
            warehouse.read(SEEN_LINES_TABLE),
            MONTH_COLUMN,
            get_partition_values(new_lines, MONTH_COLUMN),
        )
        seen_lines = HashPartitioner.of(
            warehouse, SEEN_LINES_TABLE, "order_id"
        ).look_up(same_month_lines, new_lines)
    deltas = compute_sales_deltas(seen_lines, new_lines)
    if warehouse.exists(DAILY_SALES_TABLE):
        deltas = deltas.unionByName(
            warehouse.read(DAILY_SALES_TABLE).drop("avg_order_value")
        )
    daily_totals = summarize(
        deltas,
        "purchase_date",
        line_count="sum(line_count)",
        total_orders="sum(total_orders)",
        total_revenue=total("total_revenue"),
    )
    daily_sales = assign(
        daily_totals.filter("line_count > 0"),
        avg_order_value=safe_divide("total_revenue", "total_orders"),
    )
    warehouse.replace(DAILY_SALES_TABLE, daily_sales, batch=batch)


def _index_order_dates(warehouse: Warehouse) -> HashPartitioner:
    """Build the purchase date lookup table once per version of ``silver.orders`` and return its hash partitioner."""
    partitioner = HashPartitioner.of(warehouse, ORDER_DATES_TABLE, "order_id")
    version = warehouse.version("silver.orders").number
    if not warehouse.has_batch(ORDER_DATES_TABLE, version):
        order_dates = project(
            filter_valid_rows(warehouse.read("silver.orders"), SALE_ORDER_REJECT_RULES),
            "order_id",
            "CAST(order_purchase_timestamp AS date) AS purchase_date",
            f"{month_key('order_purchase_timestamp')} AS {MONTH_COLUMN}",
        )
        warehouse.replace(
            ORDER_DATES_TABLE,
            partitioner.assign(order_dates),
            partitioner.column,
            batch=version,
        )
    return partitioner


def track_daily_sales(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains line count, order count, revenue and average order value per purchase date.

    Purchase dates come from a snapshot of ``silver.orders`` taken at stream startup and are assumed not to change.
    """
    partitioner = _index_order_dates(warehouse)
    items = parse_fields(
        inbox.read(warehouse, "daily_sales", ORDER_ITEMS, every), ORDER_ITEMS
    ).dropna(subset=ORDER_ITEMS.key)
    lines = project(
        items, *ORDER_ITEMS.key, line=f"struct({', '.join(ORDER_ITEMS.columns[2:])})"
    )

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        deduplicated_lines = summarize(batch_df, *ORDER_ITEMS.key, line="max(line)")
        dated_lines = join_skewed(
            deduplicated_lines,
            partitioner.look_up(warehouse.read(ORDER_DATES_TABLE), batch_df),
            "order_id",
        )
        with staged(warehouse.spark, dated_lines) as new_lines:
            # Update the metrics before marking the lines as seen, or a retry after a failure would compute zero deltas.
            if not warehouse.has_batch(DAILY_SALES_TABLE, batch):
                _update_figures(warehouse, new_lines, batch)
            warehouse.append(SEEN_LINES_TABLE, new_lines, partitioner.column, batch)

    return start_stream(warehouse, "daily_sales", lines, write_batch, every=every)
