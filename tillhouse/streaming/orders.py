"""Streaming hourly order counts and order status tracking."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import truncate_to_hour
from tillhouse.functions.text import standardized
from tillhouse.incremental.orders import UPDATE_SORT_KEY
from tillhouse.incremental.upsert import validate_updates
from tillhouse.layers.bronze import parse_fields
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.dedup import keep_max_per_key
from tillhouse.operators.joins import with_global_aggregates
from tillhouse.schemas import ORDER_UPDATES, ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dedup import deduplicate_stream
from tillhouse.streaming.runner import Inbox, start_stream

HOURLY_ORDERS_TABLE = "live.hourly_orders"
STATUS_CHANGES_TABLE = "live.order_status_changes"

FINAL_STATUSES = ("delivered", "canceled")


def _update_hourly_counts(
    warehouse: Warehouse, new_orders: DataFrame, batch: int
) -> None:
    counts = project(new_orders, "window_start", total_orders="1L")
    if warehouse.exists(HOURLY_ORDERS_TABLE):
        counts = counts.unionByName(
            warehouse.read(HOURLY_ORDERS_TABLE).drop("window_end")
        )
    window_columns = ("window_start", "window_start + INTERVAL 1 HOUR AS window_end")
    warehouse.replace(
        HOURLY_ORDERS_TABLE,
        summarize(counts, *window_columns, total_orders="sum(total_orders)"),
        batch=batch,
    )


def count_hourly_orders(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts distinct orders per purchase hour. The table grows by under 9,000 rows a year."""
    orders = parse_fields(inbox.read(warehouse, "hourly_orders", ORDERS, every), ORDERS)
    order_hours = project(
        orders, "order_id", window_start=truncate_to_hour("order_purchase_timestamp")
    ).dropna()

    def write_batch(new_orders: DataFrame, batch: int) -> None:
        if not warehouse.has_batch(HOURLY_ORDERS_TABLE, batch):
            _update_hourly_counts(warehouse, new_orders, batch)

    return start_stream(
        warehouse,
        "hourly_orders",
        deduplicate_stream(order_hours),
        write_batch,
        "update",
        every,
    )


def _read_latest_statuses(warehouse: Warehouse) -> DataFrame:
    return keep_max_per_key(
        warehouse.read(STATUS_CHANGES_TABLE), ["order_id"], first_by=["batch"]
    )


def _upsert_statuses(warehouse: Warehouse, changed: DataFrame, batch: int) -> None:
    """Append changed statuses, and compact the table once appended rows outnumber those in its oldest partition.

    The cost of compaction is amortized over the appended rows, so total writes stay proportional to the input size.
    """
    warehouse.append(
        STATUS_CHANGES_TABLE, assign(changed, batch=f"{batch:d}L"), "batch", batch
    )
    partition_sizes = summarize(
        warehouse.read(STATUS_CHANGES_TABLE), "batch", size="count(*)"
    )
    if (
        summarize(partition_sizes, outgrown="sum(size) > 2 * min_by(size, batch)")
        .first()
        .outgrown
    ):
        warehouse.replace(
            STATUS_CHANGES_TABLE,
            assign(_read_latest_statuses(warehouse), batch=f"{batch:d}L"),
            "batch",
            batch,
        )


def track_order_status(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Track each order's latest status from out-of-order updates. Read the result with ``read_order_statuses``."""
    raw_updates = inbox.read(warehouse, "order_status", ORDER_UPDATES, every)
    valid_updates = validate_updates(raw_updates, ORDER_UPDATES, "order_id").accepted
    statuses = project(
        summarize(
            valid_updates,
            "order_id",
            latest=f"max({UPDATE_SORT_KEY})",
            first_changed_at="min(changed_at)",
        ),
        "order_id",
        order_status=standardized("latest.order_status"),
        first_changed_at="first_changed_at",
        last_changed_at="latest.changed_at",
    )
    return start_stream(
        warehouse,
        "order_status",
        statuses,
        partial(_upsert_statuses, warehouse),
        "update",
        every,
    )


def read_order_statuses(
    warehouse: Warehouse, stalled_after_days: int = 14
) -> DataFrame:
    """Return the latest statuses, flagging open orders with no update for more than ``stalled_after_days`` days.

    Inactivity is measured against the feed's latest event time. The flag is computed at read time because an order
    can become stalled without appearing in any new batch.
    """
    statuses = with_global_aggregates(
        _read_latest_statuses(warehouse), feed_time="max(last_changed_at)"
    )
    is_open = f"coalesce(order_status NOT IN {FINAL_STATUSES}, true)"
    is_inactive = f"last_changed_at < feed_time - INTERVAL {stalled_after_days:d} DAYS"
    columns = ("order_id", "order_status", "first_changed_at", "last_changed_at")
    return project(statuses, *columns, is_stalled=f"{is_open} AND {is_inactive}")
