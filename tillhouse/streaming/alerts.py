"""Alerts for bad reviews submitted shortly after a delivery.

A stream-stream join would send all duplicates of a row, and all rows for a hot order key, to one state store. Instead,
the streams are unioned and deduplicated, and each micro-batch is matched against previously stored events with a batch
join, which Spark can split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import days_between, month_key
from tillhouse.incremental.upsert import filter_partitions, get_partition_values
from tillhouse.layers.bronze import parse_fields
from tillhouse.layers.silver import clean_order_reviews
from tillhouse.operators.columns import assign, project, summarize, union_all
from tillhouse.operators.joins import find_hot_keys, join_salted
from tillhouse.schemas import ORDER_REVIEWS, ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dedup import deduplicate_stream
from tillhouse.streaming.runner import Inbox, start_stream

STREAM_NAME = "bad_review_alerts"
EVENTS_TABLE = "live.bad_review_events"
ALERTS_TABLE = "live.bad_review_alerts"

BAD_SCORES = (1, 2)
ALERT_DAYS = 7

_MONTH_COLUMN = "event_month"
_PERIOD_EXPR = f"floor(unix_date(CAST(happened_at AS date)) / {ALERT_DAYS})"
_WINDOW = f"INTERVAL {ALERT_DAYS} DAYS"


def build_alert_events(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Union cleaned bad reviews with deliveries from parsed orders, keeping only the columns needed for alerts."""
    bad_reviews_df = reviews.filter(f"review_score IN {BAD_SCORES}")
    review_events_df = project(
        bad_reviews_df,
        "order_id",
        "review_id",
        "review_score",
        happened_at="review_answer_timestamp",
    )
    days_late = days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    delivery_events_df = project(
        orders,
        "order_id",
        happened_at="order_delivered_customer_date",
        days_late=days_late,
    )
    return union_all([review_events_df, delivery_events_df]).filter(
        "order_id IS NOT NULL AND happened_at IS NOT NULL"
    )


def find_new_alerts(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each bad review to its order's deliveries in the preceding week, where at least one event is in ``new_df``.

    The join key includes a weekly bucket, and hot (order, week) keys are salted to spread their reviews across tasks.
    """
    events_df = union_all(
        [assign(new_df, is_new="true"), assign(history_df, is_new="false")]
    )
    reviews_df = project(
        events_df.filter("review_score IS NOT NULL"),
        *(
            "review_id",
            "order_id",
            "review_score",
            "happened_at AS answered_at",
            "is_new AS is_new_review",
        ),
        period=f"explode(array({_PERIOD_EXPR} - 1, {_PERIOD_EXPR}))",
    )
    delivery_events_df = events_df.filter("review_score IS NULL")
    deliveries_df = project(
        delivery_events_df,
        "order_id",
        "days_late",
        "is_new",
        delivered_at="happened_at",
        period=_PERIOD_EXPR,
    )
    join_keys = ["order_id", "period"]
    joined_df = join_salted(
        reviews_df,
        deliveries_df,
        join_keys,
        find_hot_keys(
            summarize(reviews_df, *join_keys, size="count(*)"), join_keys, "size"
        ),
    )
    alerts_df = joined_df.filter(
        f"(is_new OR is_new_review) AND answered_at BETWEEN delivered_at AND delivered_at + {_WINDOW}"
    )
    return alerts_df.select(
        "review_id",
        "order_id",
        "review_score",
        "delivered_at",
        "answered_at",
        "days_late",
    )


def _read_earlier_events(warehouse: Warehouse, new_df: DataFrame) -> DataFrame:
    """Read stored events from the month partitions within a week of any new event."""
    if not warehouse.exists(EVENTS_TABLE):
        return new_df.filter("false")
    month_bounds = ", ".join(
        month_key(f"happened_at {sign} {_WINDOW}") for sign in "-+"
    )
    months = get_partition_values(
        project(new_df, **{_MONTH_COLUMN: f"explode(array({month_bounds}))"}),
        _MONTH_COLUMN,
    )
    return filter_partitions(warehouse.read(EVENTS_TABLE), _MONTH_COLUMN, months)


def alert_on_bad_reviews(
    warehouse: Warehouse, reviews: Inbox, orders: Inbox, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends an alert once both a bad review and its delivery have arrived, in either order."""
    events_df = build_alert_events(
        clean_order_reviews(reviews.read(warehouse, STREAM_NAME, ORDER_REVIEWS, every)),
        parse_fields(orders.read(warehouse, STREAM_NAME, ORDERS, every), ORDERS),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit alerts before events so that a retry cannot match this batch against its own stored events.
        warehouse.append(
            ALERTS_TABLE,
            find_new_alerts(batch_df, _read_earlier_events(warehouse, batch_df)),
            batch=batch_id,
        )
        warehouse.append(
            EVENTS_TABLE,
            assign(batch_df, **{_MONTH_COLUMN: month_key("happened_at")}),
            _MONTH_COLUMN,
            batch_id,
        )

    return start_stream(
        warehouse,
        STREAM_NAME,
        deduplicate_stream(events_df),
        write_batch,
        "update",
        every,
    )
