"""Streaming ingestion of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.layers.bronze import raw_record_struct, parse_fields
from tillhouse.layers.silver import clean_order_payments
from tillhouse.operators.columns import assign
from tillhouse.operators.screening import any_null, validate_rows
from tillhouse.schemas import ORDER_PAYMENTS
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse, quarantine_of
from tillhouse.streaming.dedup import deduplicate_stream
from tillhouse.streaming.runner import Inbox, start_stream

STREAM_NAME = "payments"
PAYMENTS_TABLE = "live.payments"


def ingest_payments(
    warehouse: Warehouse, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Start a stream that cleans and appends payments, dropping duplicates no matter how late they arrive.

    Payments with a null key are quarantined, with their per-batch occurrence count in ``copies``.
    """
    has_null_key = any_null(*ORDER_PAYMENTS.key)
    raw_payments = inbox.read(warehouse, STREAM_NAME, ORDER_PAYMENTS, every)
    cleaned_payments = assign(
        clean_order_payments(
            parse_fields(
                raw_payments,
                ORDER_PAYMENTS,
                raw_record=raw_record_struct(ORDER_PAYMENTS),
            )
        ),
        raw_record=f"IF({has_null_key}, raw_record, NULL)",
        arrived_at=f"IF({has_null_key}, current_timestamp(), NULL)",
    )

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        accepted, rejected = validate_rows(batch_df, {"null_key": has_null_key})
        append_tasks = [
            lambda: warehouse.append(
                PAYMENTS_TABLE, accepted.select(ORDER_PAYMENTS.columns), batch=batch
            ),
            lambda: warehouse.append(
                quarantine_of(PAYMENTS_TABLE), rejected, batch=batch
            ),
        ]
        run_concurrently(warehouse.spark, append_tasks)

    return start_stream(
        warehouse,
        STREAM_NAME,
        deduplicate_stream(cleaned_payments),
        write_batch,
        "update",
        every,
    )
