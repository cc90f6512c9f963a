"""Append incoming review files to the silver reviews table, loading each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.layers.silver import clean_order_reviews
from tillhouse.operators.columns import summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.schemas import ORDER_REVIEWS
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import (
    read_small_file_records,
    validate_records,
    with_fields,
)
from tillhouse.sources.tables import to_storage_schema
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import FILE_TRACKING_OPTIONS, start_stream

SILVER_REVIEWS_TABLE = "silver.order_reviews"
MALFORMED_RECORDS_TABLE = "quarantine.review_deliveries"


def append_review_files(warehouse: Warehouse, landing_path: str) -> None:
    """Clean and append the files in ``landing_path`` (a directory or directory glob), skipping names already loaded.

    The streaming checkpoint tracks file names across runs. It is scoped to the table's last full load, because a new
    full load drops the appended rows; the next call then reloads all files.
    """
    spark = warehouse.spark

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = with_fields(batch_df)
        # The stream skips file names seen in earlier batches, but does not deduplicate across directories within a batch.
        unique_files = summarize(records, "file_name", file_path="min(file_path)")
        deduplicated = join_skewed(
            records, unique_files, ["file_name", "file_path"], "left_semi"
        )
        accepted, rejected = validate_records(deduplicated, ORDER_REVIEWS)
        cleaned = clean_order_reviews(
            accepted.withColumnRenamed("file_name", "source_file")
        )
        reviews = to_storage_schema(SILVER_REVIEWS_TABLE, cleaned)
        write_quarantine = warehouse.append if batch_id else warehouse.replace
        run_concurrently(
            spark,
            [
                lambda: warehouse.append(SILVER_REVIEWS_TABLE, reviews, batch=batch_id),
                lambda: write_quarantine(
                    MALFORMED_RECORDS_TABLE, rejected, batch=batch_id
                ),
            ],
        )

    full_load_version = warehouse.version(SILVER_REVIEWS_TABLE).replaced_in
    if not full_load_version:
        raise LookupError(
            f"Load {SILVER_REVIEWS_TABLE} before appending deliveries to it."
        )
    stream_df = read_small_file_records(
        spark.readStream.options(fileNameOnly="true", **FILE_TRACKING_OPTIONS),
        landing_path,
    )
    start_stream(
        warehouse, f"review_files_{full_load_version}", stream_df, append_batch
    ).awaitTermination()
