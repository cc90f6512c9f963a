"""Ingestion of review files: many small CSV files with multiline comments and some malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.schemas import ORDER_REVIEWS
from tillhouse.session import run_concurrently, staged
from tillhouse.sources.csv_files import (
    read_small_file_records,
    validate_records,
    with_fields,
)
from tillhouse.sources.warehouse import Warehouse


def stage_review_files(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Overwrite ``staging.review_files`` from ``input_dir``, quarantine malformed records and return the staged table."""
    spark = warehouse.spark
    with staged(spark, read_small_file_records(spark.read, input_dir)) as records_df:
        accepted_df, rejected_df = validate_records(
            with_fields(records_df), ORDER_REVIEWS
        )
        write_jobs = [
            lambda: warehouse.replace("staging.review_files", accepted_df),
            lambda: warehouse.replace("quarantine.review_files", rejected_df),
        ]
        run_concurrently(spark, write_jobs)
    return warehouse.read("staging.review_files")
