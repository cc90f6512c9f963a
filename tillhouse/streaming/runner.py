"""Helpers for reading file streams and writing micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.operators.screening import ValidationResult
from tillhouse.schemas import Source
from tillhouse.session import staged
from tillhouse.sources.csv_files import (
    read_small_file_records,
    validate_records,
    with_fields,
)
from tillhouse.sources.warehouse import Warehouse

# By default, the file source ignores files more than a week older than the newest file.
FILE_TRACKING_OPTIONS = {"maxFileAge": "36500d"}

# Limits the micro-batch size when processing a backlog.
BYTES_PER_BATCH = 4 * 2**30

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Inbox:
    """A landing directory for one source's incoming files. Files must be added atomically."""

    folder: str
    file_format: Literal["parquet", "csv"] = "parquet"
    files_per_batch: int | None = None

    def read(
        self, warehouse: Warehouse, stream_name: str, source: Source, every: str | None
    ) -> DataFrame:
        """Return the streaming input for ``stream_name``, with the source's columns as strings.

        A streaming query has only one sink, so CSV input starts a second query with the same trigger interval to
        append malformed records to ``quarantine.<stream_name>_<source>``.
        """
        spark = warehouse.spark
        quarantine_name = f"{stream_name}_{source.name}"
        if self.file_format == "parquet":
            return self._reader(spark).schema(source.text_schema).parquet(self.folder)

        def write_quarantine_batch(batch_df: DataFrame, batch: int) -> None:
            warehouse.append(f"quarantine.{quarantine_name}", batch_df, batch=batch)

        quarantine_query = start_stream(
            warehouse,
            quarantine_name,
            self._records(spark, source).rejected,
            write_quarantine_batch,
            every=every,
        )
        if every is None:
            quarantine_query.awaitTermination()
        return self._records(spark, source).accepted.drop("file_name")

    def _records(self, spark: SparkSession, source: Source) -> ValidationResult:
        return validate_records(
            with_fields(read_small_file_records(self._reader(spark), self.folder)),
            source,
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if self.files_per_batch:
            return spark.readStream.options(
                **FILE_TRACKING_OPTIONS, maxFilesPerTrigger=self.files_per_batch
            )
        return spark.readStream.options(
            **FILE_TRACKING_OPTIONS, maxBytesPerTrigger=BYTES_PER_BATCH
        )


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any state store configs the session has not set, so a query can copy them on startup."""
    with _STREAM_START_LOCK:
        missing_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: Literal["append", "update"] = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch of ``stream_df`` and its batch ID.

    ``write_batch`` must be idempotent because the last batch may be replayed. ``every`` is the trigger interval, such
    as '1 minute'; if omitted, the query processes all available data and stops. The checkpoint is stored in the
    warehouse. Each batch is staged first, so state is updated only once even if ``write_batch`` reads it repeatedly.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with staged(warehouse.spark, batch_df) as staged_df:
            write_batch(staged_df, batch)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", (warehouse.root / "_streams" / stream_name).path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _apply_state_store_settings(stream_df.sparkSession):
        return writer.start()
