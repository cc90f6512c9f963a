"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import HadoopDirectory

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JVM case mapping is sufficient, and loading the ICU tables stalls every new executor for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_JOBS = 9

# IDs dominate table size. Snappy only compresses repeated sequences, so it does not shrink them.
COMPRESSION = "zstd"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If omitted, ``master`` is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that outlives any executor: ``spark.checkpoint.dir``, or else one inside Spark's SQL warehouse."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return configured_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"


def create_scratch_folder(spark: SparkSession) -> HadoopDirectory:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = (
        HadoopDirectory(spark, _get_checkpoint_root(spark))
        / f"tillhouse-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint so that every later read sees the same partitions."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, scratch_dir: HadoopDirectory
) -> DataFrame:
    path = (scratch_dir / "rows").path
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to temporary Parquet files, which, unlike a checkpoint, give accurate size statistics."""
    return _write_and_reload(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_to_parquet``, but read the files back through ``spark`` and delete them on context exit."""
    scratch_dir = create_scratch_folder(spark)
    try:
        yield _write_and_reload(spark, rows, scratch_dir)
    finally:
        scratch_dir.discard()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently. On the first failure, cancel jobs that have not started and re-raise."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures if not future.cancelled()]
