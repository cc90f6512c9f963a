"""Skew-tolerant deduplication for streams in which a row may have many duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.columns import assign, summarize


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row in its first micro-batch, with its count in that batch as ``copies``.

    Requires update output mode. ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an
    aggregation combines them map-side and emits every row updated by the batch. A row is new if it has been seen at
    only one batch timestamp, which Spark preserves when replaying a batch.
    """
    timestamped_df = assign(df, _batch_time="current_timestamp()")
    aggregated_df = summarize(
        timestamped_df,
        *df.columns,
        copies="count(*)",
        _is_new="min(_batch_time) = max(_batch_time)",
    )
    return aggregated_df.filter("_is_new").drop("_is_new")
