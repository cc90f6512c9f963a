"""Key-based upserts and change feed validation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.layers.bronze import raw_record_struct, parse_fields
from tillhouse.operators.columns import assign, summarize
from tillhouse.operators.joins import KeySet, join_skewed, with_global_aggregates
from tillhouse.operators.screening import ValidationResult, any_null, validate_rows
from tillhouse.schemas import Source
from tillhouse.session import shuffle_partitions
from tillhouse.sources.warehouse import Warehouse


def validate_updates(raw_df: DataFrame, source: Source, key: str) -> ValidationResult:
    """Parse a change feed and reject updates with a null ``key`` or ``changed_at``."""
    updates = parse_fields(raw_df, source, raw_record=raw_record_struct(source))
    accepted, rejected = validate_rows(
        updates,
        {"null_key": any_null(key), "missing_change_time": any_null("changed_at")},
    )
    return ValidationResult(
        accepted.drop("raw_record"), rejected.selectExpr("raw_record", "reject_reason")
    )


def quarantine_updates(
    warehouse: Warehouse, raw_df: DataFrame, source: Source, key: str
) -> None:
    """Append a batch's distinct rejected updates to the feed's quarantine table, with their counts in ``copies``.

    Rows are tagged with a checksum of the whole batch, so replays are idempotent while the same row in a different
    batch is still recorded.
    """
    table = f"quarantine.{source.name}"
    rejected = validate_updates(raw_df, source, key).rejected
    reject_counts = summarize(
        rejected, "raw_record", "reject_reason", copies="count(*)"
    )
    new_rejects = with_global_aggregates(
        reject_counts,
        raw_df,
        batch_checksum="sum(CAST(xxhash64(to_json(struct(*))) AS decimal(20,0)))",
    )
    if warehouse.exists(table):
        new_rejects = new_rejects.join(
            warehouse.read(table), ["batch_checksum", "raw_record"], "left_anti"
        )
    warehouse.append(table, new_rejects)


class HashPartitioner(NamedTuple):
    """Hash partitioning on ``key``, so that a batch's keys can be used for partition pruning.

    The bucket ``count`` is encoded in the partition column name, which persists it with the table.
    """

    key: str
    count: int

    @classmethod
    def of(cls, warehouse: Warehouse, table: str, key: str) -> HashPartitioner:
        """Return the table's partitioner. For a new table, the bucket count is the session's shuffle partition count."""
        partition_column = warehouse.version(table).partition_by
        return cls(
            key,
            (
                int(partition_column.rpartition("_")[2])
                if partition_column
                else shuffle_partitions(warehouse.spark)
            ),
        )

    @property
    def column(self) -> str:
        return f"bucket_of_{self.count}"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the partition column."""
        return assign(
            rows,
            **{self.column: f"CAST(pmod(xxhash64({self.key}), {self.count:d}) AS int)"},
        )

    def look_up(self, table_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the rows of ``table_df`` that match ``keys``, scanning only their buckets."""
        pruned_df = filter_partitions(
            table_df, self.column, get_partition_values(self.assign(keys), self.column)
        )
        return join_skewed(
            pruned_df, keys.select(self.key).distinct(), self.key, "left_semi"
        )


def get_partition_values(rows: DataFrame, column: str) -> list[int]:
    """Collect the distinct values of a partition column, such as a month. There is one per partition directory."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def filter_partitions(
    rows: DataFrame, column: str, partitions: Sequence[int]
) -> DataFrame:
    """Filter to the given partitions, using a literal predicate so Spark can prune the rest."""
    return rows.filter(
        f"{column} IN ({', '.join(map(str, partitions))})" if partitions else "false"
    )


def upsert(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    key: str,
    replaced_keys: DataFrame | None = None,
) -> None:
    """Atomically replace the table's rows for a set of keys with ``rows``.

    The keys default to those in ``rows``; pass ``replaced_keys`` if some keys have all their rows deleted. For a
    partitioned table, only partitions containing replaced rows are rewritten. They are found by scanning the stored
    keys, unless ``replaced_keys`` includes the partition column. Both DataFrames are read more than once, so they
    should be staged.
    """
    target_df = warehouse.read(table)
    partition_column = warehouse.version(table).partition_by
    keys = rows.select(key) if replaced_keys is None else replaced_keys
    key_set = KeySet(keys, key)

    def merge_rows(existing_df: DataFrame) -> DataFrame:
        return key_set.others(existing_df).unionByName(rows, allowMissingColumns=True)

    if partition_column is None:
        warehouse.replace(table, merge_rows(target_df))
        return
    affected_partitions = get_partition_values(
        keys if partition_column in keys.columns else key_set.matching(target_df),
        partition_column,
    )
    if affected_partitions or not rows.isEmpty():
        warehouse.replace_partitions(
            table,
            merge_rows(
                filter_partitions(target_df, partition_column, affected_partitions)
            ),
            affected_partitions,
        )
