"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import HadoopDirectory
from tillhouse.llm.batches import select_id_and_text
from tillhouse.operators.columns import project, summarize
from tillhouse.operators.joins import find_hot_keys, join_salted
from tillhouse.session import materialize_to_parquet, shuffle_partitions

# Space, tab, line feed, vertical tab, form feed and carriage return.
IGNORED_CODE_POINTS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_NORMALIZED_TEXT_SQL = reduce(
    lambda expr, code: f"replace({expr}, char({code}), '')", IGNORED_CODE_POINTS, "text"
)
_LAYOUT_FILE = "_layout.json"


class DigestIndex:
    """Maps the SHA-256 digest of every text seen so far to the id of the document kept for it.

    The index is a Parquet table at ``path``, bucketed and sorted by digest, and persists across sessions. Each batch
    is repartitioned to match the buckets and sort-merge joined, so the index itself is never shuffled or rewritten.
    ``buckets`` is fixed when the index is created and defaults to the session's number of shuffle partitions.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        index_dir = HadoopDirectory(spark, path)
        if not index_dir.has(_LAYOUT_FILE):
            index_dir.write_json(
                _LAYOUT_FILE, {"buckets": buckets or shuffle_partitions(spark)}
            )
        self.buckets = index_dir.read_json(_LAYOUT_FILE)["buckets"]
        self._spark = spark
        location = index_dir.address().replace("\\", "\\\\").replace("'", "\\'")
        self._table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}_{self.buckets}"
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets:d} BUCKETS LOCATION '{location}'"""
        )
        spark.catalog.refreshTable(self._table)

    def entries(self) -> DataFrame:
        """Return one (digest, keep_id) row per distinct text."""
        return self._spark.table(self._table)

    def merge(self, groups: DataFrame, how: str) -> DataFrame:
        """Join ``groups``, which has one row per ``digest``, to the index with a bucketed sort-merge join."""
        return groups.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Deduplicate a batch of (doc_id, text) rows and append its new digests to the index.

        Returns (doc_id, keep_id, group_size, kept, text_sha256). Texts are duplicates if they are identical after
        removing ``IGNORED_CODE_POINTS``. An already indexed text retains its ``keep_id``. For a new text, the longest
        document in code points is kept, with ties broken by smallest id, nulls last. ``group_size`` counts the text's
        rows in this batch. The operation is idempotent, so a batch can safely be retried after a failure.

        Null, empty and blank texts are all equal. Texts are hashed without truncation, and only digests are shuffled.
        Each input row produces one output row, and duplicate rows get the same result. Empty input returns no rows.
        """
        digests = materialize_to_parquet(
            project(
                select_id_and_text(documents),
                "doc_id",
                digest=f"unhex(sha2({_NORMALIZED_TEXT_SQL}, 256))",
                size="length(text)",
            )
        )
        keep_id_sql = "min(struct(-size, doc_id IS NULL, doc_id)).doc_id"
        groups = materialize_to_parquet(
            summarize(digests, "digest", keep_id=keep_id_sql, group_size="count(*)")
        )
        self.merge(groups.select("digest", "keep_id"), "left_anti").write.insertInto(
            self._table
        )

        indexed_groups = self.merge(groups.select("digest", "group_size"), "inner")
        joined = join_salted(
            digests,
            indexed_groups,
            "digest",
            find_hot_keys(groups, "digest", "group_size"),
        )
        return project(
            joined,
            "doc_id",
            "keep_id",
            "group_size",
            kept="doc_id <=> keep_id",
            text_sha256="lower(hex(digest))",
        )
