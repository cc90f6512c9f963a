"""Joins between a large, possibly skewed table and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import assign, project, summarize
from tillhouse.session import materialize_to_parquet, shuffle_partitions

UNMATCHED_KEY = 0

HOT_KEY_ROWS = 1000
MAX_HOT_KEYS = 256

BROADCAST_BYTES = 64 << 20


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def join_skewed(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of ``rows`` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step relies on the
    join's partitioning. A table that was just deduplicated on the join key breaks the first rule, and a downstream
    aggregation breaks the second. Adding a hash of the key to the condition forces dedicated shuffles for the join.

    There is no broadcast hint: Spark broadcasts ``table`` if it is small enough, and shuffles it otherwise.
    """
    keys = _as_list(on)
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    conditions.append(
        f"hash({', '.join(keys)}) = hash({', '.join(key_aliases.values())})"
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether broadcasting is enabled and a flat table's uncompressed size is at most ``BROADCAST_BYTES``.

    This scans ``table``, so it should be cheap to read. Spark's own estimate uses file sizes, which are unreliable for
    a subset of the columns or rows of a compressed table.
    """
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    string_lengths = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{32 + 8 * len(table.columns)}L", *string_lengths])
    return (
        summarize(table, size=f"coalesce(sum({row_bytes}), 0)").first().size
        <= BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if it passes ``fits_broadcast``."""
    return table.hint("broadcast") if fits_broadcast(table) else table


class KeySet:
    """Semi and anti joins against the ``key`` values of a table that is cheap to read and usually has few keys.

    The key hashes are broadcast as a prefilter, so only rows with a matching hash are shuffled for the exact key
    comparison. If the hashes are too large to broadcast, all rows are shuffled. As in ``join_skewed``, the key must
    have the same type on both sides.
    """

    def __init__(self, table: DataFrame, key: str):
        self._keys, self._key = table.select(key), key
        hashes = project(table, _wanted_hash=f"xxhash64({key})")
        self._hashes = hashes.hint("broadcast") if fits_broadcast(hashes) else None

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            self._hashes, F.expr(f"xxhash64({self._key}) = _wanted_hash"), how
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the ``matching`` rows, without a shuffle."""
        return rows if self._hashes is None else self._sift(rows, "left_semi")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join). Null keys never match."""
        return join_skewed(self.candidates(rows), self._keys, self._key, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (anti join)."""
        unmatched = join_skewed(
            self.candidates(rows), self._keys, self._key, "left_anti"
        )
        return (
            unmatched
            if self._hashes is None
            else self._sift(rows, "left_anti").unionByName(unmatched)
        )


def find_hot_keys(
    key_counts: DataFrame, on: str | Sequence[str], size: str
) -> list[int]:
    """Return the hashes of the top ``MAX_HOT_KEYS`` keys above ``HOT_KEY_ROWS`` rows, given one row count per key."""
    hot_keys = (
        key_counts.filter(f"{size} > {HOT_KEY_ROWS}")
        .orderBy(F.desc(size))
        .limit(MAX_HOT_KEYS)
    )
    return [row[0] for row in hot_keys.select(F.xxhash64(*_as_list(on))).collect()]


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the keys from ``find_hot_keys`` to spread their rows over all partitions.

    AQE splits a partition only once its compressed size is large enough. Salting does not depend on that size or on AQE
    settings: each hot-key row gets a salt from a hash of its contents, and the matching ``table`` row is replicated for
    every salt value.
    """
    keys = _as_list(on)
    if not hot:
        return join_skewed(rows, table, keys, how)
    salt_count_expr = f"IF(xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)}), "
    salt_count_expr += f"{shuffle_partitions(rows.sparkSession)}, 1)"
    salted = rows.selectExpr("*", f"pmod(hash(*), {salt_count_expr}) AS _salt")
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return join_skewed(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_surrogate_key(
    rows: DataFrame, dimension: DataFrame, on: str, key: str
) -> DataFrame:
    """Add the dimension's surrogate ``key`` for the business key ``on``. Null or unknown business keys get 0."""
    joined = join_skewed(rows, dimension.select(on, key), on, "left")
    return assign(joined, **{key: f"coalesce({key}, {UNMATCHED_KEY})"})


def remap_orphans(
    facts: DataFrame, dimension: DataFrame, key: str, fallback: int
) -> DataFrame:
    """Replace each ``key`` missing from the dimension with ``fallback``. Facts that use few keys are not shuffled."""
    referenced_keys = materialize_to_parquet(
        dimension.select(key).join(facts.select(key).distinct(), key, "left_semi")
    )
    joined = join_skewed(
        facts,
        broadcast_if_small(referenced_keys).selectExpr(key, "true AS _known"),
        key,
        "left",
    )
    return assign(joined, **{key: f"IF(_known, {key}, {fallback})"}).drop("_known")


def with_global_aggregates(
    rows: DataFrame, source: DataFrame | None = None, /, **aggregates: str
) -> DataFrame:
    """Add aggregates over the whole of ``source`` (by default ``rows``) to every row, as scalar subqueries."""
    source = rows if source is None else source
    return rows.withColumns(
        {
            name: summarize(source, value=expr).scalar()
            for name, expr in aggregates.items()
        }
    )
