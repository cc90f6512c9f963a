"""Deterministic deduplication: rows are chosen by value, regardless of input order and partitioning.

These operators use aggregations rather than windows. Partial aggregation runs in every task, so even a heavily skewed
key reaches the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import broadcast_if_small, fits_broadcast, join_skewed
from tillhouse.operators.screening import any_null
from tillhouse.session import materialize, materialize_to_parquet


def _deduplicate(
    rows: DataFrame, keys: Sequence[str], first_by: Sequence[str], agg_function: str
) -> DataFrame:
    columns = rows.columns
    order_columns = [
        *first_by,
        *(column for column in columns if column not in (*keys, *first_by)),
    ]
    if not order_columns:
        return rows.distinct()
    deduplicated = summarize(
        rows, *keys, _chosen=f"{agg_function}(struct({', '.join(order_columns)}))"
    )
    return deduplicated.selectExpr(
        *(column if column in keys else f"_chosen.{column}" for column in columns)
    )


def keep_max_per_key(
    rows: DataFrame, keys: Sequence[str], first_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row per key, comparing ``first_by``, then the other columns left to right. Nulls sort lowest."""
    return _deduplicate(rows, keys, first_by, "max")


def keep_min_per_key(
    rows: DataFrame, keys: Sequence[str], first_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the minimum row per key, using the same ordering as ``keep_max_per_key``."""
    return _deduplicate(rows, keys, first_by, "min")


def one_row_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Enforce ``keys`` as a primary key: drop rows with a null key column and keep the maximum row per key."""
    return keep_max_per_key(rows.filter(f"NOT {any_null(*keys)}"), keys)


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return project(rows, "*", _key_hash=f"xxhash64({', '.join(keys)})")


def _find_candidate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of null or duplicate keys, shuffling only hashes. Collisions may add false positives."""
    hash_weights = summarize(
        _with_key_hash(rows, keys),
        "_key_hash",
        weight=f"sum(IF({any_null(*keys)}, 2, 1))",
    )
    return materialize_to_parquet(hash_weights.filter("weight > 1").drop("weight"))


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a null or duplicate key. Hash collisions may add false positives."""
    candidate_hashes = broadcast_if_small(_find_candidate_hashes(rows, keys))
    return join_skewed(
        _with_key_hash(rows, keys), candidate_hashes, "_key_hash", "left_semi"
    ).drop("_key_hash")


def one_row_per_key_in_place(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``one_row_per_key``, shuffling only the duplicate candidates if their hashes can be broadcast.

    ``rows`` is scanned three times, so it should be read directly from files.
    """
    non_null_rows = rows.filter(f"NOT {any_null(*keys)}")
    candidate_hashes = _find_candidate_hashes(non_null_rows, keys)
    if not fits_broadcast(candidate_hashes):
        return one_row_per_key(rows, keys)
    unique_rows, candidate_rows = (
        _with_key_hash(non_null_rows, keys)
        .join(candidate_hashes.hint("broadcast"), "_key_hash", how)
        .drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(one_row_per_key(candidate_rows, keys))


def get_rejected_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows ``one_row_per_key`` drops, with the ``copies`` dropped and a ``reject_reason``."""
    candidate_counts = materialize(
        summarize(
            find_duplicate_candidates(rows, keys), *rows.columns, copies="count(*)"
        )
    )
    retained = assign(one_row_per_key(candidate_counts, keys), copies="-1")
    rejected = summarize(
        candidate_counts.unionByName(retained), *rows.columns, copies="sum(copies)"
    ).filter("copies > 0")
    return assign(
        rejected, reject_reason=f"IF({any_null(*keys)}, 'null_key', 'repeated_key')"
    )
