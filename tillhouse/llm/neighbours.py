"""Shared near-duplicate helpers: tiled pairwise comparison within index cells, and connected component labelling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import find_hot_keys, join_salted, join_skewed
from tillhouse.session import materialize_to_parquet

TILE_ROWS = 512
_OUTPUT_BATCH_ROWS = 1 << 14


class Tile(NamedTuple):
    """Two batches of rows from one index cell, to be compared pairwise. They are either the same batch or disjoint."""

    left: pa.RecordBatch
    right: pa.RecordBatch

    @property
    def right_start(self) -> int:
        """The index of the first right row. Row indices span the whole tile, starting with the left rows."""
        return 0 if self.left is self.right else len(self.left)

    def column(self, name: str) -> np.ndarray:
        """Return a column's values for all rows in the tile, in row index order."""
        return np.concatenate(
            [
                self.left[name].to_numpy()[: self.right_start],
                self.right[name].to_numpy(),
            ]
        )

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unique pairs selected by a left-by-right ``mask``, excluding self-pairs."""
        left_idx, right_idx = np.nonzero(mask)
        right_idx = right_idx + self.right_start
        return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]

    def leaders(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return the root node of each row's connected component, treating the given pairs as edges.

        Linking each row to its root gives star graphs with the same connectivity and fewer edges than rows.
        """
        parent = np.arange(self.right_start + len(self.right))
        while (unmerged := parent[left_idx] != parent[right_idx]).any():
            left_idx = parent[left_idx[unmerged]]
            right_idx = parent[right_idx[unmerged]]
            np.minimum.at(
                parent, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return self.column("node")[parent]


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each group of two or more consecutive rows with the same integer ``keys``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        yield from (
            rows.slice(start, end - start)
            for start, end in pairwise(starts)
            if end - start > 1
        )
        pending = [rows.slice(starts[-1])]
    yield from (rows for rows in pending if len(rows) > 1)


def _iter_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tile]:
    for rows in _iter_key_groups(batches, keys):
        low = rows["low"][0].as_py()
        high = rows["high"][0].as_py()
        if low == high:
            yield Tile(rows, rows)
        elif 0 < (split := np.searchsorted(rows["part"].to_numpy(), high)) < len(rows):
            yield Tile(rows.slice(0, split), rows.slice(split))


def compare_in_tiles(
    entries: DataFrame,
    cell_keys: Sequence[str],
    compare: Callable[[Tile], Sequence[np.ndarray] | None],
    output_columns: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply ``compare`` to tiles covering each pair in a cell exactly once, and return its ``output_columns`` as longs.

    A cell is identified by the integer columns ``cell_keys`` and contains each ``node`` at most once. A cell with more
    than ``tile_rows`` rows is hash-partitioned into parts of about that size, and each pair of parts forms a separate
    tile. This bounds memory and spreads skewed cells across the cluster without skipping or materialising any pairs.
    """
    part_counts = summarize(
        entries, *cell_keys, parts=f"CAST(ceil(count(*) / {tile_rows:d}) AS INT)"
    )
    joined = join_skewed(
        entries,
        materialize_to_parquet(part_counts.filter("parts > 1")),
        cell_keys,
        "left",
    ).fillna(1, ["parts"])
    exploded = project(
        joined,
        "*",
        "explode(sequence(0, parts - 1)) AS partner",
        part="pmod(hash(node), parts)",
    )
    tiled = project(
        exploded,
        *entries.columns,
        "part",
        low="least(part, partner)",
        high="greatest(part, partner)",
    )
    tile_keys = [*cell_keys, "low", "high"]

    def to_record_batch(results: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(parts).astype(np.int64) for parts in zip(*results)],
            list(output_columns),
        )

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffer_size = [], 0
        for result in map(compare, _iter_tiles(batches, tile_keys)):
            if result is not None:
                results.append(result)
                buffer_size += len(result[0]) + 1
            if buffer_size >= _OUTPUT_BATCH_ROWS:
                yield to_record_batch(results)
                results, buffer_size = [], 0
        if results:
            yield to_record_batch(results)

    ordered = tiled.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "part", "node"
    )
    return ordered.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in output_columns)
    )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to each (node, first_id, ...) row: the smallest ``first_id`` in its connected component.

    ``edges`` should already be materialised.
    """
    members = materialize_to_parquet(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    components = materialize_to_parquet(
        summarize(members, "component", component_id="min(first_id)", size="count(*)")
    )
    labels = join_salted(
        members, components, "component", find_hot_keys(components, "component", "size")
    )
    labelled = nodes.join(labels.select("node", "component_id"), "node", "left")
    return assign(labelled, component_id="coalesce(component_id, first_id)")
