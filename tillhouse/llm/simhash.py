"""Detect near-duplicate texts using SimHash (Charikar, 2002) and a pivot distance table.

The Hamming distances from each fingerprint to 32 fixed pivots are computed once. By the triangle inequality, the
difference between two fingerprints' distances to any pivot is a lower bound on their distance from each other. The
largest such bound prunes nearly all pairs, and only the remaining candidates are verified.

The same table provides the blocking keys. The pivots are the rows of a Hadamard matrix, with each entry duplicated to
fill 64 bits. Multiplying a distance vector by that matrix gives 32 contrasts, and flipping one bit changes only one of
them. If the contrasts are split into d + k bands, fingerprints within distance d match on at least k full bands. Each
combination of k bands therefore defines a grid, and every near-duplicate pair shares a cell in at least one grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import (
    matrix_to_binary,
    binary_to_matrix,
    select_id_and_text,
    apply_text_udf,
)
from tillhouse.llm.neighbours import (
    TILE_ROWS,
    Tile,
    compare_in_tiles,
    assign_component_ids,
)
from tillhouse.operators.columns import project, summarize
from tillhouse.operators.joins import find_hot_keys, join_salted
from tillhouse.session import materialize_to_parquet

HASH_SEED = 42
PIVOT_COUNT = 32
MAX_GRIDS = 256

_NEGATIVE = (
    np.bitwise_count(np.arange(PIVOT_COUNT)[:, None] & np.arange(PIVOT_COUNT)) % 2 == 1
)
_HADAMARD = np.where(_NEGATIVE, -1, 1)
PIVOTS = np.packbits(_NEGATIVE.repeat(2, axis=1), axis=1).view(np.uint64).ravel()

# Probability that unrelated fingerprints match on a contrast, which is the sum of two uniform random bits (0, 1 or 2).
_CHANCE_AGREEMENT = 3 / 8
_SHINGLES_PER_CHUNK = (1 << 16) - 1


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer. A bit is set if over half of the shingle hashes set it.

    Words are split on ASCII whitespace, and A-Z is lowercased. Shingles are weighted by frequency. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def plan_grids(
    num_fingerprints: int, max_distance: int, cell_rows: float
) -> np.ndarray:
    """Return a boolean mask of the contrasts (rows) in each grid's (column's) blocking key.

    Uses the fewest grids that keep the expected number of unrelated rows per cell within ``cell_rows``, subject to
    ``MAX_GRIDS`` and the number of pivots.
    """
    key_bands = 1
    while (
        num_fingerprints
        * _CHANCE_AGREEMENT ** (PIVOT_COUNT * key_bands / (key_bands + max_distance))
        > cell_rows
        and key_bands + max_distance < PIVOT_COUNT
        and math.comb(key_bands + 1 + max_distance, max_distance) <= MAX_GRIDS
    ):
        key_bands += 1
    band_ids = np.arange(PIVOT_COUNT) % (key_bands + max_distance)
    return np.column_stack(
        [
            np.isin(band_ids, bands)
            for bands in combinations(range(key_bands + max_distance), key_bands)
        ]
    )


def _compute_pivot_distances(
    grids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each fingerprint's pivot distances and its cell id per grid, encoding the grid's contrasts in base 3."""
    base3_weights = grids * 3 ** np.arange(PIVOT_COUNT)[:, None]
    for batch in batches:
        distances = np.bitwise_count(
            batch["node"].to_numpy().view(np.uint64)[:, None] ^ PIVOTS
        ).astype(np.int8)
        contrasts = (distances - np.bitwise_count(PIVOTS)) @ _HADAMARD // PIVOT_COUNT
        cell_ids = (
            contrasts @ base3_weights + np.arange(grids.shape[1]) * 3**PIVOT_COUNT
        )
        cell_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * grids.shape[1], cell_ids.ravel()
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "distances": matrix_to_binary(distances),
                "cells": cell_lists,
            }
        )


def _find_verified_edges(
    max_distance: int, tile: Tile
) -> tuple[np.ndarray, np.ndarray] | None:
    left, right = (
        binary_to_matrix(rows["distances"], np.int8).T.copy() for rows in tile
    )
    left_idx, right_idx = tile.pairs(
        np.abs(left[:, :, None] - right[:, None, :]).max(axis=0) <= max_distance
    )
    if not len(left_idx):
        return None
    nodes = tile.column("node")
    is_match = (
        np.bitwise_count((nodes[left_idx] ^ nodes[right_idx]).view(np.uint64))
        <= max_distance
    )
    roots = tile.leaders(left_idx[is_match], right_idx[is_match])
    return nodes[nodes != roots], roots[nodes != roots]


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id``, the smallest doc_id in the connected component, to materialized (doc_id, fingerprint) rows.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    """
    if not 0 <= max_distance < PIVOT_COUNT:
        raise ValueError(f"max_distance must be from 0 to {PIVOT_COUNT - 1}.")
    doc_nodes = project(fingerprints, "doc_id", node="fingerprint")
    nodes = materialize_to_parquet(
        summarize(doc_nodes, "node", first_id="min(doc_id)", copies="count(*)")
    )
    grids = plan_grids(nodes.count(), max_distance, cell_rows=tile_rows / 2)
    schema = "node long, distances binary, cells array<long>"
    pivot_distances = nodes.select("node").mapInArrow(
        partial(_compute_pivot_distances, grids), schema
    )

    cell_entries = project(pivot_distances, "node", "distances", cell="explode(cells)")
    edges = compare_in_tiles(
        cell_entries,
        ["cell"],
        partial(_find_verified_edges, max_distance),
        ["one", "other"],
        tile_rows,
    )
    components = assign_component_ids(nodes, materialize_to_parquet(edges))
    with_components = join_salted(
        doc_nodes, components, "node", find_hot_keys(nodes, "node", "copies")
    )
    return with_components.selectExpr("doc_id", "node AS fingerprint", "component_id")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group (doc_id, text) rows into near-duplicate connected components and return (doc_id, fingerprint, component_id).

    The search is exact: two fingerprints share an edge if and only if they differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest doc_id in the component, and is null only if all its ids are null. Fingerprints
    are deduplicated first, so exact copies add no search cost.

    Null, empty and whitespace-only text has fingerprint 0, which is matched like any other. Long text is not truncated.
    Returns one row per input row, including rows with null or duplicate ids. Empty input produces empty output.
    """
    simhash_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    ).alias("fingerprint")
    return group_fingerprints(
        materialize_to_parquet(
            select_id_and_text(documents).select("doc_id", simhash_col)
        ),
        max_distance,
    )
