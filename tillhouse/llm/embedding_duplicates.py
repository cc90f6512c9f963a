"""Near-duplicate embedding detection: find candidates by Hamming distance, then rerank by exact cosine similarity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    matrix_to_binary,
    binary_to_matrix,
    rebatch_by_rows,
    l2_normalize_rows,
)
from tillhouse.llm.binary_codes import MAX_KEY_BITS, BinaryCodeIndex, fit_code_index
from tillhouse.llm.neighbours import (
    TILE_ROWS,
    Tile,
    compare_in_tiles,
    assign_component_ids,
)
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import find_hot_keys, join_salted
from tillhouse.session import materialize_to_parquet

TARGET_ROWS_PER_CELL = 64
BLOCK_ROWS = 1024

_IS_VALID_EMBEDDING_SQL = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
# Vectors are compared only if they share a blocking key (``scope``): the same label and number of dimensions.
_BLOCKING_KEY_SQL = "xxhash64(label, size(embedding))"
_DIGEST_SQL = "unhex(md5(concat(CAST(embedding AS STRING), CAST(label AS STRING))))"


def _resize_and_normalize(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Resize and L2-normalise vectors for encoding. Shorter ones are zero-padded; longer ones wrap around and sum."""
    rows = [
        l2_normalize_rows(vector.values.to_numpy().astype(float)) for vector in vectors
    ]
    return l2_normalize_rows(
        np.array(
            [
                np.bincount(np.arange(len(row)) % dimensions, row, dimensions)
                for row in rows
            ]
        )
    )


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    return l2_normalize_rows(
        vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    )


def _fit_index(
    nodes: DataFrame, min_cosine: float, recall: float, sample_size: int
) -> BinaryCodeIndex:
    vectors = (
        nodes.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    lengths = Counter(map(len, vectors))
    sample = (
        _resize_and_normalize(vectors, lengths.most_common(1)[0][0])
        if lengths
        else np.eye(TARGET_ROWS_PER_CELL)
    )
    max_scope_size = (
        summarize(summarize(nodes, "scope", size="count(*)"), size="max(size)").first()[
            0
        ]
        or 0
    )
    return fit_code_index(
        sample, min_cosine, max_scope_size / TARGET_ROWS_PER_CELL, recall
    )


def _encode_batches(
    index: BinaryCodeIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each embedding with its binary code and one cell id per table, packed from the table number and key."""
    for batch in rebatch_by_rows(batches, BLOCK_ROWS):
        keys = index.keys(_resize_and_normalize(batch["embedding"], len(index.centre)))
        cell_ids = (np.arange(index.tables) << MAX_KEY_BITS) + keys
        cells = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * index.tables, cell_ids.ravel()
        )
        yield batch.drop_columns("embedding").append_column(
            "code", matrix_to_binary(keys)
        ).append_column("cells", cells)


def _find_candidate_pairs(
    index: BinaryCodeIndex, tile: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs within the Hamming radius, skipping those that collide in an earlier table to avoid duplicates."""
    left, right = (
        binary_to_matrix(rows["code"], index.key_type).T.copy() for rows in tile
    )
    distances = np.bitwise_count(left[:, :, None] ^ right[:, None, :])
    table_idx = tile.left["cell"][0].as_py() >> MAX_KEY_BITS
    return tile.pairs(
        (distances.sum(axis=0, dtype=np.uint16) <= index.radius)
        & distances[:table_idx].all(axis=0)
    )


def _select_candidate_nodes(
    index: BinaryCodeIndex, tile: Tile
) -> list[np.ndarray] | None:
    left_idx, right_idx = _find_candidate_pairs(index, tile)
    if not len(left_idx):
        return None
    candidate_idx = np.union1d(left_idx, right_idx)
    return [tile.column(name)[candidate_idx] for name in ("scope", "cell", "node")]


def _rerank(index: BinaryCodeIndex, min_cosine: float, tile: Tile) -> list[np.ndarray]:
    """Return (node, links, leader) for nodes with a cosine match in the tile. Each copy of a match counts as a link."""
    left_idx, right_idx = _find_candidate_pairs(index, tile)
    cosines = (
        _to_normalized_matrix(tile.left["embedding"])
        @ _to_normalized_matrix(tile.right["embedding"]).T
    )
    is_match = cosines[left_idx, right_idx - tile.right_start] >= min_cosine
    left_idx, right_idx = left_idx[is_match], right_idx[is_match]
    endpoints = np.array([left_idx, right_idx])
    copies = tile.column("copies")
    link_counts = np.bincount(
        endpoints.ravel(), copies[endpoints[::-1].ravel()], len(copies)
    )
    return [
        column[link_counts > 0]
        for column in (
            tile.column("node"),
            link_counts,
            tile.leaders(left_idx, right_idx),
        )
    ]


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.97,
    sample_size: int = 4096,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding, label) rows and return (vec_id, n_links, component_id, kept).

    Rows are linked if they share a label and their cosine similarity is at least ``min_cosine``. ``n_links`` counts
    a row's direct neighbours, ``component_id`` is the smallest id in its connected component, and ``kept`` marks the
    row with that id. Identical vectors are indexed once and are always linked.

    Binary codes are learned from at most ``sample_size`` distinct vectors, and every vector is indexed. Only codes
    are shuffled for candidate generation; full vectors are shuffled just for the candidates, whose similarity is
    computed in double precision. There are therefore no false positives. A pair at exactly ``min_cosine`` is found
    with probability ``recall``, and more similar pairs with higher probability.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Each input row produces one output row, and duplicate
    rows are linked to each other and get the same result. Null ids sort last. Empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1."
        )
    rows = project(
        embeddings,
        "embedding",
        vec_id="bigint(vec_id)",
        scope=_BLOCKING_KEY_SQL,
        digest=_DIGEST_SQL,
        usable=_IS_VALID_EMBEDDING_SQL,
    )
    valid = rows.filter("usable")
    distinct = summarize(
        valid, "digest", "scope", "embedding", first_id="min(vec_id)", copies="count(*)"
    )
    nodes = materialize_to_parquet(
        assign(distinct, node="monotonically_increasing_id()")
    )
    index = _fit_index(nodes, min_cosine, recall, sample_size)

    cell_keys = ["scope", "cell"]
    schema = "scope long, node long, code binary, cells array<long>"
    codes = materialize_to_parquet(
        nodes.select("scope", "node", "embedding").mapInArrow(
            partial(_encode_batches, index), schema
        )
    )
    entries = project(codes, "scope", "node", "code", cell="explode(cells)")
    hits = compare_in_tiles(
        entries,
        cell_keys,
        partial(_select_candidate_nodes, index),
        [*cell_keys, "node"],
        tile_rows,
    )
    candidate_cells = materialize_to_parquet(
        summarize(hits, "node", cells="collect_set(cell)")
    )
    candidates = materialize_to_parquet(
        candidate_cells.join(codes.select("node", "code"), "node").join(nodes, "node")
    )
    entries = project(
        candidates,
        "scope",
        "node",
        "code",
        "copies",
        "embedding",
        cell="explode(cells)",
    )
    rerank = partial(_rerank, index, min_cosine)
    matches = materialize_to_parquet(
        compare_in_tiles(
            entries, cell_keys, rerank, ["node", "links", "leader"], tile_rows
        )
    )

    link_counts = nodes.drop("embedding").join(
        summarize(matches, "node", links="sum(links)"), "node", "left"
    )
    groups = assign_component_ids(
        link_counts, matches.filter("node <> leader").select("node", "leader")
    )
    members = join_salted(
        valid.select("vec_id", "digest"),
        groups,
        "digest",
        find_hot_keys(nodes, "digest", "copies"),
    )
    valid_results = members.selectExpr(
        "vec_id", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )
    invalid_results = project(
        rows.filter("usable IS NOT TRUE"), "vec_id", n_links="0L", component_id="vec_id"
    )
    return assign(
        valid_results.unionByName(invalid_results), kept="vec_id <=> component_id"
    )


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    min_cosine: float = 0.93,
    num_probes: int = 2000,
) -> float:
    """Estimate the link recall of ``groups`` by brute-force comparison of up to ``num_probes`` rows with all rows.

    Ids must be unique. Returns 1 if there are no true links.
    """
    rows = project(
        embeddings.filter(_IS_VALID_EMBEDDING_SQL),
        "vec_id",
        "embedding",
        scope=_BLOCKING_KEY_SQL,
    )
    probes = materialize_to_parquet(
        assign(rows, draw="xxhash64(vec_id)").orderBy("draw").limit(num_probes)
    )
    broadcast_probes = embeddings.sparkSession.sparkContext.broadcast(
        probes.select("scope", "embedding").toArrow()
    )

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_scopes, probe_vectors = (
            column.combine_chunks() for column in broadcast_probes.value.columns
        )
        for batch in rebatch_by_rows(batches, BLOCK_ROWS):
            for scope in np.intersect1d(probe_scopes, batch["scope"]):
                vectors = _to_normalized_matrix(
                    batch["embedding"].filter(batch["scope"].to_numpy() == scope)
                )
                cosines = (
                    vectors
                    @ _to_normalized_matrix(
                        probe_vectors.filter(probe_scopes.to_numpy() == scope)
                    ).T
                )
                yield pa.record_batch({"links": [int((cosines >= min_cosine).sum())]})

    links_with_self = summarize(
        rows.mapInArrow(count_links, "links long"), links="coalesce(sum(links), 0)"
    ).first()[0]
    self_links, found_links = summarize(
        groups.join(probes, "vec_id"), probed="count(*)", found="sum(n_links)"
    ).first()
    return (
        found_links / (links_with_self - self_links)
        if links_with_self > self_links
        else 1.0
    )
