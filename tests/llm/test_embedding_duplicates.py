from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import get_component_min_ids, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm.batches import l2_normalize_rows
from tillhouse.llm.binary_codes import fit_code_index, learn_rotation
from tillhouse.llm.embedding_duplicates import group_similar_vectors, measure_recall


def _create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark, "vec_id long, embedding array<double>, label int", rows
        ).repartition(3)
    )


def _rotate_vectors(vectors, similarity, rng):
    """Return unit vectors with exactly the given cosine ``similarity`` to the input vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return similarity * vectors + math.sqrt(1 - similarity**2) * orthogonal


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    points = np.random.default_rng(1).standard_normal((2000, 16)) * np.linspace(
        0.1, 2, 16
    )
    initial, learned = (
        learn_rotation(points, np.random.default_rng(2), iterations)
        for iterations in (0, 30)
    )
    errors = [
        ((np.sign(points @ rotation) - points @ rotation) ** 2).sum()
        for rotation in (initial, learned)
    ]
    assert errors[1] < 0.97 * errors[0]
    assert learned @ learned.T == pytest.approx(np.eye(16))
    assert (points @ learned > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("dimensions", "shift", "cells"),
    [(64, 0, 2**16), (64, 1, 1), (200, 0, 1), (3, 0, 1)],
)
def test_index_recall_on_held_out_vectors_at_similarity_threshold(
    dimensions, shift, cells
):
    rng = np.random.default_rng(3)
    train, held_out = l2_normalize_rows(
        rng.standard_normal((2, 1000, dimensions)) + shift
    )
    index = fit_code_index(train, 0.93, cells, recall=0.97)
    distances = np.bitwise_count(
        index.keys(held_out) ^ index.keys(_rotate_vectors(held_out, 0.93, rng))
    )
    assert (
        np.mean((distances.min(axis=1) == 0) & (distances.sum(axis=1) <= index.radius))
        >= 0.93
    )


@pytest.mark.usefixtures("many_slices")
def test_approximates_brute_force_on_dense_clusters_chains_and_near_threshold_pairs(
    spark,
):
    rng = np.random.default_rng(4)
    anchors = l2_normalize_rows(rng.standard_normal((150, 32)))
    neighbours = _rotate_vectors(anchors, 0.931, rng)
    cluster = _rotate_vectors(anchors[[0] * 300], 0.985, rng)
    vectors = np.vstack(
        [
            anchors,
            neighbours,
            _rotate_vectors(neighbours, 0.95, rng),
            _rotate_vectors(anchors, 0.929, rng),
            cluster,
            cluster[:30],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = _create_embeddings_df(
        spark, zip(ids, (3 * vectors).tolist(), labels.tolist())
    )
    groups_df = group_similar_vectors(embeddings_df, tile_rows=32)
    results_by_id = {vec_id: rest for vec_id, *rest in collect_sorted_rows(groups_df)}

    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    degrees, component_ids, is_kept = np.array(
        [results_by_id[vec_id] for vec_id in ids]
    ).T
    assert np.all(degrees <= adjacency.sum(axis=1))
    assert np.mean(degrees == adjacency.sum(axis=1)) >= 0.98
    assert (
        np.mean(component_ids == get_component_min_ids(ids, np.argwhere(adjacency)))
        >= 0.98
    )
    assert np.all(is_kept == (component_ids == ids))
    assert measure_recall(embeddings_df, groups_df) == pytest.approx(
        degrees.sum() / adjacency.sum()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1, 2], None),
        (13, [1, 2], None),
        (14, [1, 2, 0], 1),
        (15, [1, 2], 2),
        (16, [-1, -2], 1),
    ]
    rows += [
        (21, [1, 2], 1),
        (21, [1, 2], 1),
        (20, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    rows += [(30, [5, 1, 1, 1], 1), (31, [5, 1, 1, 1.01], 1)]
    assert collect_sorted_rows(
        group_similar_vectors(_create_embeddings_df(spark, rows))
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(17)),
        *[
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (30, 1, 30, True),
            (31, 1, 30, False),
        ],
    ]


def test_handles_empty_input(spark):
    embeddings_df = _create_embeddings_df(spark, [])
    groups_df = group_similar_vectors(embeddings_df)
    assert groups_df.collect() == [] and measure_recall(embeddings_df, groups_df) == 1
