from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_component_min_ids,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillhouse.llm import queries, simhash


def _compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _compute_reference_components(ids, fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    return get_component_min_ids(
        ids, np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    )


def _to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def test_simhash_groups_match_brute_force_on_sample(spark, sample_dir):
    ids, texts = zip(
        *collect_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = list(map(_compute_reference_fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        _compute_reference_components(ids, fingerprints),
    )
    assert_same_rows(collect_rows(queries.simhash_groups(spark, sample_dir)), expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark, rows):
    ids = [row[0] for row in rows]
    fingerprints = [_compute_reference_fingerprint(row[1]) for row in rows]
    expected = zip(
        ids,
        map(_to_signed_int64, fingerprints),
        _compute_reference_components(ids, fingerprints),
    )
    assert_same_rows(
        collect_rows(simhash.group_near_duplicates(create_documents_df(spark, rows))),
        expected,
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(3, 512), (3, 1), (0, 16), (6, 16)]
)
def test_chains_dense_clusters_and_near_misses_match_brute_force(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    fingerprints = [
        0,
        0,
        7,
        2**64 - 1,
        2**63 - 1,
        *(flip_random_bits(2**40, rng.randint(0, 8), 14) for _ in range(60)),
    ]
    for _ in range(250):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(5):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], max_distance + rng.choice([0, 0, 1]))
            )
    ids = rng.sample(range(-1000, 1000), len(fingerprints))
    fingerprints_df = create_df(
        spark,
        "doc_id long, fingerprint long",
        zip(ids, map(_to_signed_int64, fingerprints)),
    )
    grouped_df = simhash.group_fingerprints(fingerprints_df, max_distance, tile_rows)
    expected = zip(ids, _compute_reference_components(ids, fingerprints, max_distance))
    assert_same_rows(collect_rows(grouped_df, "doc_id", "component_id"), expected)


def test_grid_count_grows_slowly_with_corpus_size():
    assert [
        simhash.plan_grids(10**power, 3, 256).shape[1] for power in (3, 7, 9, 10)
    ] == [4, 10, 20, 35]


def test_pivots_prune_unrelated_pairs():
    values = np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64)
    distances = np.bitwise_count(values[:, None] ^ simhash.PIVOTS).astype(int)
    assert (np.abs(distances[:, None] - distances).max(axis=2) <= 3).sum() == len(
        values
    )
