from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import assert_same_rows, create_df, collect_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.mixing import assign_round_robin_weights, mix_sources


def _create_weights_df(spark, rows):
    return create_df(spark, "source string, weight double", rows)


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_documents_df(
        spark, [(1, "", None, source) for source in ("a", None, "Z", "é", "", "a")]
    )
    assert collect_sorted_rows(assign_round_robin_weights(docs, (5, 2, 1))) == [
        (None, 2),
        ("", 5),
        ("Z", 2),
        ("a", 1),
        ("é", 5),
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 840, "unweighted": 50, "wordless": 0}
    docs = create_documents_df(
        spark, [(size, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights_df = _create_weights_df(
        spark, [("a", 5), ("b", 1), ("b", 1), ("c", 1), ("wordless", 3), ("absent", 9)]
    )
    mix_df = mix_sources(docs, weights_df, shares=(1, 5))
    assert_same_rows(
        collect_rows(mix_df, "share", "source", "target", "copies"),
        [
            *[(1.0, "a", 30.0, 3), (1.0, "b", 300.0, 3), (1.0, "c", 670.0, 1)],
            *[(5.0, "a", 30.0, 3), (5.0, "b", 300.0, 3), (5.0, "c", 2520.0, 3)],
            *(
                (share, source, 0.0, 0)
                for share in (1.0, 5.0)
                for source in ("unweighted", "wordless")
            ),
        ],
    )


@pytest.mark.usefixtures("many_slices")
def test_threshold_sampling_matches_hash_order_and_is_monotonic_in_budget(spark):
    rng = random.Random(6)
    rows = [
        (n, "w " * rng.randint(0, 30), None, rng.choice(["hot"] * 6 + ["b", "", None]))
        for n in range(9000)
    ]
    docs = create_documents_df(spark, rows)
    mix_df = mix_sources(
        docs, assign_round_robin_weights(docs, (5, 2, 1)), shares=(0.1, 0.5, 1)
    )
    groups = defaultdict(list)
    copies = defaultdict(list)
    for row in sorted(
        mix_df.selectExpr("*", "shiftrightunsigned(xxhash64(0, doc_id), 4)").collect(),
        key=lambda r: r[-1],
    ):
        groups[row.share, row.source].append(row)
        copies[row.doc_id].append((row.share, row.copies))

    assert len(groups) == 12
    for group in groups.values():
        epochs, remaining = divmod(int(group[0].target + 0.5), group[0].source_size)
        for row in group:
            assert row.taken == row.size * (epochs + (2 * remaining >= row.size))
            remaining -= row.size
        assert abs(sum(row.taken for row in group) - group[0].target) <= 15.5
    assert all(
        small <= medium <= large
        for (_, small), (_, medium), (_, large) in map(sorted, copies.values())
    )


def test_sample_mix_preserves_corpus_size_and_is_independent_of_partitioning(
    spark, sample_dir, tmp_path
):
    queries.read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    mix_rows = collect_sorted_rows(queries.source_mix(spark, sample_dir))
    assert mix_rows == collect_sorted_rows(queries.source_mix(spark, str(tmp_path)))
    assert sum(row[4] for row in mix_rows) == pytest.approx(
        sum(row[1] for row in mix_rows), rel=0.03
    )
    assert all(sampled_size <= 3 * size for _, size, _, _, sampled_size, *_ in mix_rows)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_single_source_is_sampled_for_exactly_one_epoch(spark, rows):
    mix_df = mix_sources(
        create_documents_df(spark, rows), _create_weights_df(spark, [(None, 1)])
    )
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(mix_df, "doc_id", "size", "taken"),
        [(*row, row[1]) for row in word_counts],
    )


def test_rows_with_same_id_are_sampled_together(spark):
    mix_df = mix_sources(
        create_documents_df(spark, [(1, "a b")] * 4),
        _create_weights_df(spark, [(None, 1)]),
        shares=(0.25, 0.75),
    )
    assert (
        collect_sorted_rows(mix_df, "copies", "share")
        == [(0, 0.25)] * 4 + [(1, 0.75)] * 4
    )
