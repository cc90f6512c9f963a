from __future__ import annotations

import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    collect_sorted_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.exact_duplicates import DigestIndex

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, tmp_path / "the team's index", buckets=4)


def test_sample_results_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, sample_dir)), expected
    )


def test_handles_edge_case_rows(spark, index):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "a b"),
        (5, "ab "),
        (None, " ab"),
        (6, "a\xa0b"),
    ]
    rows += [
        (7, "A b"),
        (8, long_text + "x"),
        (9, long_text + "y"),
        (10, "📦"),
        (10, "📦"),
        (None, "alone"),
    ]
    result_df = index.deduplicate(create_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, *DEDUP_RESULT_COLUMNS) == [
        *[
            (None, None, 1, True),
            (None, 4, 3, False),
            (1, 3, 3, False),
            (2, 3, 3, False),
            (3, 3, 3, True),
        ],
        *[
            (4, 4, 3, True),
            (5, 4, 3, False),
            *((doc_id, doc_id, 1, True) for doc_id in (6, 7, 8, 9)),
        ],
        *[(10, 10, 2, True)] * 2,
    ]
    assert collect_sorted_rows(result_df.filter("doc_id = 4"), "text_sha256") == [
        (hashlib.sha256(b"ab").hexdigest(),)
    ]


def test_incremental_dedup_prefers_earlier_batches_and_is_idempotent(
    spark, index, tmp_path
):
    assert index.deduplicate(create_documents_df(spark, [])).collect() == []
    index.deduplicate(create_documents_df(spark, [(5, "old"), (6, "other")]))
    initial_files = set(index.entries().inputFiles())
    for _ in range(2):
        spark.sql(f"DROP TABLE {index._table}")
        reopened_index = DigestIndex(spark, tmp_path / "the team's index", buckets=99)
        result_df = reopened_index.deduplicate(
            create_documents_df(spark, [(1, "o l d"), (2, "new"), (3, "new")])
        )
        assert collect_sorted_rows(result_df, *DEDUP_RESULT_COLUMNS) == [
            (1, 5, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
        assert collect_sorted_rows(reopened_index.entries(), "keep_id") == [
            (2,),
            (5,),
            (6,),
        ]
    assert reopened_index.buckets == 4
    assert initial_files < set(reopened_index.entries().inputFiles())


def test_index_is_sorted_within_buckets_and_not_shuffled_on_join(
    spark, index, tmp_path
):
    index.deduplicate(
        create_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(200)])
    )
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(buckets) == 4 and all(digests == sorted(digests) for digests in buckets)
    batch_df = spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    plan = get_executed_plan(index.merge(batch_df, "left_anti")).partition(
        "Initial Plan"
    )[0]
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.usefixtures("many_slices")
def test_deduplicates_skewed_input(spark, index):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    counts_df = index.deduplicate(docs).groupBy("group_size", "kept").count()
    assert collect_sorted_rows(counts_df) == [
        (1, True, 6000),
        (3000, False, 2999),
        (3000, True, 1),
    ]
