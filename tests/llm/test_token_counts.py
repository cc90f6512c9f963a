from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, make_edge_case_rows, tokenizer
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.token_counts import count_tokens


def _compute_expected_counts(tokenizer_name, rows):
    texts = [text or "" for _, text in rows]
    encodings = tokenizer(tokenizer_name).encode_batch(texts, add_special_tokens=False)
    return [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    ]


@pytest.mark.parametrize(
    ("name", "max_common"),
    [
        ("byte_bpe_50k.json", 0),
        ("byte_bpe_50k.json", 400),
        ("word_bpe_49k.json", 10**6),
    ],
)
def test_edge_case_counts_match_tokenizer_for_any_broadcast_size(
    spark, name, max_common
):
    counts_df = count_tokens(
        create_documents_df(spark, make_edge_case_rows()), name, max_common
    )
    assert_same_rows(
        collect_rows(counts_df), _compute_expected_counts(name, make_edge_case_rows())
    )


def test_sample_counts_match_tokenizer(spark, sample_dir):
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*row, row[2] > 1024)
        for row in _compute_expected_counts("byte_bpe_50k.json", rows)
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, sample_dir)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    counts_df = count_tokens(create_documents_df(spark, rows), "byte_bpe_50k.json")
    assert_same_rows(collect_rows(counts_df), [(doc_id, 0, 0) for doc_id, _ in rows])


def test_null_id_texts_with_hash_collisions_are_counted_separately(spark):
    """Generate enough texts to produce 32-bit hash collisions."""
    texts_df = spark.range(400_000).selectExpr("md5(string(id)) AS text")
    collisions_df = (
        texts_df.groupBy(F.hash("text"))
        .agg(F.collect_list("text").alias("texts"))
        .filter("size(texts) > 1")
    )
    rows = [
        (None, text)
        for (texts,) in collect_rows(collisions_df, "texts")
        for text in texts
    ]
    assert rows
    counts_df = count_tokens(create_documents_df(spark, rows), "byte_bpe_50k.json")
    assert_same_rows(
        collect_rows(counts_df), _compute_expected_counts("byte_bpe_50k.json", rows)
    )
