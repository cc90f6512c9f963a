from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text
from tests.support import collect_rows, collect_sorted_rows

LONG_TEXT = generate_text(999, 20_000)
CLEAN_ROWS = [
    (n, generate_text(n, 60, lang), lang, ["a", "b", None][n // 30])
    for n, lang in enumerate([*SYLLABLES] * 30)
]
DIRTY_ROWS = [
    (100, None, "en", "a"),
    (101, "", None, "a"),
    (102, "404", "en", "a"),
    (103, CLEAN_ROWS[0][1].replace(" ", "  "), "en", "a"),
    (104, LONG_TEXT, None, "a"),
    (105, LONG_TEXT + " thing", "en", "a"),
    (None, generate_text(106), "en", "a"),
    CLEAN_ROWS[1],
]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", {100, 101, 102}),
        ("exact_dedup", {0, 101}),
        ("simhash_near_dedup", {101, 103, 105}),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_the_rest(spark, stage, dropped):
    docs = create_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS)
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df) == [
        row
        for row in collect_sorted_rows(docs.distinct())
        if row[0] not in (None, *dropped)
    ]


def test_source_mixing_upsamples_and_downsamples_documents(spark):
    docs = create_documents_df(spark, [*CLEAN_ROWS, *DIRTY_ROWS[:2], *DIRTY_ROWS[-2:]])
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_rows(mixed_df.filter("text <> ''"), "source")) == {
        ("a",): 56,
        ("b",): 23,
        (None,): 11,
    }


def test_pipeline_runs_end_to_end(spark, tmp_path):
    create_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    copies = Counter(
        doc_id for (doc_id,) in collect_rows(pieces_df.filter("start = 0"), "doc_id")
    )
    assert not copies.keys() & {None, 0, 100, 101, 102, 105}
    # Source b is capped at 5,400 of 25,400 words. The null source gets 1/6 of the rest: 55.6 documents of 60 words.
    assert [copies[doc_id] for doc_id in range(30, 60)] == [3] * 30
    assert sum(copies[doc_id] for doc_id in range(60, 90)) == 56
    missing_tokens_expr = "sum(IF(start = 0, doc_tokens, 0)) - sum(length)"
    assert collect_rows(
        pieces_df, missing_tokens_expr, "every(length(ids) = 4 * length)"
    ) == [(0, True)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
