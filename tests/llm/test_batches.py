from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests import support
from tests.llm.corpus import tokenizer
from tillhouse.llm import batches
from tillhouse.llm.neighbours import compare_in_tiles
from tillhouse.llm.tokenizing import encode_texts, load_tokenizer

EDGE_CASE_FRAGMENTS = [*"as'., \n\t7é\xa0\u2003\u0301Σ包", "'ll", "<|endoftext|>"]


def test_rebatching_respects_size_limits_and_preserves_rows():
    texts = ["a" * size for size in (0, 40, 40, 500, 0, 10, 90, 90, 0)]
    input_batches = [
        pa.record_batch({"text": pa.array(part, pa.string())})
        for part in (texts[:5], [], texts[5:])
    ]
    by_bytes = [
        batch["text"].to_pylist()
        for batch in batches.split_batches_by_bytes(input_batches, 100)
    ]
    by_rows = [
        batch["text"].to_pylist() for batch in batches.rebatch_by_rows(input_batches, 4)
    ]
    assert sum(by_bytes, []) == sum(by_rows, []) == texts
    assert all(sum(map(len, batch[:-1])) <= 100 for batch in by_bytes)
    assert list(map(len, by_rows)) == [4, 4, 1]


def test_l2_normalization_handles_extreme_magnitudes():
    normalized = batches.l2_normalize_rows(
        np.array([[3e300, 4e300], [3e-310, 4e-310], [0, 0]])
    )
    assert normalized == pytest.approx(np.array([[0.6, 0.8], [0.6, 0.8], [0, 0]]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    hf_tokenizer, cache = tokenizer(name), []
    monkeypatch.setattr("tillhouse.llm.tokenizing.MEMO_BYTES", 20_000)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encode_texts(
            hf_tokenizer, cache, pa.array(["sliced off", *texts]).slice(1)
        )
        expected = [
            hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


def test_rejects_tokenizer_that_merges_across_word_boundaries(tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "across.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(str(tmp_path / "across.json"))


@pytest.mark.usefixtures("many_slices")
def test_tiling_emits_each_pair_once_and_distributes_skewed_cells(spark):
    def generate_all_pairs(tile):
        left_idx, right_idx = tile.pairs(
            np.ones((len(tile.left), len(tile.right)), bool)
        )
        endpoints = np.sort(
            [tile.column("node")[left_idx], tile.column("node")[right_idx]], axis=0
        )
        return [*endpoints, np.full(len(left_idx), len(tile.left))]

    cells = {node: 0 if node < 120 else node // 3 for node in range(200)}
    cells_df = support.create_df(spark, "node long, cell long", cells.items())
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs_df = compare_in_tiles(
            cells_df,
            ["cell"],
            generate_all_pairs,
            ["one", "other", "rows"],
            tile_rows=10,
        )
        actual = support.collect_sorted_rows(pairs_df, "*", "spark_partition_id()")
    assert [row[:2] for row in actual] == [
        (a, b) for a, b in combinations(cells, 2) if cells[a] == cells[b]
    ]
    assert max(row[2] for row in actual) <= 25
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3
