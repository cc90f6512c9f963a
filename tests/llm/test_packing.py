from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenizer,
)
from tests.support import create_df, collect_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    PackingLimits,
    pack_bins,
    explode_pieces,
    pack_examples,
)

TOKENIZER = "word_bpe_49k.json"


def _encode_texts(texts):
    encodings = tokenizer(TOKENIZER).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def _validate_and_unpack(sequences, limits):
    """Validate each sequence against ``limits`` and return a Counter of (doc_id, position, token ID, loss mask)."""
    tokens = Counter()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for _, packed, segments in sequences:
        ids, seq_len = np.frombuffer(packed, "<u4").tolist(), 0
        for doc_id, start, length, loss_tokens, _, offset in segments:
            assert offset == seq_len
            tokens.update(
                (doc_id, start + n, ids[offset + n], n >= length - loss_tokens)
                for n in range(length)
            )
            seq_len += length
        assert ids[seq_len:] == [0] * (
            0 if seq_len.bit_count() == 1 else limits.tokens - seq_len
        )
        assert np.all(
            np.array(
                [
                    seq_len,
                    len(segments),
                    sum(segment.loss_tokens for segment in segments),
                ]
            )
            <= limits
        )
    return tokens


def test_dot_product_heuristic_pairs_items_with_complementary_demands():
    demands = np.array([[7, 1], [7, 1], [3, 3], [2, 8], [2, 8]]).T
    assert list(pack_bins(demands, np.array([10, 10]))) == [[3, 0], [4, 1], [2]]


def test_packs_sample_losslessly_with_high_fill_rate(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = {
        doc_id: np.array([*tokens, 2], "<u4")
        for doc_id, tokens in zip(doc_ids, _encode_texts(texts))
    }
    token_counts = Counter()
    sequences = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        crc,
        doc_tokens,
        sequence_id,
        offset,
        _,
    ) in collect_sorted_rows(queries.packed_pieces(spark, sample_dir)):
        assert (start, doc_tokens) == (token_counts[doc_id], len(expected[doc_id]))
        assert crc == zlib.crc32(expected[doc_id][start : start + length])
        token_counts[doc_id] += length
        sequences[sequence_id] += range(offset, offset + length)
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in expected.items()}
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 4096
        for positions in sequences.values()
    )
    assert token_counts.total() >= 0.98 * 4096 * len(sequences)


def test_instruction_packing_respects_limits_and_splits_only_oversized_examples(spark):
    rng = random.Random(9)
    limits = PackingLimits(tokens=256, segments=4, loss_tokens=100)
    # Synthetic prompts and answers.
    rows = [
        (
            n,
            generate_text(n, rng.choice([1, 5, 60, 150])),
            generate_text(-n, rng.choice([1, 5, 25, 70])),
        )
        for n in range(300)
    ]
    rows += [(300, None, "no prompt"), (301, "no answer", None)]
    examples_df = create_df(spark, "doc_id long, question string, text string", rows)
    sequences = pack_examples(
        examples_df, TOKENIZER, 2, limits, prompt="question", window=64
    ).collect()

    expected, unsplit_ids = Counter(), set()
    for doc_id, (question, answer) in enumerate(
        zip(*(_encode_texts(texts) for texts in list(zip(*rows))[1:]))
    ):
        expected.update(
            (doc_id, n, token, n >= len(question))
            for n, token in enumerate([*question, *answer, 2])
        )
        if (
            len(question) + len(answer) < limits.tokens
            and len(answer) < limits.loss_tokens
        ):
            unsplit_ids.add(doc_id)
    assert _validate_and_unpack(sequences, limits) == expected
    assert {
        piece.doc_id
        for row in sequences
        for piece in row.segments
        if piece.length == piece.doc_tokens
    } == unsplit_ids


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "one token", "empty"]
)
def test_round_trip_preserves_edge_case_rows(spark, rows):
    encoded = _encode_texts(text for _, text in rows)
    expected = Counter(
        (row[0], n, token, True)
        for row, ids in zip(rows, encoded)
        for n, token in enumerate([*ids, 2])
    )
    assert (
        _validate_and_unpack(
            pack_examples(create_documents_df(spark, rows), TOKENIZER, 2).collect(),
            PackingLimits(),
        )
        == expected
    )


def test_duplicate_rows_are_partitioned_evenly_and_deterministically(spark):
    docs = spark.range(4000).selectExpr(
        "IF(id % 3 = 0, id, -1) AS doc_id", "'the same text' AS text"
    )
    pieces_df = explode_pieces(pack_examples(docs, TOKENIZER, 2, window=100))
    first_run, second_run = (
        collect_sorted_rows(
            pieces_df, "doc_id", "spark_partition_id()", "sequence_id", "offset"
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert max(Counter(row[1] for row in first_run).values()) < 4000 / 7
