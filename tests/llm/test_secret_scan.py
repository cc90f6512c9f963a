"""Test secret scanning. All passwords, keys and tokens here are fake and grant no access."""

from __future__ import annotations

import base64
import hashlib
import math
import random
from collections import Counter

from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import find_secrets, find_high_entropy_spans

HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
BASE64_SECRET = (
    base64.b64encode(hashlib.sha256(b"made up").digest()).decode().rstrip("=")
)


def _scan_texts(spark, texts, **options):
    findings = dict(
        collect_rows(
            find_secrets(create_documents_df(spark, enumerate(texts)), **options)
        )
    )
    return [
        [(kind, text[start:end]) for kind, start, end in findings[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_sliding_window_entropy_matches_brute_force():
    rng, window_size = random.Random(4), 8
    for _ in range(300):
        text = "".join(rng.choices("aaaabcdefg", k=rng.randint(0, 60)))
        expected_positions = set()
        for start in range(len(text) - window_size + 1):
            counts = Counter(text[start : start + window_size]).values()
            if (
                -sum(
                    count / window_size * math.log2(count / window_size)
                    for count in counts
                )
                >= 2.5
            ):
                expected_positions.update(range(start, start + window_size))
        spans = find_high_entropy_spans(text, window_size, 2.5)
        assert [
            position for start, end in spans for position in range(start, end)
        ] == sorted(expected_positions)


def test_detects_known_patterns(spark):
    cases = {
        '📦 "API_Key"  :  "abc.def" and PassWd=12345': [
            ("assign", 'API_Key"  :  "abc.def')
        ],
        "token: token : abcdefg": [],
        "toKen=abcdefg ſecret=abcdefg".replace("K", "\u212a"): [],
        f"AKIA{'A' * 15} AKIA{'A' * 16}": [("access", f"AKIA{'A' * 16}")],
        f"{'a' * 23} g{'b' * 24}F": [("hex", "b" * 24)],
        f"secret={'c' * 24}": [("assign", "secret=" + "c" * 24), ("hex", "c" * 24)],
    }
    assert _scan_texts(spark, cases) == list(cases.values())


def test_assignment_span_includes_name_and_min_length_applies_only_to_value(spark):
    key = f"AKIA{'A' * 16}"
    assert _scan_texts(
        spark, ["password=12345", "📦 token = '123456'", f"apikey:{key}"]
    ) == [
        [],
        [("assign", "token = '123456")],
        [("assign", f"apikey:{key}"), ("access", key)],
    ]


def test_entropy_detects_unknown_key_formats_even_at_end_of_long_text(spark):
    long_text_matches, uppercase_matches, padded_matches = _scan_texts(
        spark,
        [
            f"{generate_text(1, 200_000)} {BASE64_SECRET}",
            HEX_SECRET.upper(),
            "Z" * 99 + BASE64_SECRET + "Z" * 99,
        ],
    )
    assert long_text_matches == [("entropy_base64", BASE64_SECRET)]
    assert uppercase_matches == [("entropy_hex", HEX_SECRET.upper())]
    assert (
        BASE64_SECRET in padded_matches[0][1]
        and len(padded_matches[0][1]) < len(BASE64_SECRET) + 16
    )


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    false_positives = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/quick-view/2024/jumbo_fox_helper",
        f"{BASE64_SECRET}EXAMPLE",
    ]
    false_positives += ["ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]
    assert not any(_scan_texts(spark, false_positives))
    assert all(_scan_texts(spark, false_positives, allow_list=()))
    assert _scan_texts(spark, [HEX_SECRET], allow_list=[".+"]) == [
        [("hex", HEX_SECRET)]
    ]


def test_finds_no_secrets_in_edge_case_rows_or_empty_input(spark):
    assert_same_rows(
        collect_rows(find_secrets(create_documents_df(spark, make_edge_case_rows()))),
        [(row[0], []) for row in make_edge_case_rows()],
    )
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_report_lists_all_spans_and_hashes_known_pattern_spans(spark, tmp_path):
    create_documents_df(spark, [(1, f"é token={HEX_SECRET}"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "assign:2:48,hex:8:48"
    assert collect_sorted_rows(queries.secret_report(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy_hex:8:48",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
