"""Test handling of invalid UTF-8, which Spark allows in string columns. All malformed texts here are synthetic."""

from __future__ import annotations

import pytest

from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, create_df, collect_rows
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.packing import explode_pieces, pack_examples
from tillhouse.llm.quality import fit_quality_model, score_quality
from tillhouse.llm.secret_scan import find_secrets
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.token_counts import count_tokens

INVALID_UTF8_ROWS = [
    (1, b"caf\xe9 token=made-up-value " + generate_text(1).encode(), "en"),
    (2, generate_text(2, language="de").encode() + b" cut off \xf0\x9f\x93", "de"),
    (3, b"\xff\xfe", None),
]

OPERATORS = {
    "tokens": lambda docs: count_tokens(docs, "byte_bpe_50k.json"),
    "secrets": find_secrets,
    "simhash": group_near_duplicates,
    "quality": lambda docs: score_quality(docs, fit_quality_model(docs, docs)),
    "packing": lambda docs: explode_pieces(
        pack_examples(docs, "word_bpe_49k.json", 2)
    ).drop("ids"),
    "language": lambda docs: identify_languages(
        docs, fit_language_model(docs, steps=50)
    ),
}


def _create_documents_df(spark, rows):
    df = create_df(
        spark,
        "doc_id long, bytes string, lang string",
        [(n, text.hex(), lang) for n, text, lang in rows],
    )
    return df.selectExpr(
        "doc_id", "string(unhex(bytes)) AS text", "lang", "doc_id % 2 AS quality"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_decodes_to_replacement_characters(spark, name):
    sanitized_rows = [
        (n, text.decode(errors="replace").encode(), lang)
        for n, text, lang in INVALID_UTF8_ROWS
    ]
    operator = OPERATORS[name]
    assert_same_rows(
        collect_rows(operator(_create_documents_df(spark, INVALID_UTF8_ROWS))),
        collect_rows(operator(_create_documents_df(spark, sanitized_rows))),
    )
