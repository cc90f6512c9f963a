"""Small test corpora. All texts are synthetic, including the edge cases and malformed inputs."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

SYLLABLES = {
    "en": "th er an ing ed ly wh",
    "de": "sch ung ein ver ü keit tz",
    "fr": "eau que é ment oi ç ai",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "7",
    "It's  a\ttest,\n\n isn't it?  Don't,stop... ",
    "ÉCOLE école e\u0301cole ΟΔΟΣ İı ß \u0301x",
    "no\xa0break \u2003em \u3000wide\x85next \u2028line \x1cseparator \x00nul",
    "📦 包裹 посылка ٣ ½ \U00010940",
    "before <|endoftext|> after<|endoftext|><|startoftext|>.<|ENDOFTEXT|>",
    "x" * 5000,
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    _salt best cell component_id copies digest doc_tokens document draw features fingerprint group_size held_out host
    ids judged keep_id kept length n_bytes n_links n_tokens node offset origin path prompt quality rejected rule scope
    score secrets sequence_id share size start target usable verdict version weight""".split()


def generate_text(seed: int, num_words: int = 80, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text, lang, source) DataFrame with extra columns. Null-pad short rows."""
    df = create_df(spark, "doc_id long, text string, lang string, source string", rows)
    return with_conflicting_columns(df.repartition(3))


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows: edge cases, a very long text, duplicate rows, an ID with two texts, and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]))
    return (
        rows
        + [(50, generate_text(2))] * 3
        + [
            (51, generate_text(3)),
            (51, generate_text(4)),
            (None, generate_text(5)),
            (None, generate_text(2)),
        ]
    )


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def get_component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component, given ``edges`` as pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[src]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
