"""Detect credentials in text using known regex patterns and sliding-window entropy over key-like strings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.llm.batches import apply_text_udf


class SecretPattern(NamedTuple):
    """A known secret format. The full match is reported if its last group has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A key alphabet and its entropy threshold: ``min_bits`` per character, measured over ``window`` characters."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def candidate(self) -> str:
        """Regex matching a maximal run of at least ``window`` characters from the alphabet."""
        return f"(?<![{self.alphabet}])[{self.alphabet}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 24, 3.2),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.7),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 4.0),
)

# Known false positives of the entropy check. A pattern may match anywhere in the candidate.
ALLOW_LIST = (
    r"(?i:^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$)",  # UUIDs
    r"(?i:example|placeholder|changeme|redacted|xxxxxxxx)",  # Documentation placeholders
    r"(?i:abcdefgh)|01234567|12345678",  # Sequential letters or digits
    r"^(?:iVBORw0KGgo|/9j/4|R0lGOD)",  # Base64-encoded PNG, JPEG or GIF images
    r"^[0-9]+$|^[A-Z/_-]+$",  # Numbers or uppercase words
    r"^(?:[A-Z]?[a-z]{2,}(?![a-z])|[0-9]+(?![0-9])|[/_+-])+$",  # Identifiers or paths made of words and numbers
)

_SCALE = 1 << 32


def find_high_entropy_spans(
    candidate: str, window: int, min_bits: float
) -> list[tuple[int, int]]:
    """Return the merged (start, end) spans of all windows with a Shannon entropy of at least ``min_bits``.

    Given character counts c, a window's entropy is log2(window) - sum(c log2 c) / window. Sliding the window changes
    two counts, so the sum is updated in constant time. Fixed-point arithmetic avoids rounding drift on long candidates.
    """
    entropy_terms = [
        round(count * math.log2(count or 1) * _SCALE) for count in range(window + 2)
    ]
    max_term_sum = round((math.log2(window) - min_bits) * window * _SCALE) + window
    counts: Counter[str] = Counter()
    term_sum = 0
    spans: list[tuple[int, int]] = []
    for end, char_in in enumerate(candidate, 1):
        counts[char_in] += 1
        term_sum += entropy_terms[counts[char_in]] - entropy_terms[counts[char_in] - 1]
        if end > window:
            char_out = candidate[end - window - 1]
            term_sum -= (
                entropy_terms[counts[char_out]] - entropy_terms[counts[char_out] - 1]
            )
            counts[char_out] -= 1
        if end >= window and term_sum <= max_term_sum:
            start = (
                spans.pop()[0]
                if spans and spans[-1][1] >= end - window
                else end - window
            )
            spans.append((start, end))
    return spans


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan (doc_id, text) rows for secrets and return (doc_id, secrets).

    ``secrets`` is an array of (kind, start, end) spans, with offsets in code points and an exclusive end.

    Each of the ``SECRET_PATTERNS`` contributes its leftmost non-overlapping matches. Each character class contributes
    the high-entropy spans of its candidates (runs of its alphabet at least one window long). ``allow_list`` suppresses
    only entropy candidates, never pattern matches. Spans of different kinds may overlap. They are sorted by start,
    then by kind in declaration order.

    Null or empty text has no secrets, and long text is scanned in full in linear time. Returns one row per input row,
    including rows with null or duplicate ids. Empty input produces empty output. No shuffle is required.
    """
    secret_regexes = [(rule, re.compile(rule.pattern)) for rule in SECRET_PATTERNS]
    candidate_regexes = [
        (char_class, re.compile(char_class.candidate)) for char_class in classes
    ]
    allow_regex = re.compile(
        "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    )

    def iter_spans(text: str) -> Iterator[tuple[str, int, int]]:
        for rule, pattern in secret_regexes:
            matches = (
                match
                for match in pattern.finditer(text)
                if len(match[pattern.groups]) >= rule.min_length
            )
            yield from ((rule.kind, *match.span()) for match in matches)
        for char_class, candidate_regex in candidate_regexes:
            for candidate in candidate_regex.finditer(text):
                if not allow_regex.search(candidate[0]):
                    for start, end in find_high_entropy_spans(
                        candidate[0], char_class.window, char_class.min_bits
                    ):
                        yield char_class.kind, candidate.start() + start, candidate.start() + end

    def scan_text(text: str) -> list[tuple[str, int, int]]:
        return sorted(iter_spans(text), key=lambda span: span[1])

    secrets = apply_text_udf(
        scan_text, "array<struct<kind: string, start: long, end: long>>"
    )
    return documents.select("doc_id", secrets.alias("secrets"))
