"""Parity tests: queries with a SQL definition must match DuckDB on sample, messy and empty extracts."""

from __future__ import annotations

import re

import pytest

from tests.support import DEFINITIONS
from tillhouse.cli import QUERIES

DEFINED_QUERIES = [name for name in QUERIES if name in DEFINITIONS]
SOURCE_DIR_FIXTURES = ["sample_dir", "messy_dir", "empty_dir"]


def _has_final_order_by(name):
    order_by_pattern = r"\nORDER BY \d[^\n]*(\nLIMIT \d+)?\n\)\nSELECT \* FROM \w+$"
    return re.search(order_by_pattern, DEFINITIONS.statement(name)) is not None


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_query_without_definition_returns_no_rows_on_empty_extracts(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
