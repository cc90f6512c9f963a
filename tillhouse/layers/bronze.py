"""Bronze layer: parse raw extracts into typed columns. No rows are dropped, and invalid values never fail the load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.parsing import FIELD_PARSERS
from tillhouse.operators.columns import project
from tillhouse.schemas import Source


def parse_fields(
    raw_df: DataFrame, source: Source, /, **extra_columns: str
) -> DataFrame:
    """Parse each string column as its declared field type. ``extra_columns`` are computed from the raw values."""
    return project(
        raw_df,
        **{
            column: FIELD_PARSERS[kind](column) for column, kind in source.kinds.items()
        },
        **extra_columns,
    )


def raw_record_struct(source: Source) -> str:
    """Build a struct expression of a row's raw fields, so quarantined rows retain the values that failed to parse."""
    return f"struct({', '.join(source.columns)})"
