"""Projections and aggregations written as named SQL expressions, plus row-level cleaning rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import UNKNOWN_DATE_KEY
from tillhouse.functions.numbers import non_negative
from tillhouse.functions.text import standardized


def project(rows: DataFrame, /, *columns: str, **computed: str) -> DataFrame:
    """Select ``columns``, followed by the ``computed`` expressions aliased to their keyword names."""
    return rows.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in computed.items())
    )


def assign(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Add or replace columns in a single projection, so every expression reads the original column values."""
    return rows.withColumns({name: F.expr(expr) for name, expr in computed.items()})


def alias_expressions(**computed: str) -> list[Column]:
    """Convert SQL expressions to columns aliased to their keyword names."""
    return [F.expr(f"{expr} AS {name}") for name, expr in computed.items()]


def summarize(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the ``aggregates``, aliased to their keyword names."""
    return rows.groupBy(*map(F.expr, keys)).agg(*alias_expressions(**aggregates))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Exploding in two stages keeps arrays small even for billions of copies."""
    chunk_size = 1 << 16
    chunks = project(
        rows.filter(f"{count_col} > 0"),
        "*",
        _left=f"explode(sequence(CAST({count_col} AS BIGINT), 1L, -{chunk_size}L))",
    )
    return project(
        chunks, "*", _copy=f"explode(sequence(1L, least(_left, {chunk_size})))"
    ).drop("_left", "_copy")


def conform_to_schema(
    rows: DataFrame, schema: Mapping[str, str], /, **defaults: str
) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order, followed by the ``defaults``."""
    return project(
        rows,
        **{name: f"CAST({name} AS {data_type})" for name, data_type in schema.items()},
        **defaults,
    )


def standardize_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and lower-case ``columns``, then replace empty strings with null."""
    return assign(rows, **{column: standardized(column) for column in columns})


def null_if_negative(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace negative values in ``columns`` with null. Zero is preserved."""
    return assign(rows, **{column: non_negative(column) for column in columns})


def null_if_no_date(rows: DataFrame, date_keys: Sequence[str]) -> DataFrame:
    """Replace the placeholder date key with null."""
    return assign(
        rows, **{key: f"nullif({key}, {UNKNOWN_DATE_KEY})" for key in date_keys}
    )


def null_if_out_of_order(rows: DataFrame, stage_columns: Sequence[str]) -> DataFrame:
    """Set each stage timestamp to null unless it is at or after the previous stage's timestamp.

    Comparisons use the original values, even those being nulled, so one bad timestamp does not cascade to later stages.
    """
    return assign(
        rows,
        **{
            later: f"IF({later} >= {earlier}, {later}, NULL)"
            for earlier, later in pairwise(stage_columns)
        },
    )
