"""Median and mean imputation for integer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import safe_int_divide
from tillhouse.operators.columns import assign, summarize
from tillhouse.operators.joins import join_skewed, with_global_aggregates
from tillhouse.operators.ordering import RunningAggregate, with_running_aggregates


def group_medians(rows: DataFrame, group_key: str, columns: Sequence[str]) -> DataFrame:
    """Compute each int column's exact median per non-null group as ``median_<column>``, truncated toward zero.

    Value counts are computed first, then accumulated in slices of 65,536 consecutive integers. No task holds more than
    that many rows of one group and column, regardless of the group's size.
    """
    unpivoted = rows.selectExpr(
        group_key, f"posexplode(array({', '.join(columns)})) AS (_column, _value)"
    )
    non_null_values = unpivoted.filter(
        f"{group_key} IS NOT NULL AND _value IS NOT NULL"
    )
    value_counts = summarize(
        non_null_values,
        group_key,
        "_column",
        "_value",
        _count="count(*)",
        _slice="shiftright(_value, 16)",
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        [group_key, "_column"],
        ["_value"],
        _below=RunningAggregate("sum", "_count"),
        _above=RunningAggregate("sum", "_count", "after"),
    )
    # The one or two middle values have at most half of the rows below them and at most half above.
    middle_values = cumulative_counts.filter("abs(_below - _above) <= _count")
    median_exprs = {
        f"median_{column}": f"CAST(avg(_value) FILTER (WHERE _column = {position}) AS int)"
        for position, column in enumerate(columns)
    }
    return summarize(middle_values, group_key, **median_exprs)


def impute_group_median(
    rows: DataFrame, group_key: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the group median. Nulls remain if the group key is null or the group has no non-null values."""
    joined = join_skewed(
        rows, group_medians(rows, group_key, columns), group_key, "left"
    )
    imputed = assign(
        joined, **{column: f"coalesce({column}, median_{column})" for column in columns}
    )
    return imputed.selectExpr(*rows.columns)


def impute_overall_mean(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean, truncated toward zero. All-null columns are left unchanged."""
    mean_exprs = {
        f"mean_{column}": safe_int_divide(f"sum({column})", f"count({column})")
        for column in columns
    }
    imputed = assign(
        with_global_aggregates(rows, **mean_exprs),
        **{column: f"coalesce({column}, mean_{column})" for column in columns},
    )
    return imputed.drop(*mean_exprs)
