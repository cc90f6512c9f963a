"""Row numbers, ranks and running aggregates that avoid moving a whole table or group into a single task.

Rows are range-partitioned into sorted slices of roughly equal size. Each slice is processed independently, then
adjusted using one summary row per preceding slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import join_skewed, with_global_aggregates
from tillhouse.session import materialize

SLICE_COLUMN = "_slice"


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str,
    start: int = 1,
    count_as: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as the first column. ``order_by`` must have no ties.

    Range boundaries are sampled and differ between runs, so the sorted slices are checkpointed before they are counted.
    Only one row per slice is collected. ``count_as`` names an optional column for the total row count.
    """
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed = materialize(
        project(
            ordered,
            "*",
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    slice_stats = sorted(
        summarize(
            checkpointed, SLICE_COLUMN, first_serial="min(_serial)", size="count(*)"
        ).collect()
    )

    offsets = [0] * (slice_stats[-1][SLICE_COLUMN] + 1 if slice_stats else 1)
    row_count = 0
    for slice_id, first_serial, size in slice_stats:
        offsets[slice_id] = start + row_count - first_serial
        row_count += size

    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE_COLUMN}]"
    )
    count_exprs = {count_as: f"{row_count}L"} if count_as else {}
    return project(
        checkpointed,
        f"_serial + {offset_expr} AS {output_column}",
        *rows.columns,
        **count_exprs,
    )


def rank_descending(rows: DataFrame, value: str, key: str) -> DataFrame:
    """Rank rows by the non-null ``value``, highest first. ``key`` identifies a row and spreads ties over slices.

    Tied rows share ``first_rank`` (SQL's RANK) and ``last_rank``. With ``row_count`` these give PERCENT_RANK, which is
    (first_rank - 1) / (row_count - 1), and CUME_DIST, which is last_rank / row_count. ``value_total`` sums all values.
    """
    numbered = number_rows(rows, [F.desc(value), key], "_place", count_as="row_count")
    rank_bounds = summarize(
        numbered, value, first_rank="min(_place)", last_rank="max(_place)"
    )
    return with_global_aggregates(
        join_skewed(numbered.drop("_place"), rank_bounds, value),
        numbered,
        value_total=f"sum({value})",
    )


def top_per_group(
    rows: DataFrame, group_key: str, order_by: str, limit: int, output_column: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1. Spark applies the limit per task before the shuffle."""
    return assign(
        rows,
        **{
            output_column: f"row_number() OVER (PARTITION BY {group_key} ORDER BY {order_by})"
        },
    ).filter(f"{output_column} <= {limit:d}")


def with_slice_id(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add a stable, non-decreasing slice ID. A large group can span many slices."""
    return materialize(
        project(rows.repartitionByRange(*order_by), "*", _slice="spark_partition_id()")
    )


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows preceding or following the current row within its group."""

    function: Literal["sum", "min", "max"]
    value: str
    side: Literal["before", "after"] = "before"

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        """Build the SQL window expression that applies this aggregate to ``value``."""
        direction = "ASC" if self.side == "before" else "DESC"
        return f"""{self.function}({value}) OVER (
            PARTITION BY {", ".join(partition_by)} ORDER BY {", ".join(f"{column} {direction}" for column in order_by)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


_COMBINE_EXPRS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def with_running_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. Requires non-null ``group_keys`` and a slice ID, e.g. from ``with_slice_id``.

    The current row is excluded. Over an empty frame, a sum is 0 and a minimum or maximum is null.
    """
    partition_keys = [*group_keys, SLICE_COLUMN]
    slice_summaries = summarize(
        rows,
        *partition_keys,
        **{name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()},
    )
    carry_exprs = {
        f"_carried_{name}": agg.over(name, group_keys, [SLICE_COLUMN])
        for name, agg in aggregates.items()
    }
    carryovers = project(slice_summaries, *partition_keys, **carry_exprs).filter(
        " OR ".join(f"{name} IS NOT NULL" for name in carry_exprs)
    )
    combined_exprs = {
        name: _COMBINE_EXPRS[agg.function].format(
            agg.over(agg.value, partition_keys, order_by), f"_carried_{name}"
        )
        for name, agg in aggregates.items()
    }
    return project(
        rows.join(carryovers, partition_keys, "left"), *rows.columns, **combined_exprs
    )
