"""Test helpers for building small extracts and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.definitions import SqlDefinitions
from tillhouse.sources.warehouse import Warehouse

ALL_SOURCES = (*schemas.SOURCES, schemas.ORDER_UPDATES, schemas.CUSTOMER_UPDATES)
DEFINITIONS = SqlDefinitions()


def order(
    order_id,
    purchased="2017-03-01 10:00:00",
    customer="c1",
    status="delivered",
    **times,
):
    """Build an order row. ``times`` accepts ``approved``, ``carrier``, ``delivered`` and ``estimate`` timestamps."""
    stage_times = (times.get(stage) for stage in ("approved", "carrier", "delivered"))
    return (
        order_id,
        customer,
        status,
        purchased,
        *stage_times,
        times.get("estimate", "2017-03-20"),
    )


def item(order_id, number=1, product="p1", price="10", freight="1", seller="s1"):
    return (order_id, number, product, seller, None, price, freight)


def _to_string_rows(
    source: schemas.Source, rows: Iterable[tuple]
) -> list[list[str | None]]:
    """Convert non-null values to strings and pad missing trailing fields with nulls."""
    num_columns = len(source.columns)
    return [
        [None if value is None else str(value) for value in row]
        + [None] * (num_columns - len(row))
        for row in rows
    ]


def _to_arrow_table(source: schemas.Source, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(source.columns, row)) for row in _to_string_rows(source, rows)]
    return pa.Table.from_pylist(
        records, pa.schema([(name, pa.string()) for name in source.columns])
    )


def write_file(
    path: Path, source: schemas.Source, rows: Iterable[tuple], line_ending: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".parquet":
        pq.write_table(_to_arrow_table(source, rows), path)
        return
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=line_ending)
        writer.writerows([source.columns, *_to_string_rows(source, rows)])


def write_extracts(
    output_dir: Path,
    tables: Mapping[str, Iterable[tuple]],
    file_format: str = "parquet",
) -> str:
    for source in ALL_SOURCES:
        write_file(
            output_dir / f"raw_{source.name}.{file_format}",
            source,
            tables.get(source.name, ()),
        )
    review_rows = list(tables.get("review_lines", ()))
    review_table = _to_arrow_table(
        schemas.ORDER_REVIEWS, [row[2:] for row in review_rows]
    )
    review_table = review_table.append_column(
        "source_file", pa.array([row[0] for row in review_rows], pa.string())
    )
    review_table = review_table.append_column(
        "line_number", pa.array([row[1] for row in review_rows], pa.int64())
    )
    pq.write_table(review_table, output_dir / "raw_review_lines.parquet")
    return str(output_dir)


def create_raw_df(
    spark: SparkSession, source: schemas.Source, rows: Iterable[tuple]
) -> DataFrame:
    return create_df(spark, source.text_schema, _to_string_rows(source, rows))


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting ``columns``, and sort them with nulls first."""
    return sorted(collect_rows(df, *columns), key=_sort_key)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False
) -> None:
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql_definition(
    name: str, source_dir: str, definitions: SqlDefinitions = DEFINITIONS
) -> tuple[list[str], list[tuple]]:
    """Run the SQL definition ``name`` in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for source in ALL_SOURCES:
            conn.execute(
                f"CREATE VIEW raw_{source.name} AS FROM '{source_dir}/raw_{source.name}.parquet'"
            )
        result = conn.sql(definitions.statement(name))
        return list(result.columns), result.fetchall()


def assert_matches_definition(
    df: DataFrame, name: str, source_dir: str, definitions: SqlDefinitions = DEFINITIONS
) -> None:
    """Assert that ``df`` has the same rows as the SQL definition, ignoring any extra columns in ``df``."""
    columns, expected = run_sql_definition(name, source_dir, definitions)
    assert_same_rows(collect_rows(df, *columns), expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_on(failing_table: str):
    """Inject a publish failure for ``failing_table`` after its files are written, and expect the block to raise."""
    original_publish = Warehouse._publish

    def publish_or_fail(warehouse, table, version):
        if table == failing_table:
            raise OSError("disk full")
        original_publish(warehouse, table, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk full"
    ):
        patch.setattr(Warehouse, "_publish", publish_or_fail)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
