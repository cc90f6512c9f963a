"""Primary key, foreign key and column constraints. Parquet does not enforce them, so they are checked with queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.columns import assign, project, summarize, union_all
from tillhouse.operators.dedup import find_duplicate_candidates
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.screening import any_null
from tillhouse.schemas import GOLD_TABLES, TABLE_SCHEMAS, Source
from tillhouse.session import run_concurrently, materialize_to_parquet
from tillhouse.sources.warehouse import Warehouse


class ConstraintViolation(Exception):
    """Raised when stored data violates an enforced constraint."""


class ForeignKey(NamedTuple):
    """A constraint that every ``column`` value in the ``child`` table exists in the ``parent`` table."""

    name: str
    child: str
    parent: str
    column: str
    enforced: bool = False


GOLD_PRIMARY_KEYS = {
    "gold.dim_customer": "customer_key",
    "gold.dim_product": "product_key",
    "gold.dim_seller": "seller_key",
    "gold.dim_payment_type": "payment_key",
    "gold.dim_geolocation": "geolocation_key",
    "gold.dim_time": "time_key",
    "gold.fact_order_header": "order_id",
}
GOLD_FOREIGN_KEYS = (
    ForeignKey(
        "reviews_order", "gold.fact_order_reviews", "gold.fact_order_header", "order_id"
    ),
    ForeignKey(
        "geolocation_order",
        "gold.fact_geolocation",
        "gold.fact_order_header",
        "order_id",
    ),
    ForeignKey("sales_order", "gold.fact_sales", "gold.fact_order_header", "order_id"),
    ForeignKey(
        "customer_location",
        "gold.dim_customer",
        "gold.dim_geolocation",
        "geolocation_key",
    ),
    ForeignKey(
        "seller_location", "gold.dim_seller", "gold.dim_geolocation", "geolocation_key"
    ),
    ForeignKey(
        "sales_payment", "gold.fact_sales", "gold.dim_payment_type", "payment_key"
    ),
    ForeignKey(
        "reviews_product",
        "gold.fact_order_reviews",
        "gold.dim_product",
        "product_key",
        enforced=True,
    ),
)

# Maximum lengths of silver string columns, in characters.
MAX_LENGTHS = {
    "orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 50},
    "order_reviews": {"review_id": 500, "order_id": 500, "review_comment_title": 500},
    "customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_city": 100,
        "customer_state": 50,
    },
    "sellers": {"seller_id": 50, "seller_city": 100, "seller_state": 50},
    "products": {"product_id": 50, "product_category_name_english": 100},
    "geolocation": {"geolocation_city": 100, "geolocation_state": 50},
    "category_translation": {
        "product_category_name": 100,
        "product_category_name_english": 100,
    },
}
# Columns that are nullable in silver but required by gold.
REQUIRED_BY_GOLD = {
    "orders": ("order_purchase_timestamp", "order_estimated_delivery_date"),
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_type",),
    "order_reviews": ("review_id",),
    "geolocation": ("geolocation_city", "geolocation_state"),
}

# Maximum lengths of gold string columns, in characters.
DEFAULT_GOLD_LENGTH = 50
GOLD_LENGTHS = {
    "geolocation_city": 255,
    "geolocation_state": 255,
    "review_id": 250,
    "order_id": 150,
    "customer_city": 100,
    "seller_city": 100,
    "product_category_name": 100,
    "order_status": 20,
    "day_of_week": 10,
}
# Non-nullable gold columns. For tables not listed here, all columns except GOLD_OPTIONAL are required.
GOLD_REQUIRED = {
    "gold.dim_customer": ("customer_key", "customer_id"),
    "gold.dim_product": ("product_key", "product_id"),
    "gold.dim_seller": ("seller_key", "seller_id"),
    "gold.dim_payment_type": ("payment_key", "payment_type"),
    "gold.dim_geolocation": ("geolocation_key", "geolocation_zip_code_prefix"),
    "gold.fact_order_header": (
        "order_header_sk",
        "customer_key",
        "purchase_time_key",
        "order_id",
    ),
}
GOLD_OPTIONAL = ("review_comment_length", "delivery_time_days", "is_weekend")

GOLD_VIOLATIONS_TABLE = "quality.gold_violations"
FOREIGN_KEY_REPORT_TABLE = "quality.foreign_keys"
COLUMN_VIOLATIONS_TABLE = "quality.column_violations"

_RULE_KEYS = ["table_name", "column_name", "rule_name"]


def key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key that contains a null or is duplicated, with its total and distinct row counts."""
    row_counts_df = summarize(rows, *rows.columns, _copies="count(*)")
    key_counts_df = summarize(
        row_counts_df, *key, row_count="sum(_copies)", distinct_rows="count(*)"
    )
    invalid_df = key_counts_df.filter(f"{any_null(*key)} OR row_count > 1")
    return assign(
        invalid_df, violation=f"IF({any_null(*key)}, 'null_key', 'repeated_key')"
    )


def find_source_key_violations(bronze: Mapping[Source, DataFrame]) -> DataFrame:
    """Union the key violations of the typed sources. Each key is an ID plus, for some tables, a sequence number."""
    return union_all(
        project(
            key_violations(df, source.key),
            f"'{source.name}' AS table_name",
            f"{source.key[0]} AS key_id",
            f"CAST({source.key[1] if len(source.key) > 1 else 'NULL'} AS int) AS key_number",
            "violation",
            "row_count",
            "distinct_rows",
        )
        for source, df in bronze.items()
    )


def foreign_key_report(
    child: DataFrame, parent: DataFrame, key: ForeignKey
) -> DataFrame:
    """Return one row with the child's total, null-key and orphan row counts. Null keys are not violations."""
    key_counts_df = summarize(child, key.column, copies="count(*)")
    joined_df = key_counts_df.join(
        project(parent, key.column, known="true").distinct(), key.column, "left"
    )
    return summarize(
        joined_df,
        foreign_key=f"'{key.name}'",
        child_rows="coalesce(sum(copies), 0)",
        null_rows=f"coalesce(sum(copies) FILTER (WHERE {key.column} IS NULL), 0)",
        orphan_rows=f"coalesce(sum(copies) FILTER (WHERE {key.column} IS NOT NULL AND known IS NULL), 0)",
        is_enforced=str(key.enforced),
    )


def check_foreign_keys(
    warehouse: Warehouse, keys: Sequence[ForeignKey] = GOLD_FOREIGN_KEYS
) -> DataFrame:
    """Write and return the foreign key report for ``keys``. Raise only if an enforced key has orphan rows."""
    report = union_all(
        foreign_key_report(warehouse.read(key.child), warehouse.read(key.parent), key)
        for key in keys
    )
    counts = warehouse.replace(
        FOREIGN_KEY_REPORT_TABLE,
        report,
        counters={"fatal": "sum(IF(is_enforced, orphan_rows, 0))"},
    )
    if counts["fatal"]:
        raise ConstraintViolation(
            f"{counts['fatal']} rows break an enforced foreign key; see {FOREIGN_KEY_REPORT_TABLE}."
        )
    return warehouse.read(FOREIGN_KEY_REPORT_TABLE)


def _find_duplicate_key_candidates(rows: DataFrame, key: str) -> DataFrame:
    """Return ``key`` for a superset of the rows where it is null or duplicated. Strings are prefiltered by their shorter hashes."""
    keys_df = rows.select(key)
    return (
        find_duplicate_candidates(keys_df, [key])
        if keys_df.dtypes[0][1] == "string"
        else keys_df
    )


def check_primary_key(warehouse: Warehouse, table: str, key: str) -> None:
    """Raise ``ConstraintViolation`` if ``key`` is null or duplicated in the stored table."""
    if not key_violations(
        _find_duplicate_key_candidates(warehouse.read(table), key), [key]
    ).isEmpty():
        raise ConstraintViolation(f"{key} is null or repeated in {table}.")


def verify_gold(warehouse: Warehouse) -> None:
    """Raise ``ConstraintViolation`` if a gold primary key or enforced foreign key is violated."""
    checks = [
        partial(check_primary_key, warehouse, table, key)
        for table, key in GOLD_PRIMARY_KEYS.items()
    ]
    run_concurrently(warehouse.spark, [partial(check_foreign_keys, warehouse), *checks])


def column_violations(
    rows: DataFrame, max_lengths: Mapping[str, int], required: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and violated rule: column_name, rule_name, the value's length and the row JSON."""
    rules = [
        (name, "too_long", f"length({name}) > {limit}", f"length({name})")
        for name, limit in max_lengths.items()
    ]
    rules += [
        (name, "missing", f"{name} IS NULL", "CAST(NULL AS int)") for name in required
    ]
    violation_exprs = ", ".join(
        f"IF({predicate}, named_struct('column_name', '{name}', 'rule_name', '{rule}', 'length', {length}), NULL)"
        for name, rule, predicate, length in rules
    )
    invalid_df = rows.filter(" OR ".join(predicate for _, _, predicate, _ in rules))
    violations_df = project(
        invalid_df,
        f"inline(array({violation_exprs}))",
        offending_row="to_json(struct(*))",
    )
    return violations_df.filter("rule_name IS NOT NULL")


def _store_violations(
    warehouse: Warehouse, table: str, violations: DataFrame, strict: bool
) -> DataFrame:
    violation_count = warehouse.replace(table, violations)["rows"]
    if strict and violation_count:
        raise ConstraintViolation(
            f"{violation_count} values break a rule; see {table}."
        )
    return summarize(
        warehouse.read(table), *_RULE_KEYS, violations="count(*)", longest="max(length)"
    )


def check_columns(
    warehouse: Warehouse,
    silver: Mapping[str, DataFrame] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the silver rows that violate a column constraint and return counts per table, column and rule.

    ``silver`` defaults to the stored layer. With ``strict``, any violation raises after the rows are written.
    """
    silver = silver or {name: warehouse.read(f"silver.{name}") for name in MAX_LENGTHS}
    violations_df = union_all(
        assign(
            column_violations(df, MAX_LENGTHS[name], REQUIRED_BY_GOLD.get(name, ())),
            table_name=f"'{name}'",
        )
        for name, df in silver.items()
    )
    return _store_violations(warehouse, COLUMN_VIOLATIONS_TABLE, violations_df, strict)


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows with a duplicate ``key``, in the format of ``column_violations``."""
    key_counts_df = summarize(
        _find_duplicate_key_candidates(rows, key), key, copies="count(*)"
    )
    duplicate_keys_df = materialize_to_parquet(
        key_counts_df.filter("copies > 1").select(key)
    )
    invalid_df = join_skewed(rows, duplicate_keys_df, key, "left_semi")
    return project(
        invalid_df,
        column_name=f"'{key}'",
        rule_name="'repeated_key'",
        offending_row="to_json(struct(*))",
    )


def _check_gold_table(table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: one row per rule with the number of rows checked, and one row per violation."""
    schema = TABLE_SCHEMAS[table]
    key = GOLD_PRIMARY_KEYS.get(table)
    lengths = {
        name: GOLD_LENGTHS.get(name, DEFAULT_GOLD_LENGTH)
        for name, dtype in schema.items()
        if dtype == "string"
    }
    required = GOLD_REQUIRED.get(table) or [
        name for name in schema if name not in GOLD_OPTIONAL
    ]
    rules = [f"('{name}', 'too_long')" for name in lengths] + [
        f"('{name}', 'missing')" for name in required
    ]
    violations_df = column_violations(rows, lengths, required)
    if key:
        rules.append(f"('{key}', 'repeated_key')")
        violations_df = union_all([violations_df, _find_duplicate_keys(rows, key)])
    rules_expr = f"inline(array({', '.join(rules)})) AS (column_name, rule_name)"
    rules_df = project(
        summarize(rows, checked_rows="count(*)"), rules_expr, "checked_rows"
    )
    table_name = repr(table.removeprefix("gold."))
    return assign(rules_df, table_name=table_name), assign(
        violations_df, table_name=table_name
    )


def check_gold_constraints(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Write the gold rows that violate a uniqueness, not-null or length constraint, and report on every rule.

    With ``strict``, any violation raises after the rows are written. The gold tables are not modified.
    """
    gold = warehouse.snapshot()
    checks = [
        partial(
            _check_gold_table, table, gold.read(table).select(*TABLE_SCHEMAS[table])
        )
        for table in GOLD_TABLES
    ]
    rules_df, violations_df = map(
        union_all, zip(*run_concurrently(warehouse.spark, checks))
    )
    violation_counts_df = _store_violations(
        warehouse, GOLD_VIOLATIONS_TABLE, violations_df, strict
    )
    return rules_df.join(violation_counts_df, _RULE_KEYS, "left").fillna(
        0, ["violations"]
    )
