from __future__ import annotations

import json

import pytest

from tests.support import create_df, item, collect_sorted_rows
from tillhouse.quality import queries
from tillhouse.quality.constraints import (
    COLUMN_VIOLATIONS_TABLE,
    FOREIGN_KEY_REPORT_TABLE,
    ConstraintViolation,
    ForeignKey,
    check_foreign_keys,
    check_primary_key,
)


def test_foreign_key_allows_nulls_and_fails_on_orphans_only_when_enforced(
    spark, warehouse
):
    warehouse.replace(
        "t.child", create_df(spark, "key int", [(1,), (2,), (2,), (None,)])
    )
    warehouse.replace("t.parent", create_df(spark, "key int", [(1,), (1,)]))
    foreign_key = ForeignKey("link", "t.child", "t.parent", "key")
    assert collect_sorted_rows(check_foreign_keys(warehouse, [foreign_key])) == [
        ("link", 4, 1, 2, False)
    ]
    with pytest.raises(ConstraintViolation, match="2 rows"):
        check_foreign_keys(warehouse, [foreign_key._replace(enforced=True)])
    assert collect_sorted_rows(warehouse.read(FOREIGN_KEY_REPORT_TABLE)) == [
        ("link", 4, 1, 2, True)
    ]


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_duplicate_or_null_primary_key_fails(spark, warehouse, keys):
    warehouse.replace(
        "t.rows", create_df(spark, "key int, note int", zip(keys, (1, 2)))
    )
    check_primary_key(warehouse, "t.rows", "note")
    with pytest.raises(ConstraintViolation):
        check_primary_key(warehouse, "t.rows", "key")


def test_strict_column_check_stores_violations_before_failing(
    spark, extracts, warehouse
):
    assert (
        collect_sorted_rows(
            queries.check_columns(
                spark, extracts(order_items=[item("📦" * 50)]), strict=True
            )
        )
        == []
    )
    with pytest.raises(ConstraintViolation):
        queries.check_columns(
            spark,
            extracts(order_items=[item("o" * 51, price="-1")]),
            warehouse,
            strict=True,
        )
    violations = collect_sorted_rows(
        warehouse.read(COLUMN_VIOLATIONS_TABLE),
        "column_name",
        "rule_name",
        "length",
        "offending_row",
    )
    assert [row[:3] for row in violations] == [
        ("order_id", "too_long", 51),
        ("price", "missing", None),
    ]
    assert json.loads(violations[1][3])["order_id"] == "o" * 51
