"""End-to-end tests of the warehouse refresh from CSV files: output, audit log, idempotency and resumption."""

from __future__ import annotations

import re

import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    get_executed_plan,
    failing_on,
    create_df,
    item,
    collect_sorted_rows,
    write_extracts,
)
from tillhouse.analytics import customers, products, revenue, sellers
from tillhouse.analytics.mart import StoredMart
from tillhouse.plans import loads, refresh, repair
from tillhouse.plans.run import LoadRun, read_audit
from tillhouse.quality.constraints import ConstraintViolation, check_gold_constraints
from tillhouse.schemas import GOLD_TABLES, TABLE_SCHEMAS, SOURCES
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def csv_extracts(spark, tmp_path_factory):
    return Extracts(
        spark,
        write_extracts(tmp_path_factory.mktemp("csv"), generate_messy_tables(), "csv"),
        "csv",
    )


@pytest.fixture(scope="module")
def refreshed(spark, csv_extracts, tmp_path_factory):
    return refresh.refresh_warehouse(
        csv_extracts, Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    )


def _snapshot_tables(warehouse):
    """Collect the rows of every silver and gold table, excluding load timestamps."""
    return {
        table: collect_sorted_rows(
            warehouse.read(table).drop("dwh_create_date", "dwh_start_date")
        )
        for table in TABLE_SCHEMAS
    }


@pytest.fixture(scope="module")
def undisturbed(refreshed):
    return _snapshot_tables(refreshed.warehouse)


def test_audit_log_records_row_counts_and_durations(refreshed):
    completed_df = refreshed.audit().filter("status = 'done'")
    jobs = collect_sorted_rows(
        completed_df.filter("table_name IS NULL AND seconds > 0"), "job"
    )
    assert jobs == [
        ("load_bronze",),
        ("load_gold",),
        ("load_silver",),
        ("refresh_warehouse",),
        ("repair_gold",),
    ]
    report = collect_sorted_rows(refresh.refresh_report(refreshed))
    assert len(report) == 28
    assert all(
        refreshed.warehouse.read(f"{layer}.{table}").count() == row_count
        for layer, table, row_count, _ in report
    )


def test_repair_is_idempotent(refreshed, undisturbed):
    rerun = LoadRun.start(refreshed.warehouse)
    repair.clean_dim_product(rerun)
    repair.repair_gold(rerun)
    assert _snapshot_tables(refreshed.warehouse) == undisturbed


def test_stored_sales_queries_prune_scans_and_avoid_shuffling_by_order(refreshed):
    mart = StoredMart(refreshed.warehouse)
    revenue_plan = get_executed_plan(revenue.monthly_revenue(mart))
    assert (
        "ReadSchema: struct<order_purchase_time_key:int,price:decimal(10,2)>"
        in revenue_plan
    )
    assert "order_id" not in revenue_plan
    inventory_plan = get_executed_plan(products.dead_inventory(mart))
    assert "GreaterThanOrEqual(order_purchase_time_key,20180630)" in inventory_plan
    assert re.search(
        r"PartitionFilters: \[[^\]]*purchase_month#\d+ >= 201806", inventory_plan
    )


def test_gold_constraint_check_reports_all_rules_and_detects_violations(
    refreshed, warehouse
):
    for table in GOLD_TABLES:
        warehouse.replace(table, refreshed.warehouse.read(table).filter("false"))
    seller_rows = [
        (1, "s1", "📦" * 100, "x" * 51),
        (1, "", None, "x" * 53),
        (None, None),
        (None, "s4"),
    ]
    schema = (
        "seller_key bigint, seller_id string, seller_city string, seller_state string"
    )
    warehouse.replace(
        "gold.dim_seller", create_df(warehouse.spark, schema, seller_rows)
    )

    report = collect_sorted_rows(check_gold_constraints(warehouse))
    assert len({row[:3] for row in report}) == len(report) == 71
    assert [row for row in report if row[4]] == [
        ("dim_seller", "seller_id", "missing", 4, 1, None),
        ("dim_seller", "seller_key", "missing", 4, 2, None),
        ("dim_seller", "seller_key", "repeated_key", 4, 2, None),
        ("dim_seller", "seller_state", "too_long", 4, 2, 53),
    ]
    with pytest.raises(ConstraintViolation, match="7 values"):
        check_gold_constraints(warehouse, strict=True)


def test_interrupted_refresh_resumes_without_rewriting_completed_tables(
    csv_extracts, warehouse, undisturbed
):
    with failing_on("gold.fact_sales"):
        refresh.refresh_warehouse(csv_extracts, warehouse)
    assert not warehouse.exists("gold.fact_sales")
    failures = collect_sorted_rows(
        read_audit(warehouse).filter("error = 'OSError: disk full'"),
        "job",
        "table_name",
    )
    assert failures == [
        ("load_gold", None),
        ("load_gold", "gold.fact_sales"),
        ("refresh_warehouse", None),
    ]

    restarted = Warehouse(warehouse.spark, warehouse.root.path)
    report = refresh.refresh_report(refresh.refresh_warehouse(csv_extracts, restarted))
    assert collect_sorted_rows(
        report.filter("layer <> 'gold'").select("written_in_run").distinct()
    ) == [(1,)]
    assert collect_sorted_rows(
        report.filter("table_name = 'fact_sales'"), "written_in_run"
    ) == [(2,)]
    assert {
        restarted.version(table).number for table in restarted.tables("silver")
    } == {1}
    assert _snapshot_tables(restarted) == undisturbed
    assert warehouse.spark.table("gold_fact_sales").count() == len(
        undisturbed["gold.fact_sales"]
    )


def test_resumes_only_incomplete_runs_with_matching_settings(warehouse):
    def resume_run(**settings):
        run = LoadRun.resume(warehouse, "job", settings)
        return run, (run.number, run.attempt)

    assert [resume_run(day=1)[1], resume_run(day=1)[1], resume_run(day=2)[1]] == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    run, _ = resume_run(day=2)
    with run.audited("job"):
        pass
    assert resume_run(day=2)[1] == (3, 1)


def test_missing_extract_fails_refresh_and_is_audited(spark, warehouse, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh.refresh_warehouse(
            Extracts(spark, tmp_path / "nothing", "csv"), warehouse
        )
    assert warehouse.tables("silver") == []
    assert (
        read_audit(warehouse)
        .filter("job = 'load_bronze' AND error LIKE '%PATH_NOT_FOUND%'")
        .count()
        > 1
    )


def test_strict_refresh_fails_on_constraint_violation_before_loading_gold(
    spark, extracts, warehouse
):
    with pytest.raises(ConstraintViolation):
        refresh.refresh_warehouse(
            Extracts(spark, extracts(order_items=[item("o1", price=-1)])),
            warehouse,
            strict=True,
        )
    assert warehouse.tables("gold") == []


def test_bronze_report_distinguishes_blanks_from_parse_failures_and_reload_overwrites(
    spark, extracts, warehouse
):
    folder = extracts(
        order_items=[item("o1", price=price) for price in ("1", "", " ", None, "n/a")]
    )
    for _ in range(2):
        run = LoadRun.start(warehouse)
        loads.load_bronze(run, Extracts(spark, folder))
        report = loads.bronze_report(run)
        assert report.count() == 52
        assert collect_sorted_rows(report.filter("column_name = 'price'")) == [
            ("order_items", "price", 5, 4, 1)
        ]
    assert warehouse.read("bronze.order_items").count() == 5
