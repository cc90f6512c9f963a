"""Tests for the analytics queries: hand-computed results, error bounds and query plan properties."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    run_sql_definition,
    get_executed_plan,
    collect_rows,
    item,
    order,
    collect_sorted_rows,
    settings,
)
from tillhouse.analytics import products, queries
from tillhouse.analytics.mart import ExtractMart


def _buyers(count, revenue_fn):
    """Build source tables for ``count`` customers, each with one order and a distinct city."""
    suffixes = [f"{index:03d}" for index in range(count)]
    return {
        "customers": [(f"c{n}", f"u{n}", 1, f"city {n}", "aa") for n in suffixes],
        "orders": [order(f"o{n}", customer=f"c{n}") for n in suffixes],
        "order_items": [
            item(f"o{n}", product=f"p{n}", price=revenue_fn(int(n))) for n in suffixes
        ],
        "products": [(f"p{n}",) for n in suffixes],
    }


def test_top_decile_product_count_rounds_up(spark, extracts):
    result_df = queries.product_revenue_concentration(
        spark, extracts(**_buyers(11, lambda index: index + 1))
    )
    assert collect_sorted_rows(result_df) == [(21, 66, pytest.approx(100 * 21 / 66))]


def test_top_percent_customers_rounds_up_and_breaks_ties_by_id(spark, extracts):
    result_df = queries.top_percent_customers(
        spark, extracts(**_buyers(101, lambda _: 5))
    )
    assert collect_rows(result_df) == [("u000", 5), ("u001", 5)]


def test_city_pareto_requires_at_least_five_cities(spark, extracts):
    four_cities_dir, five_cities_dir = (
        extracts(**_buyers(count, lambda index: index)) for count in (4, 5)
    )
    assert collect_sorted_rows(queries.city_pareto(spark, four_cities_dir)) == []
    assert collect_sorted_rows(queries.city_pareto(spark, five_cities_dir)) == [
        ("city 004", 4, 10, 0.2)
    ]


def test_basket_pairs_multiply_unit_counts_across_categories(spark, extracts):
    line_items = [item("o1", 1, "p1"), item("o1", 2, "p1"), item("o1", 3, "p2")]
    source_dir = extracts(
        orders=[order("o1")],
        order_items=line_items,
        products=[("p1", "toys"), ("p2", None)],
    )
    assert collect_sorted_rows(queries.basket_pairs(spark, source_dir)) == [
        ("toys", "Uncategorized", 2)
    ]


def test_ratings_are_truncated_and_revenue_is_weighted_by_review_count(spark, extracts):
    source_dir = extracts(
        orders=[order("o1")],
        order_items=[item("o1")],
        products=[("p1",)],
        sellers=[("s1",)],
        order_reviews=[("r1", "o1", score) for score in (1, 2, 2, 2, 2, 2)],
    )
    assert collect_sorted_rows(queries.lowest_rated_products(spark, source_dir)) == [
        ("p1", 1)
    ]
    assert collect_sorted_rows(queries.risky_sellers(spark, source_dir)) == [
        ("s1", Decimal(60), 1, Decimal(10))
    ]


def test_growth_skips_months_without_sales(spark, extracts):
    source_dir = extracts(
        orders=[order("o1", "2017-01-05"), order("o2", "2017-03-05")],
        order_items=[item("o1", price=100), item("o2", price=150)],
    )
    growth_df = queries.revenue_growth_mom(spark, source_dir)
    assert collect_sorted_rows(growth_df, "calendar_month", "growth_percentage") == [
        (1, None),
        (3, 50),
    ]


@pytest.mark.parametrize(
    ("hour", "dead"), [(0, ["UNKNOWN", "p1"]), (9, ["UNKNOWN", "p1", "p2"])]
)
def test_dead_inventory_cutoff_preserves_time_of_day(spark, extracts, hour, dead):
    source_dir = extracts(
        orders=[order("o1", "2018-02-27"), order("o2", "2018-02-28 12:00:00")],
        order_items=[item("o1", product="p1"), item("o2", product="p2")],
        products=[("p1",), ("p2",)],
    )
    result_df = products.dead_inventory(
        ExtractMart.open(spark, source_dir), as_of=datetime(2018, 8, 31, hour)
    )
    assert [product for product, _ in collect_sorted_rows(result_df)] == dead


@pytest.mark.parametrize("folder", ["large_sample_dir", "messy_dir"])
class TestEstimates:
    @pytest.fixture
    def source_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def test_best_seller_estimates_are_within_error_bounds(self, spark, source_dir):
        exact_counts = Counter(
            row[2]
            for row in run_sql_definition("bronze_order_items", source_dir)[1]
            if row[2] is not None
        )
        total = exact_counts.total()
        estimates = collect_rows(
            queries.approx_best_selling_products(spark, source_dir)
        )
        assert {row[0] for row in estimates} >= {
            product for product, count in exact_counts.items() if count >= 0.005 * total
        }
        for product, approx_count, total_lines in estimates:
            assert exact_counts[product] >= 0.004 * total
            assert (approx_count, total_lines) == (
                pytest.approx(exact_counts[product], abs=0.001 * total),
                total,
            )


@pytest.mark.parametrize(
    "query",
    [
        queries.sales_by_state,
        queries.risky_sellers,
        queries.bought_together,
        queries.cohort_retention,
    ],
)
def test_plans_avoid_python_udfs_and_force_broadcast_only_for_calendar(
    spark, messy_dir, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, messy_dir))
    assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert set(re.findall(r"BroadcastHashJoin \[([a-z_]+)", plan)) <= {
        "order_purchase_time_key"
    }


@pytest.mark.parametrize("view", ["product_ratings", "product_activity"])
def test_ratings_scan_each_extract_once(spark, messy_dir, view):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        plan = get_executed_plan(
            getattr(ExtractMart.open(spark, messy_dir), view)()
        ).partition("Initial Plan")[0]
    assert sorted(re.findall(r"raw_(\w+)\.parquet", plan)) == [
        "order_items",
        "order_reviews",
        "orders",
        "products",
    ]


def test_orders_by_hour_prunes_columns_after_purchase_timestamp(spark, messy_dir):
    scanned_columns = re.search(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(queries.orders_by_hour(spark, messy_dir)),
    )[1]
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
    ]


def test_best_seller_sketch_reads_only_product_id(spark, messy_dir):
    plan = get_executed_plan(queries.approx_best_selling_products(spark, messy_dir))
    assert "ReadSchema: struct<product_id:string>" in plan
