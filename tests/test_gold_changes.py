"""Tests for reloading a live gold layer and merging order updates into it."""

from __future__ import annotations

from tests.messy import generate_messy_tables
from tests.support import failing_on, item, order, collect_sorted_rows, create_raw_df
from tillhouse.analytics.mart import StoredMart
from tillhouse.analytics.products import top_categories
from tillhouse.incremental.gold import merge_updates_into_gold
from tillhouse.layers.silver import SilverLayer
from tillhouse.plans import refresh
from tillhouse.plans.loads import FACTS
from tillhouse.quality.reconciliation import summarize_facts_by_order
from tillhouse.schemas import ORDER_UPDATES, PRODUCTS
from tillhouse.sources.tables import store_table
from tillhouse.sources.warehouse import Warehouse, quarantine_of


def _create_updates_df(spark, *orders):
    return create_raw_df(spark, ORDER_UPDATES, [(*row, "2018-01-01") for row in orders])


def test_readers_see_previous_snapshot_until_reload_completes(
    spark, warehouse, extracts
):
    def query_gold():
        reader = Warehouse(spark, warehouse.root.path)
        reader.register_views("gold")
        sql_df = spark.sql(
            "SELECT * FROM gold_fact_sales JOIN gold_dim_product USING (product_key)"
        )
        return collect_sorted_rows(
            top_categories(StoredMart(reader))
        ), collect_sorted_rows(sql_df, "product_category_name")

    input_dir = extracts(
        orders=[order("o1")], order_items=[item("o1")], products=[("p1", "toys")]
    )
    refresh.build_from_silver(SilverLayer.open(spark, input_dir), warehouse)
    existing_reader = StoredMart(warehouse)
    updated_products_df = SilverLayer.open(
        spark, extracts(products=[("p0", "unsold"), ("p1", "games")])
    ).table(PRODUCTS)
    store_table(warehouse, "silver.products", updated_products_df)

    with failing_on("gold.fact_sales"):
        refresh.reload_gold(warehouse)
    assert query_gold() == ([("toys", 10)], [("toys",)])
    assert refresh.reload_gold(warehouse).attempt == 2
    assert query_gold() == ([("games", 10)], [("games",)])
    assert collect_sorted_rows(top_categories(existing_reader)) == [("toys", 10)]


def test_merge_updates_quarantine_without_rewriting_unaffected_partitions(
    spark, warehouse, extracts
):
    purchase_dates = {"stays": "2017-01-05", "loses": "2017-02-05", "gains": None}
    input_dir = extracts(
        orders=[order(order_id, day) for order_id, day in purchase_dates.items()],
        order_items=[item(order_id) for order_id in (*purchase_dates, "new")],
        order_payments=[("new", 1, "voucher")],
        order_reviews=[("r1", "new", 5), ("r2", "stays", 5, None, None, "2017-01-09")],
        customers=[("c1", "u1")],
    )
    refresh.build_from_silver(SilverLayer.open(spark, input_dir), warehouse)
    summary_before = collect_sorted_rows(summarize_facts_by_order(warehouse))
    january_files = {
        table: {
            path for path in warehouse.read(table).inputFiles() if "=201701" in path
        }
        for table in FACTS
    }
    updates_df = _create_updates_df(
        spark,
        order("loses", estimate=None),
        order("gains", status="Canceled"),
        order("new"),
    )

    with failing_on("gold.fact_geolocation"):
        merge_updates_into_gold(warehouse, updates_df)
    assert collect_sorted_rows(summarize_facts_by_order(warehouse)) == summary_before
    merge_updates_into_gold(warehouse, updates_df)
    columns = (
        "order_id",
        "order_status",
        "sale_lines",
        "paid_lines",
        "review_rows",
        "rejected_rows",
    )
    assert collect_sorted_rows(summarize_facts_by_order(warehouse), *columns) == [
        ("gains", "canceled", 1, 0, 0, 0),
        ("loses", "delivered", 0, 0, 0, 1),
        ("new", "delivered", 1, 1, 1, 0),
        ("stays", "delivered", 1, 0, 1, 0),
    ]
    assert all(
        files and files <= set(warehouse.read(table).inputFiles())
        for table, files in january_files.items()
    )


def test_split_and_replayed_batches_match_full_rebuild(spark, warehouse, messy_dir):
    def collect_facts():
        tables = [*FACTS, *map(quarantine_of, FACTS)]
        return {
            table: collect_sorted_rows(
                warehouse.read(table).drop("order_header_sk", "dwh_create_date")
            )
            for table in tables
        }

    refresh.build_from_silver(SilverLayer.open(spark, messy_dir), warehouse)
    feed = generate_messy_tables()["order_updates"]
    for batch in (feed[60:], feed[:100]):
        merge_updates_into_gold(warehouse, create_raw_df(spark, ORDER_UPDATES, batch))
    merged_facts = collect_facts()
    assert (
        warehouse.read("gold.fact_order_header")
        .groupBy("order_header_sk")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    refresh.reload_gold(warehouse)
    assert merged_facts == collect_facts()
