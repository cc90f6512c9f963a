from __future__ import annotations

import os
from datetime import datetime

import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_definition,
    item,
    order,
    collect_sorted_rows,
    settings,
    create_raw_df,
)
from tillhouse.incremental import customers, orders, queries, reviews
from tillhouse.incremental.upsert import quarantine_updates
from tillhouse.layers.silver import SilverLayer
from tillhouse.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
)
from tillhouse.sources.tables import MONTH_COLUMN, store_table


def _make_out_of_order_batches(spark, source):
    """Split the messy feed into two batches and replay the first one at the end."""
    feed = generate_messy_tables()[source.name]
    return [
        create_raw_df(spark, source, batch)
        for batch in (feed[1::2], feed[::2], feed[1::2])
    ]


def test_quarantine_counts_duplicate_updates_but_ignores_replayed_batches(
    spark, warehouse
):
    first_batch = [(None,)] * 3
    second_batch = [(None,), (*order("o1"), "2018-01-01")]
    for batch in (first_batch, second_batch, first_batch):
        quarantine_updates(
            warehouse,
            create_raw_df(spark, ORDER_UPDATES, batch),
            ORDER_UPDATES,
            "order_id",
        )
    assert collect_sorted_rows(
        warehouse.read("quarantine.order_updates"), "copies"
    ) == [(1,), (3,)]


def test_single_customer_update_rewrites_one_history_bucket(spark, warehouse, extracts):
    input_dir = extracts(customers=[(f"c{i}", "u1") for i in range(100)])
    customers.initialize_customer_history(
        warehouse, SilverLayer.open(spark, input_dir).table(CUSTOMERS)
    )
    files_before = set(warehouse.read(customers.HISTORY_TABLE).inputFiles())
    update_df = create_raw_df(
        spark, CUSTOMER_UPDATES, [("c7", "u2", 1, "alba", "aa", "2018-01-01")]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        customers.merge_customer_updates(warehouse, update_df)
    assert (
        len(files_before),
        len(files_before - set(warehouse.read(customers.HISTORY_TABLE).inputFiles())),
    ) == (8, 1)
    assert customers.read_history(warehouse).count() == 101


def test_ties_across_batches_are_broken_by_raw_values(spark, warehouse, empty_dir):
    store_table(
        warehouse, "silver.orders", SilverLayer.open(spark, empty_dir).table(ORDERS)
    )
    for status in ("Shipped", "approved", "Delivered"):
        update = (*order("o1", status=status), "2018-01-01")
        orders.merge_order_updates(
            warehouse, create_raw_df(spark, ORDER_UPDATES, [update])
        )
    assert collect_sorted_rows(warehouse.read("silver.orders"), "order_status") == [
        ("approved",)
    ]


def test_sales_refresh_inserts_deletes_and_moves_rows_in_affected_partitions_only(
    spark, warehouse, extracts
):
    purchase_dates = {
        "stays": "2017-01-05",
        "moves": "2017-02-05",
        "vanishes": "2017-03-05",
    }
    input_dir = extracts(
        orders=[order(order_id, day) for order_id, day in purchase_dates.items()],
        order_items=[item(order_id) for order_id in (*purchase_dates, "appears")],
    )
    silver = SilverLayer.open(spark, input_dir)
    for source in (ORDERS, ORDER_ITEMS):
        store_table(warehouse, f"silver.{source.name}", silver.table(source))
    warehouse.replace(
        orders.SALES_FACT_TABLE,
        orders.build_dated_sale_lines(silver.table(ORDER_ITEMS), silver.table(ORDERS)),
        MONTH_COLUMN,
    )
    files_before = set(warehouse.read(orders.SALES_FACT_TABLE).inputFiles())

    changes = [
        order("moves", "2017-04-05"),
        order("vanishes", None),
        order("appears", "2017-05-05"),
    ]
    updates_df = create_raw_df(
        spark, ORDER_UPDATES, [(*change, "2018-01-01") for change in changes]
    )
    orders.merge_order_updates(warehouse, updates_df)
    for _ in range(2):
        orders.refresh_changed_sales(warehouse, updates_df)
        sales_df = warehouse.read(orders.SALES_FACT_TABLE)
        assert collect_sorted_rows(sales_df, MONTH_COLUMN, "order_id") == [
            (201701, "stays"),
            (201704, "moves"),
            (201705, "appears"),
        ]
        assert [
            f"{MONTH_COLUMN}=201701" in path
            for path in files_before & set(sales_df.inputFiles())
        ] == [True]


@pytest.mark.usefixtures("many_slices")
def test_customer_merge_handles_split_and_replayed_batches(spark, warehouse, messy_dir):
    customers.initialize_customer_history(
        warehouse, SilverLayer.open(spark, messy_dir).table(CUSTOMERS)
    )
    for batch_df in _make_out_of_order_batches(spark, CUSTOMER_UPDATES):
        customers.merge_customer_updates(warehouse, batch_df)
    assert_matches_definition(
        warehouse.read(customers.HISTORY_TABLE), "customer_history", messy_dir
    )
    reasons_df = (
        warehouse.read("quarantine.customer_updates").select("reject_reason").distinct()
    )
    assert collect_sorted_rows(reasons_df) == [("missing_change_time",), ("null_key",)]


def test_late_arriving_address_change_turns_noop_update_into_new_version(
    spark, warehouse, extracts
):
    original_row = ("c1", "u1", 1, "alba", "aa")
    relocated_row = ("c1", "u1", 2, "bruma", "bb")
    customers.initialize_customer_history(
        warehouse,
        SilverLayer.open(spark, extracts(customers=[original_row])).table(CUSTOMERS),
    )
    customers.merge_customer_updates(
        warehouse,
        create_raw_df(spark, CUSTOMER_UPDATES, [(*original_row, "2018-03-01")]),
    )
    assert warehouse.read(customers.HISTORY_TABLE).count() == 1
    customers.merge_customer_updates(
        warehouse,
        create_raw_df(spark, CUSTOMER_UPDATES, [(*relocated_row, "2018-02-01")]),
    )
    february = datetime(2018, 2, 1)
    march = datetime(2018, 3, 1)
    assert collect_sorted_rows(
        warehouse.read(customers.HISTORY_TABLE),
        "version_number",
        "customer_city",
        "valid_from",
        "valid_to",
    ) == [
        (1, "alba", None, february),
        (2, "bruma", february, march),
        (3, "alba", march, None),
    ]


def test_each_review_file_is_appended_once_until_the_table_is_reloaded(
    spark, warehouse, extracts, tmp_path
):
    def write_review_file(subdir, file_name):
        # Synthetic data: a duplicated review and a truncated record.
        path = tmp_path / "inbox" / subdir / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "a,b,c,d,e,f,g\n" + "r1,o1,5,, fine ,2018-01-01,\n" * 2 + "r2,o2\n"
        )
        return path

    def ingest_and_collect():
        reviews.append_review_files(warehouse, str(tmp_path / "inbox" / "*"))
        malformed_rows = collect_sorted_rows(
            warehouse.read(reviews.MALFORMED_RECORDS_TABLE), "file_name"
        )
        return (
            collect_sorted_rows(
                warehouse.read(reviews.SILVER_REVIEWS_TABLE),
                "source_file",
                "review_comment_message",
            ),
            malformed_rows,
        )

    initial_df = SilverLayer.open(
        spark, extracts(order_reviews=[("r1", "o1", 5, None, "fine")])
    ).table(ORDER_REVIEWS)
    store_table(warehouse, reviews.SILVER_REVIEWS_TABLE, initial_df)
    write_review_file("monday", "a.csv")
    assert ingest_and_collect() == (
        [(None, "fine"), *[("a.csv", "fine")] * 2],
        [("a.csv",)],
    )

    write_review_file("tuesday", "a.csv")
    os.utime(write_review_file("tuesday", "old.csv"), (10**9, 10**9))
    expected = (
        [(None, "fine"), *[("a.csv", "fine")] * 2, *[("old.csv", "fine")] * 2],
        [("a.csv",), ("old.csv",)],
    )
    assert ingest_and_collect() == expected
    assert ingest_and_collect() == expected

    store_table(warehouse, reviews.SILVER_REVIEWS_TABLE, initial_df)
    assert ingest_and_collect() == expected
