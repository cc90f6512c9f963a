"""Tests for shuffle volume and storage size when tables exceed Spark's auto-broadcast threshold."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    create_df,
    item,
    order,
    collect_sorted_rows,
    settings,
)
from tillhouse import schemas
from tillhouse.analytics.mart import StoredMart
from tillhouse.analytics.orders import canceled_by_payment_type
from tillhouse.incremental.upsert import upsert
from tillhouse.layers import facts
from tillhouse.layers.silver import SilverLayer
from tillhouse.models import recommendations
from tillhouse.operators import dedup, joins
from tillhouse.plans import loads, queries
from tillhouse.plans.run import LoadRun
from tillhouse.quality import constraints
from tillhouse.session import materialize_to_parquet

NUM_ROWS = 2000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def _measure_shuffle(df) -> Counter:
    """Execute ``df`` and return its total shuffle write in ``rows`` and ``bytes``."""

    def sum_shuffle_metrics(node) -> Counter:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_metrics(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_metrics(node.plan())
        metric_names = (
            {"rows": "shuffleRecordsWritten", "bytes": "shuffleBytesWritten"}
            if "ShuffleExchange" in node_type
            else {}
        )
        node_metrics = Counter(
            {
                unit: node.metrics().apply(name).value()
                for unit, name in metric_names.items()
            }
        )
        return sum(
            (sum_shuffle_metrics(children.apply(i)) for i in range(children.size())),
            node_metrics,
        )

    df.collect()
    return sum_shuffle_metrics(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def writes(monkeypatch):
    """Record Parquet writes and return a function that sums their shuffle metrics, filtered by path substring."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring="": sum(
        (_measure_shuffle(df) for path, df in dfs_by_path.items() if substring in path),
        Counter(),
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_key_set_splits_rows_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df = create_df(
        spark, "key int, note string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )
    keys = joins.KeySet(create_df(spark, "key int", [(1,), (1,), (3,), (None,)]), "key")
    assert collect_sorted_rows(keys.matching(df)) == [(1, "a"), (1, "a")]
    assert collect_sorted_rows(keys.others(df)) == [(None, "c"), (2, "b")]


def test_rejected_sales_are_found_without_shuffling_valid_rows(spark, extracts):
    order_ids = [f"o{i}" for i in range(NUM_ROWS)]
    source_dir = extracts(
        orders=[*map(order, order_ids), order("undated", None)],
        order_items=[*map(item, order_ids[1:]), item("o0", price=-1), item("undated")],
    )
    silver = SilverLayer.open(spark, source_dir)
    silver_dfs = [
        materialize_to_parquet(silver.table(source))
        for source in (schemas.ORDER_ITEMS, schemas.ORDERS)
    ]
    dim_dfs = [
        create_df(spark, f"{name}_id string, {name}_key bigint", [])
        for name in ("customer", "product", "seller")
    ]
    rejected_df = facts.fact_sales(*silver_dfs, *dim_dfs).rejected
    assert collect_sorted_rows(rejected_df, "order_id", "reject_reason") == [
        ("o0", "bad_amount"),
        ("undated", "missing_date"),
    ]
    assert _measure_shuffle(rejected_df)["rows"] < 10


def test_stored_ids_are_compressed(spark, warehouse):
    warehouse.replace(
        "t.ids", spark.range(0, NUM_ROWS, 1, 1).selectExpr("md5(string(id)) AS id")
    )
    assert (
        sum(
            file.stat().st_size for file in Path(warehouse.root.path).rglob("*.parquet")
        )
        < 24 * NUM_ROWS
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_in_place_deduplication_matches_standard_deduplication(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rng = random.Random(5)
    rows = [
        tuple(rng.choice([None, *range(cardinality)]) for cardinality in (4, 60, 3))
        for _ in range(300)
    ]
    df = create_df(spark, "value int, id int, line int", rows)
    key_columns = ["id", "line"]
    assert collect_sorted_rows(
        dedup.one_row_per_key_in_place(df, key_columns)
    ) == collect_sorted_rows(dedup.one_row_per_key(df, key_columns))


def test_silver_load_shuffles_only_rows_with_duplicate_keys(
    spark, extracts, warehouse, writes
):
    source_dir = extracts(
        order_items=[*(item(f"o{i}") for i in range(NUM_ROWS)), item("o0", price=99)]
    )
    warehouse.replace(
        "bronze.order_items",
        SilverLayer.open(spark, source_dir).bronze(schemas.ORDER_ITEMS),
    )
    loads.load_silver(LoadRun.start(warehouse), [schemas.ORDER_ITEMS])
    assert collect_sorted_rows(
        warehouse.read("silver.order_items"), "count(*)", "max(price)"
    ) == [(NUM_ROWS, 99)]
    assert 0 < writes("/silver/order_items/")["rows"] < 10


def _make_purchases(spark):
    """Build two purchases in different categories per buyer, plus one buyer's later purchase of the best seller."""
    purchases_df = spark.range(NUM_ROWS).selectExpr(
        "id div 2 AS buyer", "id % 200 AS product", "20180101 AS day"
    )
    return purchases_df.union(
        create_df(spark, "buyer long, product long, day int", [(7, 0, 20180801)])
    ).selectExpr(
        "string(buyer) AS customer_unique_id",
        "string(product) AS product_id",
        "string(product % 8) AS category",
        "day AS order_purchase_time_key",
    )


def test_recommend_products_shuffles_purchases_but_not_candidates(spark):
    recommendations_df = recommendations.recommend_products(
        _make_purchases(spark), prior=2.0
    )
    assert _measure_shuffle(recommendations_df)["rows"] < 2 * NUM_ROWS
    assert len(recommendations_df.collect()) == 5 * NUM_ROWS // 2


def test_recommendations_are_independent_of_basket_size_threshold(spark, monkeypatch):
    rng = random.Random(6)
    purchases = [
        (rng.randrange(60), int(rng.paretovariate(0.4)) % 70) for _ in range(300)
    ]
    rows = [
        (f"u{buyer}", f"p{product}", f"c{product % 4}" if product % 4 else None)
        for buyer, product in purchases
    ]
    history_df = create_df(
        spark, "customer_unique_id string, product_id string, category string", rows
    )

    def run_recommender(basket_size):
        monkeypatch.setattr(recommendations, "BASKET_SIZE", basket_size)
        model = recommendations.Recommender(history_df)
        return (
            [(model.fit_prior(),)],
            collect_sorted_rows(model.recommend(3, 2.0)),
            collect_sorted_rows(model.best_sellers(3)),
        )

    for mixed_basket_rows, large_basket_rows in zip(
        run_recommender(5), run_recommender(0)
    ):
        assert_same_rows(mixed_basket_rows, large_basket_rows)


def test_upsert_does_not_shuffle_unchanged_rows(spark, warehouse, writes):
    warehouse.replace(
        "t.rows", spark.range(NUM_ROWS).selectExpr("id", "'old' AS state")
    )
    upsert(
        warehouse,
        "t.rows",
        create_df(spark, "id long, state string", [(1, "new"), (-1, "new")]),
        "id",
    )
    assert collect_sorted_rows(warehouse.read("t.rows").groupBy("state").count()) == [
        ("new", 2),
        ("old", NUM_ROWS - 1),
    ]
    assert writes()["rows"] < 10


def test_evaluation_shuffles_only_recommendations_for_returning_buyers(spark):
    report_df = recommendations.evaluate_recommendations(_make_purchases(spark))
    assert _measure_shuffle(report_df)["rows"] < 100
    assert collect_sorted_rows(report_df.filter("method = 'best_sellers'")) == [
        ("best_sellers", 5 * NUM_ROWS // 2, 1, 1, 1.0)
    ]


def test_canceled_line_items_are_counted_without_shuffling_fact_sales(spark, warehouse):
    orders_df = spark.range(NUM_ROWS).selectExpr(
        "string(id) AS order_id", "1L AS customer_key", "1L AS payment_key"
    )
    header_exprs = (
        "IF(order_id = '7', 'canceled', 'delivered') AS order_status",
        "now() AS order_purchase_timestamp",
    )
    header_exprs += ("1 AS time_to_approve_hours", "20180101 AS purchase_time_key")
    sales_exprs = (
        "20180101 AS order_purchase_time_key",
        "10.0 AS price",
        "1.0 AS freight_value",
    )
    warehouse.replace(
        "gold.fact_order_header", orders_df.selectExpr("*", *header_exprs)
    )
    warehouse.replace("gold.fact_sales", orders_df.selectExpr("*", *sales_exprs))
    warehouse.replace(
        "gold.dim_payment_type",
        create_df(spark, "payment_key long, payment_type string", [(1, "voucher")]),
    )
    counts_df = canceled_by_payment_type(StoredMart(warehouse))
    assert _measure_shuffle(counts_df)["rows"] < 10
    assert collect_sorted_rows(counts_df) == [("voucher", 1)]


def test_customers_and_shipments_join_geolocation_without_shuffle(spark, warehouse):
    geolocation_schema = (
        "geolocation_key long, geolocation_city string, geolocation_state string"
    )
    warehouse.replace(
        "gold.dim_geolocation",
        create_df(spark, geolocation_schema, [(1, "town", "qa")]),
    )
    warehouse.replace(
        "gold.dim_customer",
        spark.range(NUM_ROWS).selectExpr("id customer_key", "id % 2 geolocation_key"),
    )
    warehouse.replace(
        "gold.fact_geolocation",
        spark.range(NUM_ROWS).selectExpr("id % 2 AS customer_geolocation_key"),
    )
    for joined_df in (
        StoredMart(warehouse).customer_places(),
        StoredMart(warehouse).shipments(),
    ):
        assert not _measure_shuffle(joined_df)
        assert collect_sorted_rows(joined_df, "geolocation_state") == [("qa",)] * (
            NUM_ROWS // 2
        )


def _make_long_ids(spark):
    """Build a DataFrame of 128-character IDs with exactly one duplicate."""
    return spark.range(0, NUM_ROWS + 1, 1, 1).selectExpr(
        f"sha2(string(id % {NUM_ROWS}), 512) AS order_id"
    )


def test_duplicate_string_keys_are_found_without_shuffling_unique_keys(spark, writes):
    assert (
        constraints._find_duplicate_keys(_make_long_ids(spark), "order_id").count() == 2
    )
    assert writes()["bytes"] < 32 * NUM_ROWS


def test_string_primary_key_check_compares_only_duplicate_hashes_and_nulls(
    spark, warehouse, monkeypatch
):
    compared_dfs = []
    original_key_violations = constraints.key_violations
    monkeypatch.setattr(
        constraints,
        "key_violations",
        lambda df, key: compared_dfs.append(df) or original_key_violations(df, key),
    )
    for df in (
        _make_long_ids(spark),
        create_df(spark, "order_id string", [("o1",), (None,)]),
    ):
        warehouse.replace("t.orders", df)
        with pytest.raises(constraints.ConstraintViolation):
            constraints.check_primary_key(warehouse, "t.orders", "order_id")
    assert [df.count() for df in compared_dfs] == [2, 1]


def test_remap_orphans_does_not_shuffle_skewed_placeholder_key(spark):
    reviews_df = spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id WHEN 0 THEN 5L WHEN 1 THEN NULL ELSE 0L END AS key"
    )
    remapped_df = joins.remap_orphans(
        reviews_df, spark.range(1, 9).toDF("key"), "key", -1
    )
    assert not _measure_shuffle(remapped_df)
    assert Counter(collect_sorted_rows(remapped_df, "key")) == {
        (5,): 1,
        (-1,): NUM_ROWS - 1,
    }


def test_gold_load_from_extracts_shuffles_only_duplicates_in_silver_layer(
    spark, extracts, writes
):
    order_ids = [f"o{i}" for i in (0, *range(NUM_ROWS))]
    report_df = queries.load_gold(
        spark,
        extracts(orders=[*map(order, order_ids)], order_items=[*map(item, order_ids)]),
    )
    assert collect_sorted_rows(
        report_df.filter("table_name = 'fact_sales'"), "row_count"
    ) == [(NUM_ROWS,)]
    assert 0 < writes("/silver/order_items/")["rows"] < 10
