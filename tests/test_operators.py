"""Test the generic operators against plain Python, including hot keys and cross-partition cases."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
)
from tillhouse.operators import columns, dedup, imputation, joins, ordering, pairs
from tillhouse.operators.companions import ItemCooccurrence
from tillhouse.operators.components import connected_components
from tillhouse.operators.screening import validate_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def chance():
    return random.Random(11)


def test_deduplicated_and_rejected_rows_reconcile_with_input(spark):
    rows = [
        (1, "a", 9),
        (1, "b", None),
        (1, "b", None),
        (1, None, 9),
        (2, None, None),
        (None, "z", 1),
        (None, "z", 1),
    ]
    df = create_df(spark, "key int, name string, size int", rows)
    assert collect_sorted_rows(dedup.one_row_per_key(df, ["key"])) == [
        (1, "b", None),
        (2, None, None),
    ]
    assert collect_sorted_rows(dedup.get_rejected_rows(df, ["key"])) == [
        (None, "z", 1, 2, "null_key"),
        (1, None, 9, 1, "repeated_key"),
        (1, "a", 9, 1, "repeated_key"),
        (1, "b", None, 1, "repeated_key"),
    ]


def test_rows_compare_by_code_point_with_nulls_first(spark):
    df = create_df(
        spark, "key int, name string", [(1, "ｚ"), (1, "📦"), (1, "z"), (1, None)]
    )
    assert collect_sorted_rows(dedup.keep_max_per_key(df, ["key"])) == [(1, "📦")]
    assert collect_sorted_rows(dedup.keep_min_per_key(df, ["key"])) == [(1, None)]


def test_validation_reports_first_failed_rule(spark):
    df = create_df(spark, "a int, b int", [(1, 1), (None, None), (1, None)])
    valid_df, rejected_df = validate_rows(
        df, {"no_a": "a IS NULL", "no_b": "b IS NULL"}
    )
    assert collect_sorted_rows(valid_df) == [(1, 1)]
    assert collect_sorted_rows(rejected_df) == [(None, None, "no_a"), (1, None, "no_b")]


def test_nulling_out_of_order_value_does_not_cascade(spark):
    df = create_df(spark, "a int, b int, c int, d int", [(5, 3, 4, 6), (1, None, 2, 3)])
    assert collect_sorted_rows(columns.null_if_out_of_order(df, "abcd")) == [
        (1, None, None, 3),
        (5, None, 4, 6),
    ]


def test_row_numbers_are_dense_and_independent_of_partitioning(spark, chance):
    names = sorted({f"{chance.random():.8f}" for _ in range(2000)})
    df = create_df(
        spark, "name string", [(name,) for name in chance.sample(names, len(names))]
    )
    for input_df in (df, df.repartition(5)):
        numbered_df = ordering.number_rows(input_df, ["name"], "key", count_as="n")
        assert numbered_df.rdd.getNumPartitions() == 8
        assert collect_sorted_rows(numbered_df) == [
            (key, name, len(names)) for key, name in enumerate(names, 1)
        ]


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = ordering.number_rows(
        spark.range(5000).selectExpr("uuid() AS name").distinct(), ["name"], "key"
    )
    rows_before = collect_sorted_rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(numbered_df) == rows_before
    assert "Exchange" not in get_executed_plan(numbered_df)


def test_tied_values_share_a_rank(spark, chance):
    values = [
        7 if chance.random() < 1 / 3 else chance.randint(0, 40) for _ in range(300)
    ]
    ranked_df = ordering.rank_descending(
        create_df(spark, "key int, value int", enumerate(values)), "value", "key"
    )
    assert collect_sorted_rows(ranked_df) == [
        (
            key,
            value,
            300,
            1 + sum(v > value for v in values),
            sum(v >= value for v in values),
            sum(values),
        )
        for key, value in enumerate(values)
    ]


def test_running_aggregates_match_window_functions_and_split_hot_key(spark, chance):
    rows = [
        (
            0 if step % 2 else chance.randint(1, 30),
            step,
            chance.choice([None, 1, 5, -2]),
        )
        for step in range(600)
    ]
    df = create_df(spark, "key int, step int, value int", rows)
    sliced_df = ordering.with_slice_id(df, ["key", "step"])
    aggregates = {
        "total": ordering.RunningAggregate("sum", "value"),
        "previous": ordering.RunningAggregate("max", "step"),
        "next": ordering.RunningAggregate("min", "step", "after"),
    }
    window = "OVER (PARTITION BY key ORDER BY step)"
    total_expr = f"coalesce(sum(value) {window}, 0) - coalesce(value, 0)"
    expected = collect_sorted_rows(
        df, "*", total_expr, f"lag(step) {window}", f"lead(step) {window}"
    )
    assert (
        collect_sorted_rows(
            ordering.with_running_aggregates(
                sliced_df, ["key"], ["step"], **aggregates
            ).drop(ordering.SLICE_COLUMN)
        )
        == expected
    )
    assert (
        sliced_df.filter("key = 0").select(ordering.SLICE_COLUMN).distinct().count()
        >= 3
    )


def test_group_medians_are_exact(spark, chance):
    boundary_values = [-(2**31), 2**31 - 1, -3, -2, 0, 65_535, 65_536, None]
    rows = [
        (
            chance.randint(0, 40),
            chance.choice(boundary_values),
            chance.randint(-(10**6), 10**6),
        )
        for _ in range(300)
    ]
    groups = defaultdict(list)
    for group, *values in rows:
        groups[group].append(values)

    def median(values):
        non_null = [value for value in values if value is not None]
        return int(statistics.median(non_null)) if non_null else None

    medians_df = imputation.group_medians(
        create_df(spark, "key int, a int, b int", rows), "key", ["a", "b"]
    )
    assert_same_rows(
        collect_sorted_rows(medians_df),
        [(key, *map(median, zip(*values))) for key, values in groups.items()],
    )


def test_imputation_skips_null_group_and_all_null_columns(spark):
    rows = [
        (1, "a", 1),
        (2, "a", 2),
        (3, "a", None),
        (4, None, 8),
        (5, None, None),
        (6, "b", None),
    ]
    df = create_df(spark, "id int, kind string, weight int", rows)
    median_imputed_df = imputation.impute_group_median(df, "kind", ["weight"])
    mean_imputed_df = imputation.impute_overall_mean(df, ["weight"])
    assert [row[2] for row in collect_sorted_rows(median_imputed_df)] == [
        1,
        2,
        1,
        8,
        None,
        None,
    ]
    assert [row[2] for row in collect_sorted_rows(mean_imputed_df)] == [
        1,
        2,
        3,
        8,
        3,
        3,
    ]
    assert collect_sorted_rows(
        imputation.impute_overall_mean(df.filter("id = 6"), ["weight"])
    ) == [(6, "b", None)]


def test_lookups_preserve_all_rows(spark):
    fact_df = create_df(spark, "id string", [("a",), ("a",), ("x",), (None,)])
    dim_df = create_df(spark, "id string, key bigint", [("a", 7)])
    keyed_df = joins.lookup_surrogate_key(fact_df, dim_df, "id", "key")
    assert collect_sorted_rows(keyed_df) == [(None, 0), ("a", 7), ("a", 7), ("x", 0)]
    assert collect_sorted_rows(joins.remap_orphans(keyed_df, dim_df, "key", -1)) == [
        (None, -1),
        ("a", 7),
        ("a", 7),
        ("x", -1),
    ]


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS note"
    )
    lookup_df = (
        spark.range(60_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("size"))
    )
    large_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, large_cluster_conf):
        plain_join_plan, skew_join_plan = (
            get_executed_plan(
                joined_df.groupBy("key").agg(F.max("note"), F.sum("size"))
            )
            for joined_df in (
                skewed_df.join(lookup_df, "key", "left"),
                joins.join_skewed(skewed_df, lookup_df, "key", "left"),
            )
        )
    assert "skew=true" not in plain_join_plan
    assert "skew=true" in skew_join_plan


def test_salted_join_bounds_partition_size_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    hot_keys = joins.find_hot_keys(skewed_df.groupBy("key").count(), "key", "count")
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_conf | {"spark.sql.shuffle.partitions": "32"}):
        joined_rows = collect_sorted_rows(
            joins.join_salted(skewed_df, lookup_df, "key", hot_keys, "left"),
            "*",
            "spark_partition_id()",
        )
    assert [row[:3] for row in joined_rows] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(row[3] for row in joined_rows).values()) < 0.08 * len(
        joined_rows
    )


def test_rows_are_repeated_by_their_count(spark):
    repeated_df = columns.repeat_rows(
        create_df(spark, "times int", [(0,), (1,), (65_536,), (70_000,), (None,)]),
        "times",
    )
    assert collect_sorted_rows(repeated_df.groupBy("times").count()) == [
        (1, 1),
        (65_536, 65_536),
        (70_000, 70_000),
    ]


def test_label_pair_counts_match_brute_force(spark, chance):
    baskets = [
        0 if chance.random() < 0.5 else chance.randint(1, 80) for _ in range(700)
    ]
    rows = [
        (basket, item, "abcd"[item * item % 7 % 4])
        for basket in baskets
        for item in [chance.randint(0, 150)]
    ]
    expected = Counter(
        (left[2], right[2])
        for left, right in combinations(sorted(rows), 2)
        if left[0] == right[0] and left[1] < right[1]
    )
    pair_counts_df = pairs.count_label_pairs(
        create_df(spark, "basket int, item int, label string", rows)
    )
    assert collect_sorted_rows(pair_counts_df) == sorted(
        (*labels, count) for labels, count in expected.items()
    )


@pytest.mark.parametrize("tile_size", [1, 4, 1000])
def test_frequent_pairs_match_brute_force(spark, chance, tile_size):
    sizes = [60, 25, 25, 12, *(chance.randint(1, 6) for _ in range(60))]
    baskets = [sorted(chance.sample(range(70), size)) for size in sizes]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items_df = create_df(
        spark,
        "basket int, item int",
        [(b, item) for b, items in enumerate(baskets) for item in items],
    )
    frequent_pairs_df = pairs.find_frequent_pairs(basket_items_df, tile_size)
    assert collect_sorted_rows(frequent_pairs_df) == sorted(
        (*pair, count) for pair, count in expected.items() if count >= 2
    )


def test_large_basket_pairs_are_counted_without_materializing_them(spark):
    size = 100_000
    basket_items_df = (
        spark.range(size)
        .selectExpr("0 AS basket", "id AS item")
        .union(spark.range(2).selectExpr("1", "id"))
    )
    assert collect_sorted_rows(pairs.find_frequent_pairs(basket_items_df)) == [
        (0, 1, 2)
    ]
    labelled_df = basket_items_df.selectExpr("*", "'a' AS label")
    assert collect_sorted_rows(pairs.count_label_pairs(labelled_df)) == [
        ("a", "a", size * (size - 1) // 2 + 1)
    ]


@pytest.mark.parametrize("small_size", [1, 6, 1000])
def test_cooccurrence_matches_brute_force(spark, chance, small_size):
    sizes = [60, 25, 25, 12, *(chance.randint(1, 6) for _ in range(60))]
    baskets = (
        [sorted(chance.sample(range(70), size)) for size in sizes]
        + [range(100, 110)] * 2
        + [[200, 201]] * 2
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    links = defaultdict(list)
    for (src, dst), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= 2:
            links[src].append((src, dst, count, len(links[src]) + 1))

    basket_items_df = create_df(
        spark,
        "basket int, item int",
        [(b, item) for b, items in enumerate(baskets) for item in items],
    )
    cooccurrence = ItemCooccurrence.of(basket_items_df, small_size)
    assert collect_sorted_rows(cooccurrence.best(3)) == sorted(
        link for ranked in links.values() for link in ranked[:3]
    )
    assert collect_sorted_rows(cooccurrence.link_counts()) == sorted(
        (item, len(ranked)) for item, ranked in links.items()
    )
    edges = collect_sorted_rows(cooccurrence.spanning_edges())
    components = {item: {item} for item in links}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    assert all(pair_counts[edge] >= 2 for edge in edges)
    assert all(
        link[1] in components[item] for item, ranked in links.items() for link in ranked
    )


def test_cooccurrence_handles_large_identical_baskets_without_materializing_pairs(
    spark,
):
    size = 100_000
    basket_items_df = spark.range(3 * size).selectExpr(
        "id % 3 AS basket", "id DIV 3 AS item"
    )
    cooccurrence = ItemCooccurrence.of(
        basket_items_df.union(spark.range(7, 9).selectExpr("3", "id"))
    )
    top_links = collect_sorted_rows(cooccurrence.best(3))
    assert len(top_links) == 3 * size
    assert top_links[:3] == [(0, 1, 3, 1), (0, 2, 3, 2), (0, 3, 3, 3)]
    assert top_links[21:24] == [(7, 0, 3, 2), (7, 1, 3, 3), (7, 8, 4, 1)]
    assert collect_sorted_rows(
        cooccurrence.link_counts().groupBy("link_count").count()
    ) == [(size - 1, size)]
    assert cooccurrence.spanning_edges().count() == size


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, node) for node in range(1001, 1050)]
        + [(-2, -1)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-2, -1},
        set(range(151)),
        set(range(1000, 1050)),
    ]
