"""Market-basket analysis. Results are exact, with no cap on basket size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.mart import Mart
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.columns import project, summarize
from tillhouse.operators.companions import ItemCooccurrence
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_skewed, with_global_aggregates
from tillhouse.operators.pairs import count_label_pairs
from tillhouse.session import materialize, shuffle_partitions


def basket_pairs(mart: Mart) -> DataFrame:
    """Count category co-occurrences between different products in the same order, most frequent first.

    ``product_a`` is the category of the product with the lower ID. Every unit is counted.
    """
    lines = join_skewed(mart.lines(), mart.product_categories(), "product_key")
    pair_counts = count_label_pairs(
        project(
            lines, basket="order_id", item="product_key", label="product_category_name"
        )
    )
    category_pairs = pair_counts.toDF("product_a", "product_b", "times_bought_together")
    return category_pairs.orderBy(
        F.desc("times_bought_together"), "product_a", "product_b"
    )


def build_product_baskets(mart: Mart) -> DataFrame:
    """Materialize the distinct products sold in each order as (basket, item) rows, excluding unknown products."""
    lines = join_skewed(mart.lines(), mart.products(), "product_key")
    return materialize(project(lines, basket="order_id", item="product_id").distinct())


def bought_together(mart: Mart, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most frequently co-purchased products for each product, with confidence and lift.

    A pair must appear in at least two orders. Each product counts once per order, regardless of quantity.
    """
    basket_items = build_product_baskets(mart)
    top_pairs = (
        ItemCooccurrence.of(basket_items)
        .best(top_n)
        .toDF("product_id", "companion_id", "shared_orders", "companion_rank")
    )
    basket_counts = summarize(basket_items, "item", baskets="count(*)")
    top_pairs = top_pairs.join(
        basket_counts.toDF("product_id", "with_product"), "product_id"
    )
    top_pairs = join_skewed(
        top_pairs, basket_counts.toDF("companion_id", "with_companion"), "companion_id"
    )
    confidence = safe_divide("shared_orders", "with_product")
    return project(
        with_global_aggregates(
            top_pairs, basket_items, all_baskets="count(DISTINCT basket)"
        ),
        "product_id",
        "companion_rank",
        "companion_id",
        "shared_orders",
        confidence=confidence,
        lift=f"{confidence} * all_baskets / with_companion",
    )


def product_affinity_groups(mart: Mart) -> DataFrame:
    """Group products into connected components, where an edge links two products that share at least two orders."""
    cooccurrence = ItemCooccurrence.of(build_product_baskets(mart))
    degrees = cooccurrence.link_counts().toDF("node", "link_count")
    nodes = materialize(
        connected_components(cooccurrence.spanning_edges()).join(degrees, "node")
    )
    groups = summarize(nodes, "component", group_id="min(node)", group_size="count(*)")
    nodes_with_group = join_skewed(nodes, groups, "component")
    return nodes_with_group.selectExpr(
        "node AS product_id", "group_id", "group_size", "link_count"
    )


def frequent_category_bundles(
    mart: Mart, min_baskets: int = 5, min_support: float = 0.002
) -> DataFrame:
    """Mine frequent itemsets of two or more categories using parallel FP-growth.

    An itemset must appear in at least ``min_baskets`` orders and a ``min_support`` fraction of all orders. Infrequent
    categories are filtered out before ``collect_list``, so basket size is bounded by the number of frequent categories.
    """
    lines = join_skewed(mart.lines(), mart.product_categories(), "product_key")
    order_categories = materialize(
        project(lines, "order_id", category="product_category_name").distinct()
    )
    total_baskets = order_categories.select("order_id").distinct().count()
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets), 1
    )

    frequent_categories = summarize(
        order_categories, "category", baskets="count(*)"
    ).filter(f"baskets >= {min_count}")
    baskets = summarize(
        join_skewed(order_categories, frequent_categories, "category"),
        "order_id",
        items="collect_list(category)",
    )
    multi_category_baskets = materialize(
        baskets.filter("size(items) >= 2").select("items")
    )
    multi_category_count = multi_category_baskets.count()
    if multi_category_count < min_count:
        itemsets = project(multi_category_baskets.filter("false"), "items", freq="0L")
    else:
        # FPGrowth rounds minSupport up to a basket count; subtracting 0.5 makes that count exactly ``min_count``.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / multi_category_count,
            numPartitions=shuffle_partitions(mart.spark),
        )
        itemsets = fp_growth.fit(multi_category_baskets).freqItemsets
    return project(
        itemsets.filter("size(items) >= 2"),
        bundle="array_join(sort_array(items), '|')",
        bundle_size="size(items)",
        basket_count="freq",
        support=safe_divide("freq", str(total_baskets)),
    )
