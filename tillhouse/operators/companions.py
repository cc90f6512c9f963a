"""Finds items that co-occur in at least two baskets, without enumerating the item pairs of large baskets.

Items that appear in exactly the same large baskets form an equivalence class (``kind``), and co-occurrence in large
baskets is counted between classes. Three baskets with the same hundred thousand items thus produce one class instead of
five billion pairs. Only small baskets are expanded into item pairs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.columns import assign, project, summarize, union_all
from tillhouse.operators.components import symmetrize_edges
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.pairs import (
    TILE_SIZE,
    count_cooccurrences,
    find_frequent_pairs,
)
from tillhouse.session import materialize, run_concurrently, materialize_to_parquet

_RANK_ORDER = "baskets DESC, companion"


def _group_by_basket_set(large_basket_items: DataFrame) -> DataFrame:
    """Group items into equivalence classes by basket set and return (item, kind, large_baskets).

    Basket sets are compared by a 128-bit hash. The class id (``kind``) is the smallest item in the class.
    """
    hash_exprs = ", ".join(f"bit_xor(xxhash64({seed}, basket))" for seed in (1, 2))
    signatures = materialize(
        summarize(
            large_basket_items,
            "item",
            baskets=f"struct({hash_exprs})",
            large_baskets="count(*)",
        )
    )
    return join_skewed(
        signatures, summarize(signatures, "baskets", kind="min(item)"), "baskets"
    ).drop("baskets")


def _with_large_basket_counts(
    pairs: DataFrame, item_classes: DataFrame, basket_classes: DataFrame
) -> DataFrame:
    """Add ``in_large``, the number of large baskets each item pair shares, by scanning the shorter basket list."""
    for side in ("first", "second"):
        class_lookup = project(
            item_classes,
            f"item AS {side}_item",
            f"struct(large_baskets, kind) AS {side}",
        )
        pairs = join_skewed(pairs, class_lookup, f"{side}_item", "left")
    ordered_exprs = {
        "kind": "least(first, second).kind",
        "other": "greatest(first, second).kind",
    }
    null_guarded_exprs = {
        name: f"IF(first IS NULL OR second IS NULL, NULL, {expr})"
        for name, expr in ordered_exprs.items()
    }
    pairs = materialize(
        assign(pairs, **null_guarded_exprs)
        .filter("baskets >= 2 OR kind IS NOT NULL")
        .drop("first", "second")
    )

    candidate_baskets = join_skewed(
        pairs.select("kind", "other").distinct(), basket_classes, "kind"
    )
    shared_baskets = candidate_baskets.join(
        basket_classes.toDF("basket", "other"), ["basket", "other"]
    )
    with_counts = join_skewed(
        pairs,
        summarize(shared_baskets, "kind", "other", in_large="count(*)"),
        ["kind", "other"],
        "left",
    )
    return with_counts.fillna(0, ["in_large"]).drop("kind", "other")


class ItemCooccurrence(NamedTuple):
    """Item co-occurrence graph, stored in a form that is linear in the size of large baskets.

    ``pairs`` holds the linked items that share a small basket. ``kind_links`` holds the pairs of equivalence classes
    whose items are all linked by large baskets alone, in both directions and including self-links.
    """

    pairs: DataFrame
    kinds: DataFrame
    kind_links: DataFrame

    @classmethod
    def of(
        cls, basket_items: DataFrame, size_threshold: int = TILE_SIZE
    ) -> ItemCooccurrence:
        """Build the graph from distinct, materialized (basket, item) rows.

        ``size_threshold`` affects the query plan but never the result.
        """
        large_baskets = materialize_to_parquet(
            summarize(basket_items, "basket", size="count(*)").filter(
                f"size > {size_threshold:d}"
            )
        )
        large_basket_items, small_basket_items = (
            join_skewed(basket_items, large_baskets, "basket", how)
            for how in ("left_semi", "left_anti")
        )
        item_classes = materialize_to_parquet(_group_by_basket_set(large_basket_items))
        basket_classes = materialize_to_parquet(
            join_skewed(
                large_basket_items, item_classes.filter("item = kind"), "item"
            ).select("basket", "kind")
        )

        def build_item_pairs() -> DataFrame:
            pair_counts = _with_large_basket_counts(
                count_cooccurrences(assign(small_basket_items, tiles="1L")),
                item_classes,
                basket_classes,
            )
            return materialize_to_parquet(
                assign(pair_counts, baskets="baskets + in_large").filter("baskets >= 2")
            )

        def build_class_links() -> DataFrame:
            inter_class = symmetrize_edges(
                find_frequent_pairs(
                    basket_classes.toDF("basket", "item"), size_threshold
                ),
                "baskets",
            )
            intra_class = item_classes.filter(
                "item = kind AND large_baskets >= 2"
            ).select("kind", "item", "large_baskets")
            return materialize_to_parquet(
                inter_class.union(intra_class).toDF("kind", "other", "baskets")
            )

        pairs, links = run_concurrently(
            basket_items.sparkSession, [build_item_pairs, build_class_links]
        )
        return cls(pairs, item_classes, links)

    def best(self, top_k: int) -> DataFrame:
        """Return each item's ``top_k`` most frequently co-occurring items as (item, companion, baskets, place).

        Ties go to the smallest item, so only the smallest items of a linked class can qualify. ``top_k + 1`` candidates
        are kept because one of them may be the item itself.
        """
        smallest_items = top_per_group(
            project(self.kinds, other="kind", companion="item"),
            "other",
            "companion",
            top_k + 1,
            "n",
        )
        top_per_class = top_per_group(
            join_skewed(self.kind_links, smallest_items, "other"),
            "kind",
            _RANK_ORDER,
            top_k + 1,
            "n",
        )
        class_candidates = join_skewed(self.kinds, top_per_class, "kind").filter(
            "item <> companion"
        )
        pair_candidates = symmetrize_edges(self.pairs, "baskets").toDF(
            "item", "companion", "baskets"
        )
        candidates = summarize(
            union_all([class_candidates, pair_candidates]),
            "item",
            "companion",
            baskets="max(baskets)",
        )
        return top_per_group(candidates, "item", _RANK_ORDER, top_k, "place")

    def link_counts(self) -> DataFrame:
        """Return (item, link_count) for every item with at least one link."""
        class_sizes = summarize(self.kinds, "kind AS other", size="count(*)")
        class_degrees = summarize(
            join_skewed(self.kind_links, class_sizes, "other"),
            "kind",
            links="sum(size - int(kind = other))",
        )
        pair_only_links = project(
            symmetrize_edges(self.pairs.filter("in_large < 2")), item="node", links="1L"
        )
        class_link_counts = join_skewed(
            self.kinds, class_degrees.filter("links > 0"), "kind"
        )
        return summarize(
            union_all([class_link_counts, pair_only_links]),
            "item",
            link_count="sum(links)",
        )

    def spanning_edges(self) -> DataFrame:
        """Return a sparse edge set with the same connected components as the full graph.

        It consists of the item pairs, a star within each linked class, and one edge per pair of linked classes.
        """
        star_edges = self.kinds.filter("item <> kind AND large_baskets >= 2").select(
            "item", "kind"
        )
        inter_class_edges = self.kind_links.filter("kind < other").select(
            "kind", "other"
        )
        return (
            self.pairs.select("first_item", "second_item")
            .union(star_edges)
            .union(inter_class_edges)
        )
