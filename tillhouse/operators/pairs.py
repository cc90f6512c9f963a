"""Exact co-occurrence counts for baskets of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ordering import SLICE_COLUMN, with_slice_id
from tillhouse.session import materialize

TILE_SIZE = 256


def _count_preceding_pairs(
    unit_counts: DataFrame, group_keys: Sequence[str], order_by: str
) -> DataFrame:
    """For each row and label in its group, multiply the row's units by that label's units at lower ``order_by``."""
    partition_by = ", ".join(group_keys)
    labelled = assign(
        unit_counts, labels=f"collect_set(label) OVER (PARTITION BY {partition_by})"
    )
    exploded = project(
        labelled, *group_keys, order_by, "label", "units", first_label="explode(labels)"
    )
    # Among tied rows, sort the one that adds to the running total last, so it is outside all of their window frames.
    preceding_units = f"""sum(IF(label = first_label, units, NULL)) OVER (
        PARTITION BY {partition_by}, first_label ORDER BY {order_by}, label = first_label
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return project(
        exploded,
        "first_label",
        second_label="label",
        pairs=f"units * {preceding_units}",
    ).filter("pairs IS NOT NULL")


def count_label_pairs(lines: DataFrame) -> DataFrame:
    """Count pairs of lines with the same basket but different items, by the labels of the lower and higher item.

    Takes non-null (basket, item, label) rows and returns (first_label, second_label, pairs). Pairs are never
    enumerated: a running total per label, in item order, gives the number of preceding lines each item pairs with. A
    large basket spans several slices, and cross-slice pairs are counted the same way from the per-slice totals.
    """
    unit_counts = with_slice_id(
        summarize(lines, "basket", "item", "label", units="count(*)"),
        ["basket", "item"],
    )
    boundary_baskets = summarize(
        unit_counts, SLICE_COLUMN, ends="array(min(basket), max(basket))"
    ).selectExpr("explode(ends) AS basket")
    # At most two baskets per slice can cross a slice boundary, which bounds the size of this broadcast.
    boundary_rows = unit_counts.join(
        boundary_baskets.hint("broadcast"), "basket", "left_semi"
    )
    slice_totals = summarize(
        boundary_rows, "basket", SLICE_COLUMN, "label", units="sum(units)"
    )

    within_slices = _count_preceding_pairs(
        unit_counts, ["basket", SLICE_COLUMN], "item"
    )
    across_slices = _count_preceding_pairs(slice_totals, ["basket"], SLICE_COLUMN)
    return summarize(
        within_slices.unionByName(across_slices),
        "first_label",
        "second_label",
        pairs="sum(pairs)",
    )


def count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair. The self-join is split into ``tiles`` to limit rows per join key."""
    item_tile = "pmod(xxhash64(item), tiles)"
    all_tiles = "explode(sequence(0, tiles - 1))"
    left = project(
        basket_items,
        "basket",
        first_item="item",
        first_tile=item_tile,
        second_tile=all_tiles,
    )
    right = project(
        basket_items,
        "basket",
        second_item="item",
        second_tile=item_tile,
        first_tile=all_tiles,
    )
    pairs = left.join(right, ["basket", "first_tile", "second_tile"]).filter(
        "first_item < second_item"
    )
    return summarize(pairs, "first_item", "second_item", baskets="count(*)")


def find_frequent_pairs(
    basket_items: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return item pairs that share at least two baskets, as (first_item, second_item, baskets), lower item first.

    ``basket_items`` holds distinct (basket, item) rows and is read several times, so it should be materialized.

    Baskets of more than ``tile_size`` items are handled by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006):
    each item is excluded from its largest such basket. Two items that share two baskets still co-occur in one of them,
    and at most one shared basket is missed, which a lookup adds back. The largest basket therefore generates no pairs,
    and the remaining rows of the other large baskets are distributed across tasks in tiles.
    """
    large_baskets = materialize(
        summarize(basket_items, "basket", size="count(*)").filter(
            f"size > {tile_size:d}"
        )
    )
    if large_baskets.isEmpty():
        return count_cooccurrences(assign(basket_items, tiles="1L")).filter(
            "baskets >= 2"
        )

    items_with_size = join_skewed(basket_items, large_baskets, "basket", "left")
    large_basket_items = materialize(items_with_size.filter("size IS NOT NULL"))
    skipped_baskets = summarize(
        large_basket_items, "item", skipped="max(struct(size, basket))"
    )
    remaining_items = (
        join_skewed(large_basket_items, skipped_baskets, "item")
        .filter("basket <> skipped.basket")
        .drop("skipped")
    )
    prefix_items = items_with_size.filter("size IS NULL").unionByName(remaining_items)
    pair_counts = count_cooccurrences(
        assign(prefix_items, tiles=f"ceil(coalesce(size, 1) / {tile_size:d})")
    )

    # Only the smaller of the two skipped baskets can contain both items, and it is known to contain one of them.
    for side in ("first", "second"):
        pair_counts = join_skewed(
            pair_counts,
            skipped_baskets.toDF(f"{side}_item", f"{side}_skipped"),
            f"{side}_item",
            "left",
        )
    candidate_pairs = assign(
        pair_counts,
        basket="least(first_skipped, second_skipped).basket",
        item="""CASE WHEN first_skipped <= second_skipped THEN second_item
                     WHEN first_skipped > second_skipped THEN first_item END""",
    )
    checked_pairs = join_skewed(
        candidate_pairs,
        project(large_basket_items, "basket", "item", missed="1"),
        ["basket", "item"],
        "left",
    )
    return project(
        checked_pairs,
        "first_item",
        "second_item",
        baskets="baskets + coalesce(missed, 0)",
    ).filter("baskets >= 2")
