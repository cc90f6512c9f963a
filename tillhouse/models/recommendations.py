"""Recommends products based on each buyer's category affinity and product popularity within each category.

A buyer's affinity is the category distribution of their purchases, smoothed toward the marketplace distribution. A
product's probability is the affinity for its category times its share of that category. New buyers therefore get
overall best sellers, and frequent buyers get the top products in their own categories. The top-k results are exact and
do not require scoring the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.text import sanitize_text
from tillhouse.layers.facts import sale_lines
from tillhouse.layers.silver import SilverLayer
from tillhouse.operators.columns import assign, project, summarize, union_all
from tillhouse.operators.joins import (
    KeySet,
    broadcast_if_small,
    find_hot_keys,
    join_salted,
    join_skewed,
    with_global_aggregates,
)
from tillhouse.operators.ordering import number_rows, top_per_group
from tillhouse.session import materialize, materialize_to_parquet, shuffle_partitions

# Candidate weights for the marketplace category prior, as pseudo-counts of purchased products.
PRIOR_WEIGHT_GRID = tuple(2.0**power for power in range(-1, 11))
HELD_OUT_FROM = date(2018, 7, 1)

BUYER_KEY = "customer_unique_id"

# Maximum number of products collected into one row per buyer. Heavy buyers ("collectors") exceed this limit, and their
# rows are distributed across tasks.
BASKET_SIZE = 100


def purchases(silver: SilverLayer) -> DataFrame:
    """Who bought which known product when: customer_unique_id, product_id, category, order_purchase_time_key."""
    silver = silver.in_place()
    customers = (
        silver.leading(schemas.CUSTOMERS, BUYER_KEY)
        .filter(f"{BUYER_KEY} IS NOT NULL")
        .select("customer_id", BUYER_KEY)
    )
    orders = join_skewed(silver.table(schemas.ORDERS), customers, "customer_id")
    category_expr = f"coalesce(trim({sanitize_text('product_category_name')}), '')"
    products = project(
        silver.leading(schemas.PRODUCTS, "product_category_name"),
        "product_id",
        category=category_expr,
    )
    lines = join_skewed(
        sale_lines(silver.table(schemas.ORDER_ITEMS), orders, BUYER_KEY),
        products,
        "product_id",
    )
    return lines.selectExpr(
        BUYER_KEY, "product_id", "category", "order_purchase_time_key"
    )


class Recommender:
    """Category-affinity model fitted only on ``history``, which has the schema returned by ``purchases``."""

    def __init__(self, history: DataFrame):
        self.owned = materialize_to_parquet(
            history.select(BUYER_KEY, "product_id", "category").distinct()
        )
        products = materialize(
            summarize(self.owned, "product_id", "category", buyers="count(*)")
        )
        self._best_sellers = number_rows(
            products, [F.desc("buyers"), "product_id"], "place"
        )
        self._shelves = number_rows(
            products, ["category", F.desc("buyers"), "product_id"], "place"
        )
        self._categories = summarize(
            self._shelves, "category", first_place="min(place)", sold="sum(buyers)"
        )
        self._buyers = materialize_to_parquet(
            summarize(self.owned, BUYER_KEY, products="count(*)")
        )
        self._busiest = find_hot_keys(self._buyers, BUYER_KEY, "products")
        self._all_sold = max(self.owned.count(), 1)

        self._collectors = self._buyers.filter(f"products > {BASKET_SIZE}")
        heavy_buyers = KeySet(self._collectors, BUYER_KEY)
        self._collected = materialize_to_parquet(heavy_buyers.matching(self.owned))
        self._collector_tastes = summarize(
            self._collected, BUYER_KEY, "category", liked="count(*)"
        )
        # A fixed partition count leaves headroom in each task for exploding baskets into candidates.
        basket_items = heavy_buyers.others(self.owned).repartition(
            shuffle_partitions(history.sparkSession), BUYER_KEY
        )
        basket_expr = "collect_list(struct(product_id, category))"
        self._baskets = summarize(
            basket_items, BUYER_KEY, basket=basket_expr, products="count(*)"
        )

    def fit_prior(self) -> float:
        """Return the weight in ``PRIOR_WEIGHT_GRID`` that maximizes the leave-one-out category log-likelihood."""
        basket_items = project(
            self._baskets.filter("products > 1"),
            BUYER_KEY,
            "products",
            category="explode(basket.category)",
        )
        basket_counts = summarize(
            basket_items, BUYER_KEY, "products", "category", liked="count(*)"
        )
        all_counts = union_all(
            [basket_counts, self._collector_tastes.join(self._collectors, BUYER_KEY)]
        )
        histogram = summarize(
            all_counts, "category", "liked", "products", persons="count(*)"
        )
        affinities = join_skewed(histogram, self._categories, "category")
        probability_template = (
            f"(liked - 1 + {{0}}D * sold / {self._all_sold}) / (products - 1 + {{0}}D)"
        )
        log_likelihoods = [
            f"coalesce(sum(persons * liked * ln({probability_template.format(prior)})), 0)"
            for prior in PRIOR_WEIGHT_GRID
        ]
        return max(
            zip(affinities.selectExpr(log_likelihoods).first(), PRIOR_WEIGHT_GRID)
        )[1]

    def _first_unowned(
        self,
        buyer_rankings: DataFrame,
        products: DataFrame,
        top_k: int,
        owned: DataFrame | None = None,
    ) -> DataFrame:
        """Return ranked ``products`` a buyer does not own, including the first ``top_k`` from each ``first_place``.

        Each of those is at most ``top_k`` positions after the start or after an owned product. Candidates can therefore
        be generated from the owned rows in any partition, and no single task scans a heavy buyer's entire ranking.
        Pass ``owned`` to restrict the search to a subset of buyers' purchases.
        """
        owned = self.owned if owned is None else owned
        owned_positions = join_skewed(
            owned, products.select("product_id", "place"), "product_id"
        ).select(BUYER_KEY, "place")
        anchors = assign(owned_positions, is_owned="true").union(
            project(buyer_rankings, BUYER_KEY, "first_place - 1", "false")
        )
        offsets = project(
            anchors, "*", step=f"explode(sequence(int(NOT is_owned), {top_k:d}))"
        )
        positions = summarize(
            offsets, BUYER_KEY, "place + step AS place", is_owned="bool_or(step = 0)"
        )
        return join_skewed(positions.filter("NOT is_owned"), products, "place")

    def _basket_candidates(
        self, buyer_rankings: DataFrame, products: DataFrame, top_k: int
    ) -> DataFrame:
        """Like ``_first_unowned``, for baskets with a ranking id (``shelf``) and their owned count in it (``passed``).

        The first ``top_k`` unowned products have a rank (``depth``) of at most ``passed + top_k``, so only the top of
        each ranking is needed. If that can be broadcast, candidates are generated without shuffling the baskets.
        """
        top_products = products.filter(f"depth <= {BASKET_SIZE + top_k:d}")
        positions = project(
            buyer_rankings, "*", depth=f"explode(sequence(1L, passed + {top_k:d}))"
        )
        candidates = positions.join(
            broadcast_if_small(materialize_to_parquet(top_products)), ["shelf", "depth"]
        )
        return candidates.filter("array_position(basket.product_id, product_id) = 0")

    def _overall_list(self) -> DataFrame:
        """Return the overall best-seller ranking with id (``shelf``) 0. Category rankings use their ``first_place``."""
        return project(self._best_sellers, "*", shelf="0L", depth="place")

    def _best_sellers_of_collectors(self, top_k: int) -> DataFrame:
        buyer_rankings = assign(self._collectors, first_place="1L")
        unowned = self._first_unowned(
            buyer_rankings, self._best_sellers, top_k, self._collected
        )
        return top_per_group(
            unowned.drop("is_owned"), BUYER_KEY, "place", top_k, "recommendation_rank"
        )

    def best_sellers(self, top_k: int) -> DataFrame:
        """Return the popularity baseline: the ``top_k`` most purchased products that each buyer does not own."""
        buyer_rankings = assign(self._baskets, shelf="0L", passed="products")
        unowned = self._basket_candidates(buyer_rankings, self._overall_list(), top_k)
        basket_recs = top_per_group(
            unowned.drop("basket"), BUYER_KEY, "place", top_k, "recommendation_rank"
        )
        heavy_buyer_recs = self._best_sellers_of_collectors(top_k)
        return heavy_buyer_recs.unionByName(
            basket_recs.select(heavy_buyer_recs.columns)
        )

    def _candidates_of_baskets(self, top_k: int) -> DataFrame:
        """Generate candidates for each basket from its category rankings and the overall ranking.

        An overall best seller in one of the buyer's categories also ranks near the top of that category, so it is taken
        only from the category ranking to avoid duplicates.
        """
        own_categories = "array_distinct(array_compact(basket.category))"
        buyer_rankings = project(
            self._baskets,
            "*",
            own=own_categories,
            liked_category=f"explode(array_append({own_categories}, NULL))",
        )
        categories = project(
            self._categories, "sold", liked_category="category", shelf="first_place"
        )
        with_categories = buyer_rankings.join(
            broadcast_if_small(materialize_to_parquet(categories)),
            "liked_category",
            "left",
        )
        with_counts = assign(
            with_categories,
            liked="bigint(size(filter(basket, it -> it.category = liked_category)))",
        )
        buyer_rankings = assign(
            with_counts,
            shelf="coalesce(shelf, 0)",
            passed="IF(shelf IS NULL, products, liked)",
        )
        category_rankings = join_skewed(
            self._shelves, broadcast_if_small(self._categories.drop("sold")), "category"
        )
        category_rankings = assign(
            category_rankings, shelf="first_place", depth="place - first_place + 1"
        ).drop("first_place")
        unowned = self._basket_candidates(
            buyer_rankings, union_all([self._overall_list(), category_rankings]), top_k
        )
        return unowned.filter(
            "shelf > 0 OR category IS NULL OR NOT array_contains(own, category)"
        )

    def _candidates_of_collectors(self, top_k: int) -> DataFrame:
        affinities = join_skewed(self._collector_tastes, self._categories, "category")
        category_candidates = self._first_unowned(
            affinities, self._shelves, top_k, self._collected
        )
        combined = union_all(
            [self._best_sellers_of_collectors(top_k), category_candidates]
        )
        candidates = combined.select(
            BUYER_KEY, "product_id", "category", "buyers"
        ).distinct()
        with_affinities = join_skewed(
            candidates, affinities, [BUYER_KEY, "category"], "left"
        )
        return join_salted(with_affinities, self._collectors, BUYER_KEY, self._busiest)

    def _likeliest(self, candidates: DataFrame, top_k: int, prior: float) -> DataFrame:
        popularity_expr = f"buyers * {prior / self._all_sold}D"
        weighted = assign(
            candidates,
            general=popularity_expr,
            personal="coalesce(liked * buyers / sold, 0)",
        )
        scored = assign(weighted, score=f"(general + personal) / (products + {prior}D)")
        top_ranked = top_per_group(
            scored, BUYER_KEY, "score DESC, product_id", top_k, "recommendation_rank"
        )
        reason_expr = "IF(personal > general, 'own_category', 'best_seller')"
        return project(
            top_ranked,
            BUYER_KEY,
            "recommendation_rank",
            "product_id",
            "score",
            reason=reason_expr,
        )

    def recommend(self, top_k: int, prior: float) -> DataFrame:
        """Return the ``top_k`` most probable products that each buyer does not own, with the probability as ``score``.

        ``reason`` indicates whether category affinity or overall popularity contributed most of the score.
        """
        candidates = (
            self._candidates_of_baskets(top_k),
            self._candidates_of_collectors(top_k),
        )
        return union_all(self._likeliest(df, top_k, prior) for df in candidates)


def recommend_products(
    history: DataFrame, top_k: int = 5, prior: float | None = None
) -> DataFrame:
    """Recommend products for each buyer in ``history``. The ``prior`` weight is fitted on ``history`` if not given."""
    model = Recommender(history)
    return model.recommend(top_k, prior or model.fit_prior())


def evaluate_recommendations(
    history: DataFrame, held_out_from: date = HELD_OUT_FROM, top_k: int = 5
) -> DataFrame:
    """Compute the hit rate on products that existing buyers first purchased on or after ``held_out_from``.

    Returns one row for the model and one for the best-seller baseline. Both, including the model's prior, are fitted
    only on earlier purchases.
    """
    is_train = f"order_purchase_time_key < {held_out_from:%Y%m%d}"
    history = materialize_to_parquet(history)
    model = Recommender(history.filter(is_train))
    new_purchases = summarize(
        history, BUYER_KEY, "product_id", is_known=f"bool_or({is_train})"
    ).filter("NOT is_known")
    held_out = materialize_to_parquet(
        join_skewed(
            new_purchases,
            model.owned.select(BUYER_KEY).distinct(),
            BUYER_KEY,
            "left_semi",
        )
    )

    recs_by_method = {
        "category_taste": model.recommend(top_k, model.fit_prior()),
        "best_sellers": model.best_sellers(top_k),
    }
    recs = union_all(
        project(df, BUYER_KEY, "product_id", method=repr(name))
        for name, df in recs_by_method.items()
    )
    recs = materialize_to_parquet(recs)
    returning_buyers = KeySet(held_out.select(BUYER_KEY).distinct(), BUYER_KEY)
    hit_counts = summarize(
        returning_buyers.candidates(recs).join(held_out, [BUYER_KEY, "product_id"]),
        "method",
        hits="count(*)",
    )
    method_counts = (
        summarize(recs, "method", offers="count(*)")
        .join(hit_counts, "method", "left")
        .fillna(0, ["hits"])
    )
    metrics = with_global_aggregates(
        method_counts, held_out, later_purchases="count(*)"
    )
    return assign(metrics, hit_rate=safe_divide("hits", "later_purchases"))
