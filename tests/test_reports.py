"""One test case per report, with expected values calculated by hand from its business rules."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support import item, order, collect_sorted_rows
from tillhouse.analytics import queries as analytics
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality


def _make_delivered_order(order_id, delivered_at, **overrides):
    """Build a delivered order placed on 2017-03-01 with an estimated delivery date of 2017-03-20."""
    return order(
        order_id,
        approved="2017-03-01 12:00:00",
        carrier="2017-03-02 10:00:00",
        delivered=delivered_at,
        **overrides,
    )


def test_seller_scorecard_counts_each_order_and_its_valid_reviews_once(spark, extracts):
    folder = extracts(
        orders=[
            _make_delivered_order("late", "2017-03-21"),
            _make_delivered_order("just", "2017-03-20 23:00:00"),
            order("open"),
        ],
        order_items=[
            item("late", 1),
            item("late", 2),
            item("just"),
            item("open", price=30, seller="s2"),
        ]
        + [item("just", 2, price=1, seller="s3")],
        order_reviews=[
            ("r1", "late", 1),
            ("r1", "late", 1),
            ("r2", "just", 4),
            ("r3", "just", 6),
        ],
        sellers=[("s1",), ("s2",), ("s3",), ("idle",)],
    )
    assert collect_sorted_rows(analytics.seller_scorecard(spark, folder)) == [
        ("s1", 30, 1, 2, 2, 1, 3, 2.0),
        ("s2", 30, 1, 1, 0, 0, 0, None),
        ("s3", 1, 3, 1, 1, 0, 1, 4.0),
    ]


def test_cohort_retention_tracks_unique_customers_across_accounts_within_calendar_range(
    spark, extracts
):
    purchases = [
        ("c1", "2015-12-31"),
        ("c1", "2016-12-31"),
        ("c2", "2017-02-01"),
        ("c2", "2017-02-09"),
    ]
    purchases += [("c3", "2016-12-01")]
    folder = extracts(
        orders=[
            order(f"o{i}", day, customer_id)
            for i, (customer_id, day) in enumerate(purchases)
        ],
        customers=[("c1", "ann"), ("c2", "ann"), ("c3", "bo")],
    )
    december = date(2016, 12, 1)
    assert collect_sorted_rows(analytics.cohort_retention(spark, folder)) == [
        (december, 0, 2, 2, 1.0),
        (december, 2, 1, 2, 0.5),
    ]


def test_shipping_distance_from_equator_to_pole_is_quarter_circumference(
    spark, extracts
):
    folder = extracts(
        orders=[
            order("far"),
            order("near", customer="c2"),
            order("nowhere", customer="c3"),
        ],
        order_items=[item("far", freight=5), item("near", freight=1), item("nowhere")],
        customers=[
            ("c1", "u", 2, "x", "BB"),
            ("c2", "u", 1, "x", "bb"),
            ("c3", "u", 3, "x", "bb"),
        ],
        sellers=[("s1", 1, "x", "aa")],
        geolocation=[(1, -1, 0), (1, 1, 0), (2, 90, 0), (3, 95, 0)],
    )
    distance_km = 6371 * math.pi / 2
    expected = (
        "aa",
        "bb",
        2,
        pytest.approx(distance_km / 2),
        pytest.approx(distance_km),
        3.0,
    )
    assert collect_sorted_rows(analytics.shipping_distance_by_route(spark, folder)) == [
        expected
    ]


def test_revenue_reconciliation_assigns_first_matching_outcome_to_each_raw_line(
    spark, extracts
):
    lines = [
        item(None, price=1),
        item("o1", price=2),
        item("o1", price=4),
        item("o1", price=4),
    ]
    lines += [
        item("o1", 2, price=-8),
        item("undated", price=-16),
        item("unknown", price="n/a"),
    ]
    folder = extracts(
        orders=[order("o1"), order("undated", estimate=None)], order_items=lines
    )
    assert collect_sorted_rows(quality.reconcile_revenue(spark, folder)) == [
        ("bad_amount", 1, -8),
        ("loaded", 1, 4),
        ("missing_date", 1, -16),
        ("null_key", 1, 1),
        ("repeated_key", 2, 6),
        ("unknown_order", 1, 0),
    ]


def test_payments_are_reconciled_to_the_cent_without_join_fanout(spark, extracts):
    payments = [
        ("even", 1, 20),
        ("even", 2, 2),
        ("over", 1, "11.01"),
        ("under", 1, -11),
        ("bare", 1, 3),
        ("unknown", 1, 1),
    ]
    folder = extracts(
        orders=map(order, ["even", "over", "under", "unpaid", "bare"]),
        order_items=[item("even", 2), *map(item, ["even", "over", "under", "unpaid"])],
        order_payments=[
            (order_id, sequence, "voucher", 1, amount)
            for order_id, sequence, amount in payments
        ],
    )
    assert collect_sorted_rows(quality.reconcile_order_payments(spark, folder)) == [
        ("bare", 0, 3, 3, "no_items"),
        ("over", 11, Decimal("11.01"), Decimal("0.01"), "overpaid"),
        ("under", 11, 0, -11, "underpaid"),
        ("unpaid", 11, 0, -11, "no_payment"),
    ]


def test_orphans_are_reported_per_foreign_key_ignoring_nulls(spark, extracts):
    folder = extracts(
        orders=[order("o1", customer="c9")],
        order_items=[
            item("o1", 1, "p9", seller=None),
            item("o9", 1, "p9", seller="s9"),
        ],
        order_payments=[("o9", 1)],
        order_reviews=[("r1", " o1"), ("r2", "o1")],
        customers=[("c1", "u1", "007")],
    )
    assert collect_sorted_rows(quality.find_source_orphans(spark, folder)) == [
        ("customer_zip", "7", 1),
        ("item_order", "o9", 1),
        ("item_product", "p9", 2),
        ("item_seller", "s9", 1),
        ("order_customer", "c9", 1),
        ("payment_order", "o9", 1),
        ("review_order", " o1", 1),
    ]


def test_frequent_bundles_require_at_least_five_baskets(spark, extracts):
    baskets = ["abc"] * 5 + ["aabd"] * 4 + ["c"]
    folder = extracts(
        orders=[order(f"o{i}") for i in range(10)],
        order_items=[
            item(f"o{i}", *line)
            for i, basket in enumerate(baskets)
            for line in enumerate(basket)
        ],
        products=[(name, name) for name in "abcd"],
    )
    expected = [
        ("a|b", 2, 9, 0.9),
        ("a|b|c", 3, 5, 0.5),
        ("a|c", 2, 5, 0.5),
        ("b|c", 2, 5, 0.5),
    ]
    assert (
        collect_sorted_rows(analytics.frequent_category_bundles(spark, folder))
        == expected
    )


def test_cube_counts_distinct_orders_and_distinguishes_subtotals_from_null_category(
    spark, extracts
):
    folder = extracts(
        orders=[order("o1"), order("outside", "2019-01-01")],
        order_items=[item("o1"), item("o1", 2, "p9", price=5), item("outside")],
        customers=[("c1", "u1", 1, "alba", "aa")],
        products=[("p1", "toys")],
    )
    cube = collect_sorted_rows(plans.publish_dashboard_cube(spark, folder))
    march = date(2017, 3, 1)
    assert len(cube) == 12
    assert [*cube[:3], cube[-1]] == [
        (0, march, "aa", None, 1, 1, 5, 1, 5.0),
        (0, march, "aa", "toys", 1, 1, 10, 1, 10.0),
        (1, march, "aa", None, 2, 1, 15, 2, 15.0),
        (7, None, None, None, 2, 1, 15, 2, 15.0),
    ]


class TestSalesOverTime:
    @pytest.fixture
    def folder(self, extracts):
        prices = {
            "2016-01-02": 100,
            "2016-01-03": 100,
            "2016-12-31": 0,
            "2017-01-01": 50,
            "2017-12-30": 7,
        }
        return extracts(
            orders=[order(day, day) for day in prices],
            order_items=[item(day, price=prices[day]) for day in prices],
        )

    def test_yoy_growth_compares_same_month_of_prior_year(self, spark, folder):
        assert collect_sorted_rows(analytics.revenue_growth_yoy(spark, folder)) == [
            (2016, 1, 200, None, None),
            (2016, 12, 0, None, None),
            (2017, 1, 50, 200, -75.0),
            (2017, 12, 7, 0, None),
        ]

    def test_mtd_revenue_carries_forward_on_days_without_sales_and_resets_monthly(
        self, spark, folder
    ):
        daily_rows = collect_sorted_rows(analytics.revenue_mtd(spark, folder))
        assert len(daily_rows) == 1096
        assert [daily_rows[index][1:] for index in (0, 1, 2, 30, 31)] == [
            (0, 0),
            (100, 100),
            (100, 200),
            (0, 200),
            (0, 0),
        ]

    def test_weeks_start_on_sunday(self, spark, folder):
        weekly_rows = collect_sorted_rows(
            analytics.weekly_sales(spark, folder),
            "calendar_year",
            "week_of_year",
            "revenue",
        )
        assert weekly_rows == [
            (2016, 1, 100),
            (2016, 2, 100),
            (2016, 53, 0),
            (2017, 1, 50),
            (2017, 52, 7),
        ]


class TestOrderProgress:
    @pytest.fixture
    def folder(self, extracts):
        orders = [
            _make_delivered_order("late", "2017-03-21 10:00:00"),
            _make_delivered_order("quick", "2017-03-03 10:00:00"),
        ]
        orders += [order("slow", approved="2017-03-02 12:00:00"), order("new")]
        return extracts(
            orders=orders,
            order_items=[item("late", 2), *(item(row[0]) for row in orders)],
            order_payments=[
                ("late", 2, "wallet"),
                *((row[0], 1, "voucher") for row in orders),
            ],
            order_reviews=[
                ("a", "late", 1, None, "too late"),
                ("b", "late", 2),
                ("c", "quick", 5),
                ("d", "new", 9),
            ],
        )

    def test_funnel_reports_count_and_duration_per_stage(self, spark, folder):
        assert collect_sorted_rows(analytics.order_funnel(spark, folder)) == [
            (date(2017, 3, 1), 4, 3, 2, 2, 10.0, 24.0, 264.0)
        ]

    def test_reviews_are_counted_once_and_grouped_by_delivery_punctuality(
        self, spark, folder
    ):
        assert collect_sorted_rows(analytics.reviews_by_punctuality(spark, folder)) == [
            ("late", 1, 2, 1.5, 4.0),
            ("on_time", 1, 1, 5.0, 0.0),
            ("undelivered", 2, 0, None, None),
        ]

    def test_approval_time_is_attributed_to_first_payment_type(self, spark, folder):
        assert collect_sorted_rows(
            analytics.approval_time_by_payment_type(spark, folder)
        ) == [("voucher", 4, 3, 2, 10.0, 26)]
