"""Tests for the silver and gold tables against hand-computed results."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import item, order, collect_sorted_rows
from tillhouse.layers import queries
from tillhouse.layers.dimensions import Calendar, dim_time
from tillhouse.plans import queries as jobs


def test_categories_use_min_translation_or_fall_back_to_original_name(spark, extracts):
    input_dir = extracts(
        products=[("p1", "a"), ("p2", "B")],
        category_translation=[("a", "Zoo"), ("a", "Toys\r")],
    )
    products_df = queries.silver_products(spark, input_dir)
    assert collect_sorted_rows(
        products_df, "product_id", "product_category_name_english"
    ) == [("p1", "toys"), ("p2", "b")]


def test_geolocation_aggregates_city_and_state_independently_and_rounds_mean_half_up(
    spark, extracts
):
    input_dir = extracts(
        geolocation=[
            ("01", "-10", "-0.00000001", "A", "ZZ"),
            ("1", "-20", "-0.00000002", "b", "aa"),
        ]
    )
    assert collect_sorted_rows(queries.silver_geolocation(spark, input_dir)) == [
        (1, -15.0, -0.00000002, "b", "zz")
    ]


def test_rejected_rows_are_quarantined_with_reason(spark, extracts, warehouse):
    input_dir = extracts(
        sellers=[
            ("s1", 2, "Alba"),
            ("s1", 1, "Bruma"),
            ('"s1"', 1, "Bruma"),
            (" ", 3, "Cora"),
        ]
    )
    assert collect_sorted_rows(queries.silver_sellers(spark, input_dir, warehouse)) == [
        ("s1", "alba", None)
    ]
    rejected_rows = collect_sorted_rows(
        warehouse.read("quarantine.silver_sellers"),
        "seller_city",
        "copies",
        "reject_reason",
    )
    assert rejected_rows == [("Bruma", 2, "repeated_key"), ("Cora", 1, "null_key")]


def test_calendar(spark):
    assert dim_time(spark).count() == 1096
    assert collect_sorted_rows(
        dim_time(spark, Calendar(date(2016, 12, 30), date(2017, 1, 1)))
    ) == [
        (20161230, date(2016, 12, 30), 2016, 4, 12, 30, "Friday", 53, False),
        (20161231, date(2016, 12, 31), 2016, 4, 12, 31, "Saturday", 53, True),
        (20170101, date(2017, 1, 1), 2017, 1, 1, 1, "Sunday", 1, True),
    ]
    with pytest.raises(ValueError, match="before its start"):
        Calendar(date(2018, 1, 1), date(2017, 1, 1))


def test_sales_drop_unknown_orders_reject_invalid_lines_and_keep_unknown_products(
    spark, extracts, warehouse
):
    input_dir = extracts(
        orders=[order("o1"), order("o2", estimate=None)],
        order_items=[
            item("o1", 1, price="0"),
            item("o1", 2, "p9"),
            item("o1", 3, price="-1"),
            item("o2"),
            item("o3"),
        ],
        products=[("p1",)],
    )
    sales_df = queries.gold_fact_sales(spark, input_dir, warehouse)
    assert collect_sorted_rows(
        sales_df, "order_item_id", "product_key", "order_delivered_time_key"
    ) == [(1, 1, 0), (2, 0, 0)]
    rejected_rows = collect_sorted_rows(
        warehouse.read("quarantine.gold_fact_sales"), "order_id", "reject_reason"
    )
    assert rejected_rows == [("o1", "bad_amount"), ("o2", "missing_date")]


def test_durations_count_hour_and_day_boundaries_crossed(spark, extracts):
    after_midnight = dict.fromkeys(
        ["approved", "carrier", "delivered"], "2017-03-02 00:01:00"
    )
    input_dir = extracts(
        orders=[order("o1", "2017-03-01 23:59:00", **after_midnight)],
        order_items=[
            item("o1", 1, freight="1"),
            item("o1", 2, price="-5", freight="2"),
        ],
        customers=[("c1", "u1", 7)],
        geolocation=[(7, 1, 1, "alba", "aa")],
    )
    assert collect_sorted_rows(
        queries.gold_fact_order_header(spark, input_dir), "time_to_approve_hours"
    ) == [(1,)]
    assert collect_sorted_rows(queries.gold_fact_geolocation(spark, input_dir)) == [
        ("o1", 1, 1, 20170301, 20170302, Decimal(3), 1)
    ]


def test_multiple_payments_do_not_fan_out_sale_lines(spark, extracts):
    input_dir = extracts(
        orders=[order("o1")],
        order_items=[item("o1", 1), item("o1", 2)],
        order_payments=[("o1", 1, " "), ("o1", 2, "Voucher"), ("o1", 3, "credit_card")],
    )
    assert (
        collect_sorted_rows(
            jobs.backfill_payment_key(spark, input_dir), "payment_key", "payment_type"
        )
        == [(2, "voucher")] * 2
    )


def test_customers_in_unmatched_city_share_one_inferred_location(spark, extracts):
    input_dir = extracts(
        customers=[
            ("c1", "u1", 7, "Cora", "aa"),
            ("c2", "u2", 8, "cora", "AA"),
            ("c3", "u3", 8, "alba", "aa"),
        ],
        geolocation=[(7, 1, 1, "alba", "aa"), (8, 1, 1, "alba", "aa")],
    )
    backfilled_df = jobs.backfill_geolocation_key(spark, input_dir)
    keys = collect_sorted_rows(
        backfilled_df, "customer_id", "geolocation_key", "geolocation_zip_code_prefix"
    )
    assert keys == [("c1", 3, 0), ("c2", 3, 0), ("c3", 1, 7)]


class TestSalvage:
    """Tests for recovering reviews split across lines. The malformed records are synthetic."""

    CREATED, ANSWERED = "2018-01-02 00:00:00", "2018-01-03 10:00:00"
    TIMES = (date(2018, 1, 2), datetime(2018, 1, 3, 10))

    def broken(self, index, tail_text, created=CREATED):
        return [
            (f"r{index}", f"o{index}", 4, None, "it began"),
            (*tail_text.split(","), created, self.ANSWERED),
        ]

    def test_split_records_round_trip(self, spark, extracts):
        tail_texts = ["and ended", "then, later,, it ended", "1, 2,3", "a b,c,d,e,f"]
        rows = [("r9", "o9", 5, None, "whole", self.CREATED, self.ANSWERED)]
        rows += [("r8", "o8", "n/a", None, "2018-01-01", self.CREATED)]
        rows += [
            row
            for i, tail_text in enumerate(tail_texts)
            for row in self.broken(i, tail_text)
        ]
        assert collect_sorted_rows(
            queries.salvage_spilled_reviews(spark, extracts(order_reviews=rows))
        ) == [
            (
                f"r{i}",
                f"o{i}",
                4,
                None,
                f"it began\n{tail_text}",
                *self.TIMES,
                "rejoined",
                True,
            )
            for i, tail_text in enumerate(tail_texts)
        ]

    def test_unparseable_creation_time_is_not_appended_to_comment(
        self, spark, extracts
    ):
        salvaged_df = queries.salvage_spilled_reviews(
            spark, extracts(order_reviews=self.broken(1, "it ended", "n/a"))
        )
        assert collect_sorted_rows(salvaged_df) == [
            (
                "r1",
                "o1",
                4,
                None,
                "it began\nit ended",
                None,
                self.TIMES[1],
                "rejoined",
                True,
            )
        ]

    def test_reordered_fragments_are_preserved_and_rejoined_only_by_row_order(
        self, spark, extracts
    ):
        heads, tails = zip(*(self.broken(i, f"rest {i}") for i in range(3)))
        input_dir = extracts(order_reviews=heads + tails)
        columns = ("salvage", "review_comment_message")
        fragments = [("head_only", "it began")] * 3 + [
            ("tail_only", f"rest {i}") for i in range(3)
        ]
        assert (
            collect_sorted_rows(
                queries.salvage_spilled_reviews(spark, input_dir, use_row_order=False),
                *columns,
            )
            == fragments
        )
        salvaged_df = queries.salvage_spilled_reviews(
            spark, input_dir, use_row_order=True
        )
        assert collect_sorted_rows(
            salvaged_df.filter("rests_on_row_order"), *columns
        ) == [("rejoined", "it began\nrest 0")]
        assert (
            collect_sorted_rows(salvaged_df.filter("NOT rests_on_row_order"), *columns)
            == fragments[:2] + fragments[4:]
        )

    @pytest.mark.usefixtures("many_slices")
    def test_numbered_lines_round_trip_in_any_order(self, spark, extracts):
        rng, lines, expected = random.Random(1), [], []
        for i in range(60):
            continuations = rng.choices(
                ["", "so, so\r", "fine", 'a 12" pan,, sadly'],
                k=rng.choice([0, 1, 2, 150]),
            )
            rows = [
                [f"r{i}", f"o{i}", 4, None, "it began"],
                *(line.split(",") for line in continuations),
            ]
            rows[-1] += [self.CREATED, self.ANSWERED]
            record = (
                f"r{i}",
                f"o{i}",
                4,
                None,
                "\n".join(["it began", *continuations]),
                *self.TIMES,
            )
            expected.append(
                (
                    "a.csv",
                    len(lines) + 2,
                    len(rows),
                    *record,
                    "rejoined" if continuations else "whole",
                )
            )
            lines += [
                ("a.csv", line_number, *row)
                for line_number, row in enumerate(rows, len(lines) + 2)
            ]
        input_dir = extracts(review_lines=rng.sample(lines, len(lines)) + lines[:9])
        assert (
            collect_sorted_rows(queries.reassemble_review_lines(spark, input_dir))
            == expected
        )

    def test_fragments_are_not_rejoined_across_missing_lines_or_file_boundaries(
        self, spark, extracts, warehouse
    ):
        head, tail = self.broken(1, "it ended")
        rows_by_position = {
            ("a", 2): head,
            ("a", 3): ("went on",),
            ("a", 5): ("adrift",),
            ("a", 7): tail,
            ("a", 8): tail,
        }
        rows_by_position |= {("a", 9): head, ("b", 10): tail}
        lines = [
            ("a", 3, "another third line"),
            *((*position, *row) for position, row in rows_by_position.items()),
        ]
        records_df = queries.reassemble_review_lines(
            spark, extracts(review_lines=lines), warehouse
        )
        assert collect_sorted_rows(
            records_df, "first_line", "salvage", "review_comment_message"
        ) == [
            (2, "head_only", "it began\nwent on"),
            (5, "fragment", "adrift"),
            (7, "tail_only", "it ended"),
            (8, "tail_only", "it ended"),
            (9, "head_only", "it began"),
            (10, "tail_only", "it ended"),
        ]
        assert collect_sorted_rows(
            warehouse.read("quarantine.review_lines"), "review_id"
        ) == [("another third line",)]

    def test_sample_line_counts_reconcile(self, spark, sample_dir, warehouse):
        outcomes_df = (
            queries.reassemble_review_lines(spark, sample_dir, warehouse)
            .groupBy("salvage")
            .sum("line_count")
        )
        line_counts = dict(outcomes_df.collect())
        [(rejected_count,)] = collect_sorted_rows(
            warehouse.read("quarantine.review_lines"), "sum(copies)"
        )
        assert (
            sum(line_counts.values()) + rejected_count
            == spark.read.parquet(f"{sample_dir}/raw_review_lines.parquet").count()
        )
        assert line_counts["rejoined"] > 0.8 * (
            sum(line_counts.values()) - line_counts["whole"]
        )
