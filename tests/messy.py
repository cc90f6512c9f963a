"""Generate a small marketplace dataset with data quality issues. All values, including corrupted text, are synthetic.

Values have low cardinality, so ties, duplicate keys and orphaned foreign keys are common. The data is also skewed: one
order has a third of the line items, and one customer account has a third of the orders and updates.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

BLANKS = [None, "", " "]
BAD_NUMBERS = [
    *BLANKS,
    "n/a",
    "12,50",
    "$3",
    "1e2",
    "7\r",
    "\t7",
    "99999999999",
    "٣",
    "1 2",
    "+",
    ".",
    "3.5",
]
BAD_TIMES = [
    *BLANKS,
    "2017-02-30",
    "0000-01-01",
    "27/11/2017 09:30",
    "2017-05-01 24:00:00",
    "2017-05-01 10:00",
    "2017",
]
CITIES = [
    "Alba",
    " alba ",
    "álba",
    "ÁLBA",
    "bruma",
    "cora\t",
    "cora\xa0",
    "dune",
    "eld",
    "fen",
    "gor",
]
CITIES += ["📦", "ｚ", "x" * 120]
STATES = ["AA", "aa ", "BB", "cc", "a state with a rather long name"]
CATEGORIES = ["toys", "TOYS", "lamps", "lamps\xa0", " rugs ", "pens", "\t", "maps"]
STATUSES = [
    "delivered",
    "delivered",
    " Canceled",
    "canceled",
    "cancelled",
    "shipped",
    "held for a manual inspection",
]
AMOUNTS = [
    "10",
    "10.00",
    " 2.345",
    ".5",
    "7.",
    "0",
    "-0.004",
    "-3",
    "250.10",
    "99999999.99",
]
CHANGE_TIMES = ["2018-01-01", "2018-02-01"]
TRANSLATIONS = [
    ("toys", "Toys\r"),
    ('"toys"', "Zoo"),
    ("lamps", None),
    ("lamps", "Lights"),
    ("pens", " "),
    (None, "x"),
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, dirty_values=BLANKS, dirty_rate=0.08):
        return self.random.choice(
            dirty_values if self.random.random() < dirty_rate else values
        )

    def id(self, prefix: str, cardinality: int, hot: bool = False):
        index = (
            0
            if hot and self.random.random() < 1 / 3
            else self.random.randrange(cardinality)
        )
        key = f"{prefix}{index}"
        return self.pick(
            [key],
            [*BLANKS, '""', f'"{key}"', f" {key} ", f'" {key}"', key.upper(), key * 30],
            0.12,
        )

    def whole(self, low: int, high: int):
        number = self.random.randint(low, high)
        return self.pick([number, number, f" {number}", f"{number:+04d}"], BAD_NUMBERS)

    def money(self):
        return self.pick(AMOUNTS, BAD_NUMBERS)

    def moment(self) -> datetime:
        day = datetime(2015, 12, 20) + timedelta(self.random.randrange(0, 1130, 13))
        return day + timedelta(seconds=self.random.choice([0, 39_599, 50_000, 86_399]))

    def time(self, ts: datetime):
        variants = [
            f"{ts}",
            f"{ts}",
            ts.isoformat(),
            f" {ts}.9995 ",
            f"{ts}.4999999",
            f"{ts:%F}",
        ]
        return self.pick(variants, BAD_TIMES)

    def place(self):
        zip_code = self.random.randint(0, 14)
        return (
            self.pick([zip_code, f'"{zip_code:05d}"'], BAD_NUMBERS),
            self.pick(CITIES),
            self.pick(STATES),
        )

    def order(self, cardinality: int):
        purchase_ts = self.moment()
        stage_times = (
            purchase_ts + timedelta(hours=self.random.randint(-20, 60) + 40 * stage)
            for stage in range(4)
        )
        return (
            self.id("o", cardinality),
            self.id("c", 70, hot=True),
            self.pick(STATUSES),
            *map(self.time, (purchase_ts, *stage_times)),
        )

    def customer(self, cardinality: int, hot: bool = False):
        return self.id("c", cardinality, hot), self.id("u", 40), *self.place()

    def product(self):
        return (
            self.id("p", 30),
            self.pick(CATEGORIES),
            *(self.whole(-3, 6) for _ in range(7)),
        )

    def item(self):
        order_id = self.id("o", 130, hot=True)
        item_number = self.whole(1, 400 if order_id == "o0" else 4)
        product_id = self.id("p", 34, hot=True)
        seller_id = self.id("s", 14)
        return (
            order_id,
            item_number,
            product_id,
            seller_id,
            self.time(self.moment()),
            self.money(),
            self.money(),
        )

    def payment(self):
        order_id = self.pick([self.id("o", 130)], ["o1\r", '"o2"\r'])
        payment_type = self.pick(["credit_card", " Debit_Card", "voucher", "WALLET"])
        return order_id, self.whole(1, 3), payment_type, self.whole(0, 5), self.money()

    def review(self):
        comments = ["fine", ' a "quoted", odd\r\nline \\', "📦 ", "y" * 600]
        created_ts = self.moment()
        ids = (self.id("r", 200), self.id("o", 130))
        answered_ts = created_ts + timedelta(hours=self.random.randint(0, 250))
        return (
            *ids,
            self.whole(-1, 6),
            self.pick(comments),
            self.pick(comments),
            self.time(created_ts),
            self.time(answered_ts),
        )

    def point(self):
        zip_code, city, state = self.place()
        coordinates = [
            "-23.00000001",
            "-23.000000025",
            "12.5",
            "-46.6",
            "95",
            "99.999999999",
            "-101.5",
        ]
        return (
            zip_code,
            self.pick(coordinates, BAD_NUMBERS),
            self.pick(coordinates, BAD_NUMBERS),
            city,
            state,
        )

    def table(self, num_rows: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(num_rows)]
        rows += [*self.random.choices(rows, k=num_rows // 10), (None,), ()]
        self.random.shuffle(rows)
        return rows


def generate_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    gen = _MessyDataGenerator(seed)
    return {
        "orders": gen.table(200, lambda: gen.order(120)),
        "order_items": gen.table(600, gen.item),
        "order_payments": gen.table(200, gen.payment),
        "order_reviews": gen.table(200, gen.review),
        "customers": gen.table(120, lambda: gen.customer(60))
        + [("c0", "u0", 3, "alba", "aa")],
        "sellers": gen.table(25, lambda: (gen.id("s", 12), *gen.place())),
        "products": gen.table(70, gen.product),
        "geolocation": gen.table(30, gen.point)
        + [(77, 1, 1, None, "aa"), (78, None, None, "eld", "")],
        "category_translation": TRANSLATIONS,
        "order_updates": gen.table(
            150, lambda: (*gen.order(130), gen.pick(CHANGE_TIMES, BAD_TIMES))
        ),
        "customer_updates": gen.table(
            150, lambda: (*gen.customer(70, hot=True), gen.time(gen.moment()))
        ),
    }
