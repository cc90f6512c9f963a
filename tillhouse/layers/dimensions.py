"""The six gold dimensions. Surrogate keys run from 1 to n in business key order, so loads are deterministic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import date_key, week_of_year
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.screening import ValidationResult, any_null, validate_rows
from tillhouse.schemas import PRODUCT_MEASURES

# Payment types classified as card payments, and the labels of the two payment groups.
CARD_TYPES = ("credit_card", "debit_card")
CARD_GROUP = "Card Payment"
OTHER_GROUP = "Other"

# City and state names in the geolocation dimension are truncated to these lengths.
MAX_CITY_LENGTH = 100
MAX_STATE_LENGTH = 20


@dataclass(frozen=True)
class Calendar:
    """Inclusive date range of the time dimension. Date-based reports exclude dates outside this range."""

    start: date = date(2016, 1, 1)
    end: date = date(2018, 12, 31)

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"The calendar ends on {self.end}, before its start on {self.start}."
            )

    @classmethod
    def covering(
        cls, df: DataFrame, timestamp_columns: Sequence[str]
    ) -> Calendar | None:
        """Return a calendar of full years spanning two or more timestamp columns, or None if they have no values."""
        columns = ", ".join(timestamp_columns)
        year_range = summarize(
            df,
            first=f"year(min(least({columns})))",
            last=f"year(max(greatest({columns})))",
        )
        min_year, max_year = year_range.first()
        return (
            None
            if min_year is None
            else cls(date(min_year, 1, 1), date(min(max_year, date.max.year), 12, 31))
        )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


DEFAULT_CALENDAR = Calendar()


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension with one row per silver account. A person may have multiple accounts."""
    dim_df = project(
        customers,
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        is_current="true",
    )
    return number_rows(dim_df, ["customer_id"], "customer_key")


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension with one row per silver product, using English category names."""
    category = "product_category_name_english AS product_category_name"
    return number_rows(
        products.selectExpr("product_id", category, *PRODUCT_MEASURES),
        ["product_id"],
        "product_key",
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension with one row per silver seller, including sellers with no sales."""
    return number_rows(
        sellers.selectExpr("seller_id", "seller_city", "seller_state"),
        ["seller_id"],
        "seller_key",
    )


def dim_payment_type(payments: DataFrame) -> ValidationResult:
    """Build the dimension of distinct payment types. Null types produce a single rejected row."""
    valid_df, rejected_df = validate_rows(
        payments.select("payment_type").distinct(),
        {"missing_type": any_null("payment_type")},
    )
    dim_df = assign(
        valid_df,
        payment_type_group=f"IF(payment_type IN {CARD_TYPES}, '{CARD_GROUP}', '{OTHER_GROUP}')",
    )
    return ValidationResult(
        number_rows(dim_df, ["payment_type"], "payment_key"), rejected_df
    )


def validate_zips(zips: DataFrame) -> ValidationResult:
    """Reject zip codes with a null city or state, and truncate accepted names to their maximum lengths."""
    reject_rules = {
        "missing_city": any_null("geolocation_city"),
        "missing_state": any_null("geolocation_state"),
    }
    valid_df, rejected_df = validate_rows(zips, reject_rules)
    truncated_df = project(
        valid_df,
        "geolocation_zip_code_prefix",
        geolocation_city=f"left(geolocation_city, {MAX_CITY_LENGTH})",
        geolocation_state=f"left(geolocation_state, {MAX_STATE_LENGTH})",
    )
    return ValidationResult(truncated_df, rejected_df)


def dim_geolocation(zips: DataFrame) -> ValidationResult:
    """Build the geolocation dimension with one row per valid zip code. Coordinates are kept only in silver."""
    valid_df, rejected_df = validate_zips(zips)
    return ValidationResult(
        number_rows(valid_df, ["geolocation_zip_code_prefix"], "geolocation_key"),
        rejected_df,
    )


def dim_time(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Build the time dimension with one row per calendar day and an integer yyyyMMdd key."""
    dates_df = project(
        spark.range(calendar.days),
        day=f"date_add(DATE '{calendar.start}', CAST(id AS int))",
    )
    return project(
        dates_df,
        time_key=date_key("day"),
        full_date="day",
        calendar_year="year(day)",
        calendar_quarter="quarter(day)",
        calendar_month="month(day)",
        day_of_month="day(day)",
        day_of_week="date_format(day, 'EEEE')",
        week_of_year=week_of_year("day"),
        is_weekend="weekday(day) >= 5",
    )
