"""Silver layer: deduplicate by key, standardize text, validate timestamps and amounts, and impute product measures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.functions.parsing import as_int, as_text, as_time, as_unrounded_date
from tillhouse.functions.text import sanitize_text, standardized, strip_outer_quotes
from tillhouse.layers.bronze import parse_fields
from tillhouse.operators.columns import (
    assign,
    null_if_negative,
    standardize_text,
    summarize,
    null_if_out_of_order,
)
from tillhouse.operators.dedup import (
    keep_min_per_key,
    one_row_per_key,
    one_row_per_key_in_place,
    get_rejected_rows,
)
from tillhouse.operators.imputation import impute_group_median
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.screening import any_null, validate_rows
from tillhouse.schemas import Source
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.warehouse import Warehouse

ORDER_STAGE_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
MEDIAN_IMPUTED_MEASURES = tuple(
    name for name in schemas.PRODUCT_MEASURES if name != "product_name_length"
)

# Grouping keys of the two tables that aggregate rows per key instead of rejecting duplicates.
MERGE_KEYS = {
    "geolocation": "geolocation_zip_code_prefix",
    "category_translation": "product_category_name",
}


def _nullify_invalid_amounts(df: DataFrame, *columns: str) -> DataFrame:
    cast_df = assign(
        df, **{column: f"CAST({column} AS {schemas.MONEY})" for column in columns}
    )
    return null_if_negative(cast_df, columns)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Standardize the order status and set out-of-order stage timestamps to null."""
    return null_if_out_of_order(
        standardize_text(orders, ["order_status"]), ORDER_STAGE_COLUMNS
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Set negative prices and freight values to null without dropping rows."""
    return _nullify_invalid_amounts(items, "price", "freight_value")


def clean_order_payments(payments: DataFrame) -> DataFrame:
    """Standardize the payment type and set negative payment values to null."""
    return _nullify_invalid_amounts(
        standardize_text(payments, ["payment_type"]), "payment_value"
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Standardize city and state."""
    return standardize_text(customers, ["customer_city", "customer_state"])


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Standardize city and state."""
    return standardize_text(sellers, ["seller_city", "seller_state"])


def clean_order_reviews(text: DataFrame) -> DataFrame:
    """Clean reviews from the raw string columns, which preserve the original values of rows with shifted fields."""
    return assign(
        text,
        review_id=strip_outer_quotes(as_text("review_id")),
        order_id=strip_outer_quotes(as_text("order_id")),
        review_score=as_int("review_score"),
        review_comment_title=f"trim({as_text('review_comment_title')})",
        review_comment_message=f"trim({as_text('review_comment_message')})",
        review_creation_date=as_unrounded_date("review_creation_date"),
        review_answer_timestamp=as_time("review_answer_timestamp", decimals=0),
    )


def _mean_coordinate(axis: str) -> str:
    """Return a SQL expression for the mean coordinate to eight decimal places.

    Integer arithmetic rounds once, half away from zero, so the result does not depend on partitioning.
    """
    scaled_sum = f"sum({axis}_units)"
    count = f"nullif(sum({axis}_count), 0)"
    return f"(2 * {scaled_sum} + IF({scaled_sum} < 0, -{count}, {count})) div (2 * {count}) / 1e8"


def clean_geolocation(points: DataFrame) -> DataFrame:
    """Aggregate to one row per zip code, with mean coordinates and the maximum city and state, chosen independently.

    Points are pre-aggregated by raw location, so names are cleaned and compared once per spelling, not once per point.
    """
    partial_aggregates = {}
    for axis in ("lat", "lng"):
        partial_aggregates[f"{axis}_units"] = (
            f"sum(CAST(bigint(rint(geolocation_{axis} * 1e8)) AS decimal(18,0)))"
        )
        partial_aggregates[f"{axis}_count"] = f"count(geolocation_{axis})"
    location_columns = (
        "geolocation_zip_code_prefix",
        "geolocation_city",
        "geolocation_state",
    )
    return summarize(
        summarize(
            points.filter("geolocation_zip_code_prefix IS NOT NULL"),
            *location_columns,
            **partial_aggregates,
        ),
        "geolocation_zip_code_prefix",
        geolocation_lat=_mean_coordinate("lat"),
        geolocation_lng=_mean_coordinate("lng"),
        geolocation_city=f"max({standardized('geolocation_city')})",
        geolocation_state=f"max({standardized('geolocation_state')})",
    )


def _deduplicate_translations(lookup: DataFrame) -> DataFrame:
    return keep_min_per_key(
        lookup.filter("product_category_name IS NOT NULL"), ["product_category_name"]
    )


def clean_category_translation(lookup: DataFrame) -> DataFrame:
    """Keep the translation that sorts first for each source category, then trim and lowercase it."""
    english_name = "lower(trim(product_category_name_english))"
    return assign(
        _deduplicate_translations(lookup), product_category_name_english=english_name
    )


def translate_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add each product's cleaned English category, falling back to the source name if there is no translation."""
    translated_df = join_skewed(
        products, _deduplicate_translations(lookup), "product_category_name", "left"
    )
    english_name = sanitize_text(
        "coalesce(product_category_name_english, product_category_name)"
    )
    return assign(translated_df, product_category_name_english=english_name)


def clean_products(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Translate categories and impute missing measures, except name length, with the category median."""
    translated_df = translate_categories(products, lookup)
    return impute_group_median(
        translated_df, "product_category_name_english", MEDIAN_IMPUTED_MEASURES
    )


_CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "orders": clean_orders,
    "order_items": clean_order_items,
    "order_payments": clean_order_payments,
    "customers": clean_customers,
    "sellers": clean_sellers,
    "geolocation": clean_geolocation,
    "category_translation": clean_category_translation,
}

Reader = Callable[[Source], DataFrame]
Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]


class SilverLayer:
    """Builds silver tables as lazy DataFrames from readers of raw text tables and typed bronze tables."""

    def __init__(
        self, text: Reader, bronze: Reader, deduplicate: Deduplicator = one_row_per_key
    ):
        self.text = text
        self.bronze = bronze
        self._deduplicate = deduplicate
        self._tables: dict[Source, DataFrame] = {}

    @classmethod
    def from_extracts(cls, extracts: Extracts) -> SilverLayer:
        """Create a silver layer that reads directly from the extracts, bypassing persisted layers."""
        read_raw = cache(extracts.read)
        return cls(read_raw, lambda source: parse_fields(read_raw(source), source))

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> SilverLayer:
        """Create a silver layer from a directory of Parquet extracts."""
        return cls.from_extracts(Extracts(spark, source_dir))

    @classmethod
    def from_bronze(cls, warehouse: Warehouse) -> SilverLayer:
        """Create a silver layer from the persisted staging and bronze tables."""
        return cls(
            lambda source: warehouse.read(f"staging.{source.name}"),
            lambda source: warehouse.read(f"bronze.{source.name}"),
        )

    def in_place(self) -> SilverLayer:
        """Return an equivalent layer that shuffles only duplicates, at the cost of extra scans.

        Intended for jobs that write or reshuffle full rows.
        """
        return SilverLayer(self.text, self.bronze, one_row_per_key_in_place)

    def kept(self, source: Source) -> DataFrame:
        """Return typed, uncleaned rows deduplicated by key, or all rows if the source has no key."""
        df = self.bronze(source)
        return self._deduplicate(df, source.key) if source.key else df

    def leading(self, source: Source, last_column: str) -> DataFrame:
        """Deduplicate a keyed source, reading and shuffling only the columns up to and including ``last_column``.

        Values match ``kept`` because deduplication compares columns left to right, so later columns only break ties.
        """
        columns = source.columns[: source.columns.index(last_column) + 1]
        return self._deduplicate(self.bronze(source).select(columns), source.key)

    def table(self, source: Source) -> DataFrame:
        """Return the cleaned rows, including columns omitted from the persisted table, such as the seller zip code."""
        if source not in self._tables:
            self._tables[source] = self._clean(source)
        return self._tables[source]

    def _clean(self, source: Source) -> DataFrame:
        if source is schemas.ORDER_REVIEWS:
            return clean_order_reviews(self.text(source))
        if source is schemas.PRODUCTS:
            return clean_products(
                self.kept(source), self.bronze(schemas.CATEGORY_TRANSLATION)
            )
        return _CLEANERS[source.name](self.kept(source))

    def rejected(self, source: Source) -> DataFrame | None:
        """Return rejected bronze rows with ``copies`` and ``reject_reason``, or None if the table never rejects any."""
        if source.key:
            return get_rejected_rows(self.bronze(source), source.key)
        if source.name in MERGE_KEYS:
            df = assign(self.bronze(source), copies="1L")
            return validate_rows(
                df, {"null_key": any_null(MERGE_KEYS[source.name])}
            ).rejected
        return None
