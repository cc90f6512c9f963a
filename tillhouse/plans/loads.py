"""Bronze, silver and gold loads. Each fully refreshes its tables from the stored upstream layer."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.layers import dimensions, facts
from tillhouse.layers.bronze import parse_fields
from tillhouse.layers.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.layers.silver import SilverLayer
from tillhouse.operators.columns import project, summarize, union_all
from tillhouse.operators.joins import UNMATCHED_KEY
from tillhouse.operators.screening import ValidationResult
from tillhouse.plans.run import LoadRun
from tillhouse.schemas import TABLE_SCHEMAS, SOURCES, Source
from tillhouse.session import run_concurrently, staged
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.tables import store_table
from tillhouse.sources.warehouse import Counts, Warehouse, quarantine_of


def _load_bronze_table(
    run: LoadRun, extracts: Extracts, source: Source, strict: bool
) -> Counts:
    """Stage one extract and parse it into bronze. Nulls are counted during the two writes, avoiding an extra scan."""
    warehouse = run.warehouse
    staging_table = f"staging.{source.name}"
    non_blank_counters = {
        name: f"count_if(trim({name}) <> '')" for name in source.columns
    }
    staged_counts = extracts.stage(warehouse, source, strict, non_blank_counters)
    parsed_counts = warehouse.replace(
        f"bronze.{source.name}",
        parse_fields(warehouse.read(staging_table), source),
        counters={name: f"count({name})" for name in source.columns},
    )
    counts = {
        "rows": parsed_counts["rows"],
        "rejected_rows": staged_counts["rejected_rows"],
    }
    for name, kind in source.kinds.items():
        counts[f"null.{name}"] = parsed_counts["rows"] - parsed_counts[name]
        counts[f"failed.{name}"] = (
            0 if kind == "text" else staged_counts[name] - parsed_counts[name]
        )
    return counts


def load_bronze(
    run: LoadRun,
    extracts: Extracts,
    sources: Sequence[Source] = SOURCES,
    strict: bool = False,
) -> None:
    """Copy the extracts into text staging tables, then parse those into typed bronze tables.

    A CSV record with too few or too many fields is quarantined and counted. With ``strict`` it also fails the load.
    """
    steps = {
        f"bronze.{source.name}": partial(
            _load_bronze_table, run, extracts, source, strict
        )
        for source in sources
    }
    with run.audited("load_bronze"):
        run.steps("load_bronze", steps)


def records_report(
    warehouse: Warehouse, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Report the record count and total field length of the CSV extracts, per table and load outcome."""
    records = []
    for source in sources:
        table = f"staging.{source.name}"
        table_name_expr = f"'{source.name}' AS table_name"
        fields_expr = f"array({', '.join(source.columns)})"
        records.append(
            project(
                warehouse.read(table),
                table_name_expr,
                outcome="'loaded'",
                fields=fields_expr,
            )
        )
        records.append(
            project(
                warehouse.read(quarantine_of(table)),
                table_name_expr,
                "fields",
                outcome="reject_reason",
            )
        )
    aggregates = {
        "record_count": "count(*)",
        "text_length": "sum(length(array_join(fields, '')))",
    }
    return summarize(union_all(records), "table_name", "outcome", **aggregates)


def bronze_report(run: LoadRun) -> DataFrame:
    """Report each bronze column's row count, null count and number of nulls caused by parse failures."""
    counters = project(
        run.tables_done("load_bronze"), "*", counter="explode(map_keys(counters))"
    )
    return project(
        counters.filter("counter LIKE 'null.%'"),
        "table_name",
        column_name="split_part(counter, '.', 2)",
        row_count="row_count",
        null_count="counters[counter]",
        failed_count="counters['failed.' || split_part(counter, '.', 2)]",
    )


def _load_silver_table(run: LoadRun, silver: SilverLayer, source: Source) -> Counts:
    table = f"silver.{source.name}"

    def write_table() -> Counts:
        return store_table(run.warehouse, table, silver.table(source), run.loaded_at)

    def write_quarantine() -> int:
        rejected = silver.rejected(source)
        if rejected is None:
            return 0
        counters = {"null_keys": "sum(IF(reject_reason = 'null_key', copies, 0))"}
        return run.warehouse.replace(quarantine_of(table), rejected, counters=counters)[
            "null_keys"
        ]

    write_counts, null_key_rows, rows_in = run_concurrently(
        run.spark, [write_table, write_quarantine, silver.bronze(source).count]
    )
    return {**write_counts, "null_key_rows": null_key_rows, "rows_in": rows_in}


def load_silver(run: LoadRun, sources: Sequence[Source] = SOURCES) -> None:
    """Clean the stored bronze tables into silver, and quarantine rows with null or duplicate keys."""
    silver = SilverLayer.from_bronze(run.warehouse).in_place()
    steps = {
        f"silver.{source.name}": partial(_load_silver_table, run, silver, source)
        for source in sources
    }
    with run.audited("load_silver"):
        run.steps("load_silver", steps)


def silver_report(run: LoadRun) -> DataFrame:
    """Reconcile input and output row counts for each silver table."""
    return project(
        run.tables_done("load_silver"),
        "table_name",
        rows_in="counters['rows_in']",
        null_key_rows="counters['null_key_rows']",
        surplus_rows="counters['rows_in'] - counters['null_key_rows'] - row_count",
        rows_out="row_count",
    )


class GoldTableSpec(NamedTuple):
    """A gold table's build function, input tables and the surrogate keys it looks up from dimensions."""

    build: Callable[..., DataFrame | ValidationResult]
    inputs: tuple[str, ...] = ()
    looked_up: tuple[str, ...] = ()


DIMENSIONS = {
    "gold.dim_product": GoldTableSpec(dimensions.dim_product, ("silver.products",)),
    "gold.dim_customer": GoldTableSpec(dimensions.dim_customer, ("silver.customers",)),
    "gold.dim_seller": GoldTableSpec(dimensions.dim_seller, ("silver.sellers",)),
    "gold.dim_payment_type": GoldTableSpec(
        dimensions.dim_payment_type, ("silver.order_payments",)
    ),
    "gold.dim_geolocation": GoldTableSpec(
        dimensions.dim_geolocation, ("silver.geolocation",)
    ),
}
FACTS = {
    "gold.fact_sales": GoldTableSpec(
        facts.fact_sales,
        (
            "silver.order_items",
            "silver.orders",
            "gold.dim_customer",
            "gold.dim_product",
            "gold.dim_seller",
        ),
        ("customer_key", "product_key", "seller_key"),
    ),
    "gold.fact_order_header": GoldTableSpec(
        facts.fact_order_header,
        ("silver.orders", "gold.dim_customer"),
        ("customer_key",),
    ),
    "gold.fact_order_reviews": GoldTableSpec(
        facts.fact_order_reviews,
        ("silver.order_reviews", "silver.orders", "gold.dim_customer"),
        ("customer_key",),
    ),
    "gold.fact_geolocation": GoldTableSpec(
        facts.fact_geolocation,
        (
            "silver.orders",
            "silver.order_items",
            "silver.customers",
            "gold.dim_geolocation",
        ),
        ("customer_geolocation_key",),
    ),
}


def _read_declared_columns(run: LoadRun, table: str) -> DataFrame:
    return run.warehouse.read(table).selectExpr(*TABLE_SCHEMAS[table])


def _load_gold_table(
    run: LoadRun, table: str, recipe: GoldTableSpec, prepared: Mapping[str, DataFrame]
) -> Counts:
    result = recipe.build(
        *(
            prepared[name] if name in prepared else _read_declared_columns(run, name)
            for name in recipe.inputs
        )
    )
    accepted, rejected = (
        result if isinstance(result, ValidationResult) else (result, None)
    )
    unmatched_condition = (
        " OR ".join(f"{key} = {UNMATCHED_KEY}" for key in recipe.looked_up) or "false"
    )

    def write_table() -> Counts:
        return store_table(
            run.warehouse,
            table,
            accepted,
            run.loaded_at,
            {"unmatched_rows": f"count_if({unmatched_condition})"},
        )

    def write_quarantine() -> int:
        return (
            0
            if rejected is None
            else run.warehouse.replace(quarantine_of(table), rejected)["rows"]
        )

    write_counts, rejected_rows = run_concurrently(
        run.spark, [write_table, write_quarantine]
    )
    return {**write_counts, "rejected_rows": rejected_rows}


def _load_gold_tables(
    run: LoadRun, specs: Mapping[str, GoldTableSpec], prepared: Mapping[str, DataFrame]
) -> None:
    run.steps(
        "load_gold",
        {
            table: partial(_load_gold_table, run, table, specs[table], prepared)
            for table in specs
        },
    )


def _load_facts(run: LoadRun) -> None:
    """Load the fact tables, looking up the orders' customer keys once if several pending facts need them."""
    pending_specs = [
        spec
        for table, spec in FACTS.items()
        if ("load_gold", table) not in run.finished_steps
    ]
    if sum("customer_key" in spec.looked_up for spec in pending_specs) < 2:
        _load_gold_tables(run, FACTS, {})
        return
    keyed_orders = facts.with_customer_key(
        _read_declared_columns(run, "silver.orders"),
        _read_declared_columns(run, "gold.dim_customer"),
    )
    with staged(run.spark, keyed_orders) as orders:
        _load_gold_tables(run, FACTS, {"silver.orders": orders})


def load_gold(run: LoadRun, calendar: Calendar = DEFAULT_CALENDAR) -> None:
    """Rebuild the dimensions from stored silver tables, then the facts using the stored dimensions' surrogate keys.

    Readers still see any previous gold layer until ``repair_gold`` has completed, validated and published this one.
    """
    dim_time = {
        "gold.dim_time": GoldTableSpec(
            partial(dimensions.dim_time, run.spark, calendar)
        )
    }
    with run.audited("load_gold"):
        _load_gold_tables(run, {**DIMENSIONS, **dim_time}, {})
        _load_facts(run)


def gold_report(run: LoadRun) -> DataFrame:
    """Report each gold table's counts of rows written, quarantined, and written with an unmatched dimension key."""
    return project(
        run.tables_done("load_gold"),
        "table_name",
        "row_count",
        rejected_rows="counters['rejected_rows']",
        unmatched_rows="counters['unmatched_rows']",
    )
