"""Full refresh pipeline, from a directory of extracts to a repaired and validated gold layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import total
from tillhouse.layers.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.layers.silver import SilverLayer
from tillhouse.operators.columns import summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.plans.loads import load_bronze, load_gold, load_silver
from tillhouse.plans.repair import REPAIRS, clean_dim_product, repair_gold
from tillhouse.plans.run import LoadRun
from tillhouse.quality.constraints import check_columns
from tillhouse.schemas import SOURCES, Source
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.tables import store_table
from tillhouse.sources.warehouse import Counts, Warehouse

REFRESH_JOB = "refresh_warehouse"
RELOAD_JOB = "reload_gold"


def build_gold(run: LoadRun, calendar: Calendar = DEFAULT_CALENDAR) -> None:
    """Load, clean and repair the gold layer from the stored silver layer."""
    load_gold(run, calendar)
    clean_dim_product(run)
    repair_gold(run)


def build_from_silver(silver: SilverLayer, warehouse: Warehouse) -> LoadRun:
    """Write the silver tables and build gold from them, skipping the bronze layer and its audit records."""
    run, silver = LoadRun.start(warehouse), silver.in_place()

    def write_table(source: Source) -> Counts:
        return store_table(
            warehouse, f"silver.{source.name}", silver.table(source), run.loaded_at
        )

    run.steps(
        "store_silver",
        {f"silver.{source.name}": partial(write_table, source) for source in SOURCES},
    )
    build_gold(run)
    return run


def reload_gold(warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR) -> LoadRun:
    """Rebuild a live gold layer. Readers see the previous version until the new one is complete.

    On failure the previous version stays visible, and the next call resumes the load unless silver has changed.
    """
    silver_versions = {
        table: warehouse.version(table).number for table in warehouse.tables("silver")
    }
    run = LoadRun.resume(
        warehouse, RELOAD_JOB, {"silver": silver_versions, "calendar": str(calendar)}
    )
    with run.audited(RELOAD_JOB):
        build_gold(run, calendar)
    return run


def refresh_warehouse(
    extracts: Extracts,
    warehouse: Warehouse,
    calendar: Calendar = DEFAULT_CALENDAR,
    resume: bool = True,
    strict: bool = False,
) -> LoadRun:
    """Load bronze, silver and gold, stopping at the first failure, and register every table as a view.

    If the last refresh failed and the extracts and calendar are unchanged, its completed steps are skipped.
    ``resume=False`` always starts a new load. With ``strict``, a malformed record or a silver value that is too long
    or missing fails the refresh before gold is modified.
    """
    settings = {"extracts": extracts.fingerprint(SOURCES), "calendar": str(calendar)}
    run = (
        LoadRun.resume(warehouse, REFRESH_JOB, settings)
        if resume
        else LoadRun.start(warehouse, settings)
    )
    with run.audited(REFRESH_JOB):
        load_bronze(run, extracts, strict=strict)
        load_silver(run)
        if strict:
            check_columns(warehouse, strict=True)
        build_gold(run, calendar)
    warehouse.register_views("bronze", "silver", "gold")
    return run


def refresh_report(run: LoadRun) -> DataFrame:
    """Report each loaded table's final row count and the attempt that last wrote it."""
    return summarize(
        run.tables_done(
            "load_bronze", "load_silver", "load_gold", "seller_locations", *REPAIRS
        ),
        "layer",
        "table_name",
        row_count="max_by(row_count, struct(attempt, logged_at))",
        written_in_run="max(attempt)",
    ).orderBy("layer", "table_name")


def sales_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate line count, revenue and freight by year, state, category and payment group.

    Dimensions are left-joined on the stored fact's keys, so the totals match the fact and can sanity-check a refresh.
    """
    snapshot = warehouse.snapshot()

    def read_gold(table: str, *columns: str) -> DataFrame:
        return snapshot.read(f"gold.{table}").selectExpr(*columns)

    customers_df = read_gold("dim_customer", "customer_key", "geolocation_key")
    states_df = read_gold(
        "dim_geolocation", "geolocation_key", "geolocation_state AS state"
    )
    lookups = {
        "order_purchase_time_key": read_gold(
            "dim_time", "time_key AS order_purchase_time_key", "calendar_year"
        ),
        "payment_key": read_gold(
            "dim_payment_type", "payment_key", "payment_type_group"
        ),
        "customer_key": join_skewed(customers_df, states_df, "geolocation_key"),
        "product_key": read_gold(
            "dim_product", "product_key", "product_category_name AS category"
        ),
    }
    sales_df = read_gold("fact_sales", "*")
    for join_key, lookup_df in lookups.items():
        sales_df = join_skewed(sales_df, lookup_df, join_key, "left")
    return summarize(
        sales_df,
        "calendar_year",
        "state",
        "category",
        "payment_type_group",
        line_count="count(*)",
        revenue=total("price"),
        freight=total("freight_value"),
    )
