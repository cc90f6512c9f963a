"""Propagate order updates to all four fact tables and their quarantine tables, so that gold matches a full rebuild."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.incremental.orders import (
    SALES_FACT_TABLE,
    merge_order_updates,
    get_affected_order_ids,
)
from tillhouse.incremental.upsert import upsert
from tillhouse.layers.facts import MAX_REVIEW_ID_LENGTH
from tillhouse.layers.repairs import UNKNOWN_PRODUCT_KEY, with_payment_key
from tillhouse.operators.columns import assign, project
from tillhouse.operators.joins import KeySet, with_global_aggregates
from tillhouse.plans.loads import FACTS
from tillhouse.plans.repair import publish_gold
from tillhouse.plans.run import LoadRun
from tillhouse.quality.constraints import check_gold_constraints, verify_gold
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.session import run_concurrently, staged
from tillhouse.sources.tables import to_storage_schema
from tillhouse.sources.warehouse import Counts, Warehouse, quarantine_of

MERGE_JOB_NAME = "merge_into_gold"
HEADER_FACT_TABLE = "gold.fact_order_header"
REVIEW_FACT_TABLE = "gold.fact_order_reviews"

# The review fact truncates order IDs, so orders that share a truncated ID are always rebuilt together.
_TRUNCATED_ORDER_ID = f"left(order_id, {MAX_REVIEW_ID_LENGTH})"


def _read_changed_rows(
    warehouse: Warehouse, changed: DataFrame, key: str, table: str
) -> DataFrame:
    """Read a table's declared columns. If it has ``order_id``, keep only rows that match a ``changed`` order on ``key``."""
    df = warehouse.read(table).select(*TABLE_SCHEMAS[table])
    if "order_id" not in df.columns:
        return df
    return (
        KeySet(project(changed, _key=key), "_key")
        .matching(assign(df, _key=key))
        .drop("_key")
    )


def _apply_fact_repairs(
    warehouse: Warehouse, changed: DataFrame, table: str, df: DataFrame
) -> DataFrame:
    """Apply gold repairs to rebuilt rows. Existing order headers keep their surrogate keys; new ones get unused keys."""
    read_changed = partial(_read_changed_rows, warehouse, changed, "order_id")
    if table == SALES_FACT_TABLE:
        return with_payment_key(
            df,
            read_changed("silver.order_payments"),
            warehouse.read("gold.dim_payment_type"),
        )
    if table == REVIEW_FACT_TABLE:
        return assign(df, product_key=f"{UNKNOWN_PRODUCT_KEY}L")
    if table == HEADER_FACT_TABLE:
        with_existing_key = df.join(
            project(
                read_changed(HEADER_FACT_TABLE), "order_id", kept_key="order_header_sk"
            ),
            "order_id",
            "left",
        )
        with_max_key = with_global_aggregates(
            with_existing_key,
            warehouse.read(HEADER_FACT_TABLE),
            last_key="coalesce(max(order_header_sk), 0)",
        )
        return assign(
            with_max_key,
            order_header_sk="coalesce(kept_key, last_key + order_header_sk)",
        ).select(df.columns)
    return df


def _merge_fact(run: LoadRun, changed: DataFrame, table: str) -> Counts:
    warehouse = run.warehouse
    fact_spec = FACTS[table]
    key = _TRUNCATED_ORDER_ID if table == REVIEW_FACT_TABLE else "order_id"
    replaced_keys = project(changed, order_id=key)
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(run.spark, df))

        inputs = map(
            partial(_read_changed_rows, warehouse, changed, key), fact_spec.inputs
        )
        accepted, rejected = fact_spec.build(
            *(stage(df) if "order_id" in df.columns else df for df in inputs)
        )
        fact_rows = stage(
            _apply_fact_repairs(
                warehouse,
                changed,
                table,
                to_storage_schema(table, accepted, run.loaded_at),
            )
        )
        upsert(warehouse, table, fact_rows, "order_id", replaced_keys)
        upsert(warehouse, quarantine_of(table), rejected, "order_id", replaced_keys)
        return {"rows": fact_rows.count()}


def merge_updates_into_gold(
    warehouse: Warehouse, updates: DataFrame, strict: bool = False
) -> LoadRun:
    """Merge one batch of the raw order feed into silver orders, and rebuild those orders' rows in every fact table.

    Fact rows may be inserted, updated, deleted, or moved into or out of quarantine. Dimensions are not modified.
    Gold is then validated and published atomically; with ``strict``, a column constraint violation blocks publishing.
    After a failure, readers still see the previous gold layer and the batch can be retried. Batches may be split,
    reordered and replayed.
    """
    run = LoadRun.start(warehouse)
    with run.audited(MERGE_JOB_NAME):
        merge_order_updates(run.warehouse, updates)
        with staged(run.spark, get_affected_order_ids(updates)) as changed:
            run.steps(
                MERGE_JOB_NAME,
                {table: partial(_merge_fact, run, changed, table) for table in FACTS},
            )
        checks = [
            partial(verify_gold, run.warehouse),
            partial(check_gold_constraints, run.warehouse, strict),
        ]
        run_concurrently(run.spark, checks)
        publish_gold(run)
    return run
