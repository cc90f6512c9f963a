"""SCD Type 2 customer history and point-in-time lookups.

Each customer's timeline is split into slices, so customers with many updates or orders are still processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import total
from tillhouse.incremental.upsert import (
    HashPartitioner,
    quarantine_updates,
    validate_updates,
    upsert,
)
from tillhouse.layers.facts import order_totals
from tillhouse.layers.silver import clean_customers
from tillhouse.operators.columns import project, summarize, union_all
from tillhouse.operators.dedup import keep_max_per_key
from tillhouse.operators.ordering import (
    RunningAggregate,
    with_slice_id,
    with_running_aggregates,
)
from tillhouse.schemas import CUSTOMER_UPDATES, CUSTOMERS
from tillhouse.session import run_concurrently, staged
from tillhouse.sources.warehouse import Warehouse

HISTORY_TABLE = "gold.dim_customer_history"
UPDATE_LOG_TABLE = "bronze.customer_updates"

TRACKED_COLUMNS = CUSTOMERS.columns[1:]
_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


def build_initial_versions(customers: DataFrame) -> DataFrame:
    """Build one open-ended initial version for each silver customer."""
    validity_columns = {
        "valid_from": _NULL_TIMESTAMP,
        "valid_to": _NULL_TIMESTAMP,
        "is_current": "true",
    }
    return project(
        customers,
        "customer_id",
        "1 AS version_number",
        *TRACKED_COLUMNS,
        **validity_columns,
    )


def build_customer_snapshots(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every customer snapshot with its ``valid_from``. Ties on ``changed_at`` keep the update that sorts highest."""
    changes = clean_customers(keep_max_per_key(updates, ["customer_id", "changed_at"]))
    initial_snapshots = project(
        customers, *CUSTOMERS.columns, valid_from=_NULL_TIMESTAMP
    )
    return initial_snapshots.unionByName(
        project(changes, *CUSTOMERS.columns, valid_from="changed_at")
    )


def build_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from silver ``customers`` and parsed ``updates``, regardless of arrival order.

    An update creates a version only if it changes a tracked column. ``valid_from`` is null for the initial version.
    ``valid_to`` is exclusive, and is null for the current version.
    """
    state_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    snapshots = project(
        build_customer_snapshots(customers, updates),
        "customer_id",
        "valid_from",
        state=state_struct,
    )
    partition_by = ["customer_id"]
    order_by = ["valid_from"]
    with_previous = with_running_aggregates(
        with_slice_id(snapshots, partition_by + order_by),
        partition_by,
        order_by,
        previous=RunningAggregate("max", "struct(valid_from, state)"),
    )
    versions = with_running_aggregates(
        with_previous.filter("NOT state <=> previous.state"),
        partition_by,
        order_by,
        earlier_versions=RunningAggregate("sum", "1"),
        valid_to=RunningAggregate("min", "valid_from", "after"),
    )
    version_number = "CAST(earlier_versions + 1 AS int) AS version_number"
    return project(
        versions,
        "customer_id",
        version_number,
        "state.*",
        "valid_from",
        "valid_to",
        is_current="valid_to IS NULL",
    )


def initialize_customer_history(warehouse: Warehouse, customers: DataFrame) -> None:
    """Overwrite the history table with one open-ended version per silver customer, and clear the update log."""
    empty_log = project(
        customers.filter("false"), *CUSTOMERS.columns, changed_at=_NULL_TIMESTAMP
    )
    partitioner = HashPartitioner.of(warehouse, HISTORY_TABLE, "customer_id")
    writes = [
        lambda: warehouse.replace(
            HISTORY_TABLE,
            partitioner.assign(build_initial_versions(customers)),
            partitioner.column,
        ),
        lambda: warehouse.replace(
            UPDATE_LOG_TABLE, partitioner.assign(empty_log), partitioner.column
        ),
    ]
    run_concurrently(warehouse.spark, writes)


def merge_customer_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Merge one batch of the raw customer feed into the history table, closing old versions and opening new ones.

    A late-arriving update can turn a subsequent no-op update into a real change. Every update is therefore logged, and
    the versions of affected customers are rebuilt from their initial version and full update log. Only those customers'
    buckets of the history and log tables are read or written.
    """
    valid_updates = validate_updates(updates, CUSTOMER_UPDATES, "customer_id").accepted
    partitioner = HashPartitioner.of(warehouse, HISTORY_TABLE, "customer_id")
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.append(
                UPDATE_LOG_TABLE, partitioner.assign(valid_updates)
            ),
            lambda: quarantine_updates(
                warehouse, updates, CUSTOMER_UPDATES, "customer_id"
            ),
        ],
    )
    with staged(
        warehouse.spark,
        partitioner.assign(valid_updates.select("customer_id").distinct()),
    ) as affected_ids:
        initial_versions = partitioner.look_up(
            warehouse.read(HISTORY_TABLE).filter("valid_from IS NULL"), affected_ids
        )
        versions = build_customer_versions(
            initial_versions,
            partitioner.look_up(warehouse.read(UPDATE_LOG_TABLE), affected_ids),
        )
        upsert(
            warehouse,
            HISTORY_TABLE,
            partitioner.assign(versions),
            "customer_id",
            affected_ids,
        )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read all customer versions, without the partition column."""
    return warehouse.read(HISTORY_TABLE).drop(
        warehouse.version(HISTORY_TABLE).partition_by
    )


def join_customer_versions(
    events: DataFrame, history: DataFrame, event_time: str, attributes: Sequence[str]
) -> DataFrame:
    """Add customer ``attributes`` to each event as two structs: ``back_then`` (as of ``event_time``) and ``today``.

    This as-of join sorts versions and events into one timeline and forward-fills the latest version onto each event.
    A range join would instead compare each of a customer's events with every one of their versions.
    """
    version_struct = f"struct(valid_from, {', '.join(attributes)})"
    version_rows = project(
        history,
        _account="customer_id",
        _time="valid_from",
        _is_event="false",
        _opened=version_struct,
    )
    event_rows = project(
        events,
        "*",
        _account="coalesce(customer_id, '')",
        _time=event_time,
        _is_event="true",
    )
    order_by = ["_time", "_is_event"]
    # Salt with a row hash to spread events with the same customer and timestamp; their relative order does not matter.
    timeline = project(union_all([event_rows, version_rows]), "*", _spread="hash(*)")
    filled = with_running_aggregates(
        with_slice_id(timeline, ["_account", *order_by, "_spread"]),
        ["_account"],
        order_by,
        back_then=RunningAggregate("max", "_opened"),
        _latest=RunningAggregate("max", "_opened", "after"),
    )
    return project(
        filled.filter("_is_event"),
        *events.columns,
        "back_then",
        today="coalesce(_latest, back_then)",
    )


def sales_by_state_at_purchase(
    items: DataFrame, orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate line count and revenue by the customer's state of residence at purchase time and their current state.

    ``history`` requires customer_id, valid_from and customer_state. It may include unchanged snapshots.
    """
    totals = order_totals(items, orders, "customer_id", "order_purchase_timestamp")
    return summarize(
        join_customer_versions(
            totals, history, "order_purchase_timestamp", ["customer_state"]
        ),
        "back_then.customer_state AS state_at_purchase",
        "today.customer_state AS current_state",
        line_count="sum(line_count)",
        revenue=total("revenue"),
    )
