"""Streaming tests: each job ingests messy data in micro-batches, crashes twice, and must match the batch result."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    order,
    collect_sorted_rows,
    settings,
    write_file,
)
from tillhouse import schemas
from tillhouse.streaming import alerts, orders, payments, sales
from tillhouse.streaming.runner import STATE_STORE_SETTINGS, Inbox


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def records(messy_dir):
    def read_records(name):
        columns, rows = run_sql_definition(name, messy_dir)
        return [dict(zip(columns, row)) for row in rows]

    return read_records


@pytest.fixture
def run_with_crash(warehouse, tmp_path, monkeypatch):
    """Run three micro-batches, crashing just before and just after the second is committed to ``table``."""

    def run(job, table, rows_by_source):
        landing_folders = [
            Inbox(str(tmp_path / source.name), files_per_batch=1)
            for source in rows_by_source
        ]
        original_publish = warehouse._publish

        def write_batch(batch_index):
            for source, rows in rows_by_source.items():
                write_file(
                    tmp_path / source.name / f"{batch_index}.parquet",
                    source,
                    rows[batch_index::3],
                )

        def crash_before_commit(name, version):
            if name == table:
                raise OSError("power cut")
            original_publish(name, version)

        def crash_after_commit(name, version):
            original_publish(name, version)
            if name == table:
                raise OSError("power cut")

        write_batch(0)
        job(warehouse, *landing_folders).awaitTermination()
        assert warehouse.exists(table)
        write_batch(1)
        write_batch(2)
        for failing_publish in (crash_before_commit, crash_after_commit):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(warehouse, "_publish", failing_publish)
                job(warehouse, *landing_folders).awaitTermination()
        query = job(warehouse, *landing_folders)
        query.awaitTermination()
        return query

    return run


def _generate_messy_source(source):
    return {source: generate_messy_tables()[source.name]}


def test_payment_stream_deduplicates_and_quarantines_null_keys_across_restarts(
    warehouse, run_with_crash, records
):
    query = run_with_crash(
        payments.ingest_payments,
        payments.PAYMENTS_TABLE,
        _generate_messy_source(schemas.ORDER_PAYMENTS),
    )
    expected = {
        (
            order_id,
            sequence,
            (payment_type or "").strip(" ").lower() or None,
            installments,
            None if (amount or 0) < 0 else amount,
        )
        for order_id, sequence, payment_type, installments, amount in (
            row.values() for row in records("bronze_order_payments")
        )
        if order_id is not None and sequence is not None
    }
    assert_same_rows(collect_rows(warehouse.read(payments.PAYMENTS_TABLE)), expected)
    null_key_count = sum(
        None in (row["order_id"], row["payment_sequential"])
        for row in records("bronze_order_payments")
    )
    rejected_counts = (
        warehouse.read("quarantine.live_payments")
        .groupBy("reject_reason")
        .sum("copies")
    )
    assert collect_sorted_rows(rejected_counts) == [("null_key", null_key_count)]
    assert "partial_min" in query._jsq.explainInternal(False)
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(
        warehouse.spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS
    )


def test_incremental_csv_batch_preserves_existing_status_files_and_quarantines_malformed_records(
    warehouse, tmp_path
):
    landing_folder = Inbox(str(tmp_path / "inbox"), "csv")
    files_per_run = []
    for day, (order_count, status) in enumerate([(50, "created"), (1, "shipped")], 1):
        updates = [
            (*order(f"o{i}", status=status), f"2018-01-0{day}")
            for i in range(order_count)
        ]
        write_file(
            tmp_path / "inbox" / f"{day}.csv",
            schemas.ORDER_UPDATES,
            [*updates, ("x",) * 10],
        )
        orders.track_order_status(warehouse, landing_folder).awaitTermination()
        files_per_run.append(
            set(warehouse.read(orders.STATUS_CHANGES_TABLE).inputFiles())
        )
    assert files_per_run[0] < files_per_run[1]
    assert collect_sorted_rows(
        orders.read_order_statuses(warehouse), "order_status"
    ) == [("created",)] * 49 + [("shipped",)]
    assert collect_sorted_rows(
        warehouse.read("quarantine.order_status_order_updates"), "file_name"
    ) == [("1.csv",), ("2.csv",)]


def test_alert_join_distributes_skewed_order_key_across_partitions(spark, many_slices):
    events = spark.range(9000).selectExpr(
        "IF(id < 3000, 'busy', string(id DIV 2)) AS order_id",
        "string(id) AS review_id",
        "IF(id = 0 OR id >= 3000 AND id % 2 = 0, NULL, 1) AS review_score",
        "TIMESTAMP_NTZ '2018-01-01' AS happened_at",
        "0 AS days_late",
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        partition_sizes = Counter(
            collect_rows(
                alerts.find_new_alerts(events, events.filter("false")),
                "spark_partition_id()",
            )
        )
    assert (
        partition_sizes.total() == 5999
        and max(partition_sizes.values()) < 0.1 * partition_sizes.total()
    )


@pytest.mark.parametrize("crash_after", [alerts.ALERTS_TABLE, alerts.EVENTS_TABLE])
def test_alerts_cover_seven_days_after_delivery_regardless_of_arrival_order(
    warehouse, run_with_crash, crash_after
):
    delays = {
        "early": -1,
        "at once": 0,
        "last moment": 7 * 86_400,
        "late": 7 * 86_400 + 1,
    }
    deliveries, reviews = [], []
    for day in range(1, 9):
        delivered_at = f"2017-03-{day:02d} 12:00:00"
        deliveries += [
            order(f"o{day}", delivered=delivered_at, status=status)
            for status in ("shipped", "delivered")
        ]
        for review_id, seconds in delays.items():
            answered_at = datetime.fromisoformat(delivered_at) + timedelta(
                seconds=seconds
            )
            reviews += [
                (review_id, f"o{day}", score, None, None, None, answered_at)
                for score in (2, 2, 3, "n/a")
            ]
    rows_by_source = {schemas.ORDER_REVIEWS: reviews, schemas.ORDERS: deliveries}
    query = run_with_crash(alerts.alert_on_bad_reviews, crash_after, rows_by_source)
    assert "partial_min" in query._jsq.explainInternal(False)
    assert collect_sorted_rows(
        warehouse.read(alerts.ALERTS_TABLE),
        "review_id",
        "order_id",
        "review_score",
        "days_late",
    ) == [
        (review_id, f"o{day}", 2, day - 20)
        for review_id in ("at once", "last moment")
        for day in range(1, 9)
    ]
