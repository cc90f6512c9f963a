from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import get_executed_plan, create_df, collect_sorted_rows
from tillhouse.folders import HadoopDirectory
from tillhouse.session import run_concurrently, create_scratch_folder, staged
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def months(spark):
    return lambda *rows: create_df(spark, "name string, month int", rows)


def test_table_can_be_overwritten_by_query_that_reads_it(warehouse, months):
    warehouse.replace("a.b", months(("x", 1)))
    original_df = warehouse.read("a.b")
    metrics = warehouse.replace(
        "a.b", original_df.union(original_df), counters={"sum": "sum(month)"}
    )
    assert metrics == {"rows": 2, "sum": 2}
    assert collect_sorted_rows(original_df) == [("x", 1)]
    assert collect_sorted_rows(
        Warehouse(warehouse.spark, warehouse.root.path).read("a.b")
    ) == [("x", 1), ("x", 1)]


def test_failed_write_is_not_visible_to_readers(warehouse, months):
    failing_df = warehouse.spark.range(100).selectExpr(
        "IF(id < 99, 'y', raise_error('lost')) AS name", "1 AS month"
    )
    warehouse.replace("a.old", months(("x", 1)))
    for table in ("a.old", "a.new"):
        with pytest.raises(Exception, match="lost"):
            warehouse.replace(table, failing_df)
    assert collect_sorted_rows(warehouse.read("a.old")) == [("x", 1)]
    assert warehouse.tables("a") == ["a.old"]
    with pytest.raises(LookupError):
        warehouse.read("a.new")


def test_replace_partitions_overwrites_only_listed_partitions(warehouse, months):
    warehouse.replace("a.b", months(("x", 1), ("y", 2), ("z", 12)), "month")
    unchanged_files = [
        path for path in warehouse.read("a.b").inputFiles() if "month=12" in path
    ]
    warehouse.replace_partitions("a.b", months(("x", 2)), [1, 2])
    assert collect_sorted_rows(warehouse.read("a.b")) == [("x", 2), ("z", 12)]
    assert set(unchanged_files) < set(warehouse.read("a.b").inputFiles())
    assert [Path(folder).name for folder in warehouse.superseded_folders("a.b")] == [
        "month=1",
        "month=2",
    ]
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(
        warehouse.read("a.b").filter("month = 2")
    )

    warehouse.replace_partitions("a.b", months(), [2, 12])
    assert warehouse.read("a.b").dtypes == months().dtypes
    assert collect_sorted_rows(warehouse.read("a.b")) == []


def test_append_skips_replayed_batches_and_accepts_new_columns(warehouse, months):
    for batch_id in (0, 0, 1, 1):
        warehouse.append("a.b", months(("x", batch_id)), batch=batch_id)
    warehouse.append("a.b", months(("y", 5)).selectExpr("name", "true AS flag"))
    assert collect_sorted_rows(warehouse.read("a.b")) == [
        ("x", 0, None),
        ("x", 1, None),
        ("y", None, True),
    ]
    with pytest.raises(TypeError, match="month:int"):
        warehouse.append("a.b", months(("y", 5)).selectExpr("name", "name AS month"))


def test_compaction_preserves_rows_and_last_batch_id(warehouse, months):
    for batch_id in range(3):
        warehouse.append("a.b", months(("x", batch_id)), batch=batch_id)
    Warehouse(warehouse.spark, warehouse.root.path).compact("a.b")
    warehouse.append("a.b", months(("x", 2)), batch=2)
    assert collect_sorted_rows(warehouse.read("a.b")) == [("x", 0), ("x", 1), ("x", 2)]
    assert len(warehouse.read("a.b").inputFiles()) == 1


def test_views_read_latest_version_and_old_folders_are_superseded(warehouse, months):
    warehouse.replace("a.b", months(("x", 1)))
    old_file = warehouse.read("a.b").inputFiles()[0]
    warehouse.replace("a.b", months(("y", 2)), "month")
    warehouse.register_views("a")
    assert collect_sorted_rows(warehouse.spark.sql("SELECT name FROM a_b")) == [("y",)]
    assert warehouse.superseded_folders("a.b") == [
        str(Path(urlparse(old_file).path).parent)
    ]


def test_creating_empty_warehouse_fails_if_root_has_tables(spark, warehouse, months):
    Warehouse.empty(spark, warehouse.root.path).replace("a.b", months())
    with pytest.raises(FileExistsError):
        Warehouse.empty(spark, warehouse.root.path)


def test_metadata_files_cannot_be_overwritten(spark, tmp_path):
    folder = HadoopDirectory(spark, tmp_path)
    folder.write_json("a.json", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.write_json("a.json", {})
    assert (folder.names(), folder.read_json("a.json")) == (["a.json"], {"é": 1})


def test_cleanup_removes_only_scratch_folders_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        HadoopDirectory(spark, tmp_path).discard()
    with pytest.raises(FileExistsError):
        HadoopDirectory(spark, tmp_path).create_temporary()
    with staged(spark, spark.range(3)) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.exists()
    assert not staged_file.exists()


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark).path.startswith(checkpoint_dir)


def test_unreleased_load_is_isolated_from_readers_and_later_loads(warehouse, months):
    def read_names(view):
        return [
            row[0]
            for table in ("a.one", "a.two")
            for row in collect_sorted_rows(view.read(table))
        ]

    first_load, failed_load, third_load = map(warehouse.for_load, (1, 2, 3))
    for table in ("a.one", "a.two"):
        first_load.replace(table, months(("first", 1)))
    first_load.release(["a.one", "a.two", "a.missing"])
    failed_load.replace("a.one", months(("failed", 1)))
    assert (read_names(warehouse), read_names(failed_load)) == (
        ["first", "first"],
        ["failed", "first"],
    )
    assert warehouse.superseded_folders("a.one") == []

    snapshot = warehouse.snapshot()
    third_load.append("a.one", months(("third", 1)))
    third_load.release(["a.one", "a.two"])
    warehouse.replace("a.two", months(("direct", 1)))
    assert (read_names(warehouse), read_names(snapshot)) == (
        ["first", "third", "direct"],
        ["first", "first"],
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
