"""Warehouse storage: versioned Parquet tables named ``<layer>.<table>`` under one root directory.

Each write goes to a new directory and is then committed with a JSON manifest listing the table's current directories.
A job can therefore overwrite the table it is reading, failed writes are never visible, and nothing is ever deleted.
Each table supports one writer at a time.

Tables related by foreign keys are *released* atomically: a release manifest pins the version of each table that readers
see. Until the release, a load's writes to these tables are visible only to that load.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping
from copy import copy
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tillhouse.folders import HadoopDirectory
from tillhouse.operators.columns import alias_expressions
from tillhouse.session import COMPRESSION, create_scratch_folder

Counts = dict[str, int]


def quarantine_of(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"quarantine.{table.replace('.', '_')}"


@dataclass(frozen=True)
class TableVersion:
    """Table metadata after a commit. Version 0 represents a table that does not exist yet.

    ``replaced_in`` is the version of the last full overwrite, ``last_batch`` is the ID of the last micro-batch
    committed since then, and ``load`` is the ID of the load that wrote this version.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    replaced_in: int = 0
    last_batch: int | None = None
    load: int | None = None


def _file_name(number: int) -> str:
    return f"{number:010d}.json"


class Warehouse:
    """Reads and writes the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self._load: int | None = None
        self._held_release: dict | None = None
        self._seen: dict[str, dict] = {}
        self._opened: dict[str, tuple[int, DataFrame]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark).path)

    @classmethod
    def empty(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Create a warehouse under ``root``, which must be empty, or in scratch storage if ``root`` is None."""
        if root is None:
            return cls.scratch(spark)
        if HadoopDirectory(spark, root).names():
            raise FileExistsError(f"{root} is not empty.")
        return cls(spark, root)

    def folder(self, table: str) -> HadoopDirectory:
        return self.root / table.replace(".", "/")

    def for_load(self, load_id: int) -> Warehouse:
        """Return a view for load ``load_id`` that sees its own writes and the released versions of other tables."""
        view = copy(self)
        view._load, view._held_release = load_id, None
        return view

    def snapshot(self) -> Warehouse:
        """Return a view pinned to the current release, for consistent reads across tables."""
        view = copy(self)
        view._held_release = self._release()
        return view

    def release(self, tables: Iterable[str]) -> None:
        """Atomically publish this view's versions of ``tables`` to all readers, skipping tables that do not exist."""
        self._add_release(
            {
                table: self.version(table).number
                for table in tables
                if self.exists(table)
            }
        )

    def version(self, table: str) -> TableVersion:
        """Return the table version visible to this view."""
        latest = self._newest_version(table)
        released_number = self._release()["versions"].get(table, latest.number)
        if released_number == latest.number or (
            self._load is not None and latest.load == self._load
        ):
            return latest
        return TableVersion(
            **(self.folder(table) / "_versions").read_json(_file_name(released_number))
        )

    def exists(self, table: str) -> bool:
        return self.version(table).number > 0

    def tables(self, layer: str) -> list[str]:
        return [
            table
            for name in (self.root / layer).names()
            if self.exists(table := f"{layer}.{name}")
        ]

    def read(self, table: str) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        version = self.version(table)
        if version.schema is None:
            raise LookupError(f"There is no table {table} in {self.root.path}.")
        cached_number, df = self._opened.get(table, (0, None))
        if cached_number != version.number:
            schema = StructType.fromJson(version.schema)
            table_dir = self.folder(table)
            paths = [(table_dir / folder).path for folder in version.folders]
            df = (
                self.spark.read.schema(schema)
                .option("basePath", table_dir.path)
                .parquet(*paths)
                .selectExpr(schema.names)
            )
            self._opened[table] = (version.number, df)
        return df

    def register_views(self, *layers: str) -> None:
        """Make the tables of ``layers`` readable from Spark SQL, so ``gold.fact_sales`` becomes ``gold_fact_sales``."""
        snapshot = self.snapshot()
        for layer in layers:
            for table in snapshot.tables(layer):
                snapshot.read(table).createOrReplaceTempView(table.replace(".", "_"))

    def superseded_folders(self, table: str) -> list[str]:
        """List directories unused by readers or an unfinished load, for a retention job to delete between jobs."""
        table_dir = self.folder(table)
        released_version = Warehouse(self.spark, self.root.path).version(table)
        active_dirs = {*released_version.folders, *self._newest_version(table).folders}
        active_parent_dirs = {
            folder.partition("/")[0] for folder in active_dirs
        } - active_dirs
        data_dirs = [
            name for name in table_dir.names() if name not in active_parent_dirs
        ]
        data_dirs += [
            f"{name}/{partition}"
            for name in active_parent_dirs
            for partition in (table_dir / name).names()
        ]
        return sorted(
            (table_dir / folder).path
            for folder in data_dirs
            if folder not in active_dirs
        )

    def has_batch(self, table: str, batch: int) -> bool:
        """Return whether micro-batch ``batch`` has already been committed to the table."""
        last_batch = self.version(table).last_batch
        return last_batch is not None and batch <= last_batch

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        batch: int | None = None,
        counters: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ) -> Counts:
        """Overwrite the table with ``df``. Return the row count as ``rows``, plus any aggregate ``counters``.

        ``rebalance`` can be disabled if ``df`` is already clustered by the partition column.
        """
        folders, counts = self._write(
            table, df, partition_by, counters or {}, rebalance
        )
        next_number = self._next_number(table)
        self._publish(
            table,
            TableVersion(
                next_number,
                df.schema.jsonValue(),
                folders,
                partition_by,
                next_number,
                batch,
            ),
        )
        return counts

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        batch: int | None = None,
    ) -> Counts:
        """Append ``df`` to the table, creating it with ``partition_by`` if it does not exist.

        Already committed micro-batches are skipped, so stream replays are idempotent.
        """
        if not self.exists(table):
            return self.replace(table, df, partition_by, batch)
        if batch is not None and self.has_batch(table, batch):
            return {"rows": 0}
        return self._amend(table, df, (), batch)

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Collection[int]
    ) -> Counts:
        """Atomically overwrite ``partitions`` with ``df``. A listed partition with no new rows becomes empty."""
        return self._amend(table, df, partitions, None)

    def compact(self, table: str) -> None:
        """Compact the small files left by repeated appends. A stopped stream can resume afterwards."""
        current = self.version(table)
        df = self.read(table)
        folders, _ = self._write(
            table,
            df if current.partition_by else df.hint("rebalance"),
            current.partition_by,
            {},
        )
        self._publish(
            table, replace(current, number=self._next_number(table), folders=folders)
        )

    def _amend(
        self,
        table: str,
        df: DataFrame,
        dropped_partitions: Collection[int],
        batch: int | None,
    ) -> Counts:
        """Remove ``dropped_partitions`` and append ``df``. Schemas are merged, and missing columns read as null."""
        current = self.version(table)
        stored_schema = StructType.fromJson(current.schema)
        schema = StructType(
            [
                *stored_schema,
                *(
                    column
                    for column in df.schema
                    if column.name not in stored_schema.names
                ),
            ]
        )
        for column in df.schema:
            if (
                column.dataType.simpleString()
                != schema[column.name].dataType.simpleString()
            ):
                raise TypeError(
                    f"{table} stores {schema[column.name].simpleString()}, not {column.simpleString()}."
                )

        new_dirs, counts = self._write(table, df, current.partition_by, {})
        dropped_dirs = {
            f"{current.partition_by}={value}" for value in dropped_partitions
        }
        folders = [
            folder
            for folder in current.folders
            if folder.partition("/")[2] not in dropped_dirs
        ] + new_dirs
        batch = current.last_batch if batch is None else batch
        next_number = self._next_number(table)
        self._publish(
            table,
            TableVersion(
                next_number,
                schema.jsonValue(),
                folders,
                current.partition_by,
                current.replaced_in,
                batch,
            ),
        )
        return counts

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        counters: Mapping[str, str],
        rebalance: bool = True,
    ) -> tuple[list[str], Counts]:
        dir_name = f"write=w{uuid.uuid4().hex}"
        output_dir = self.folder(table) / dir_name
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = (
            df.hint("rebalance", partition_by) if partition_by and rebalance else df
        )
        observation = Observation()
        observed_df = output_df.observe(
            observation, *alias_expressions(rows="count(*)", **counters)
        )
        observed_df.write.parquet(
            output_dir.path, partitionBy=partition_by, compression=COMPRESSION
        )
        folders = (
            [f"{dir_name}/{partition}" for partition in output_dir.names()]
            if partition_by
            else [dir_name]
        )
        return folders, {
            counter: value or 0 for counter, value in observation.get.items()
        }

    def _publish(self, table: str, version: TableVersion) -> None:
        """Commit a table version. Outside a load, a previously released table is re-released immediately."""
        self._add_record(
            self.folder(table) / "_versions", asdict(replace(version, load=self._load))
        )
        if self._load is None and table in self._release()["versions"]:
            self._add_release({table: version.number})

    def _newest_version(self, table: str) -> TableVersion:
        return TableVersion(**self._newest_record(self.folder(table) / "_versions"))

    def _next_number(self, table: str) -> int:
        return self._newest_version(table).number + 1

    def _release(self) -> dict:
        return (
            self._held_release
            or self._newest_record(self.root / "_releases")
            or {"number": 0, "versions": {}}
        )

    def _add_release(self, versions: dict[str, int]) -> None:
        previous = self._release()
        release = {
            "number": previous["number"] + 1,
            "versions": previous["versions"] | versions,
        }
        self._add_record(self.root / "_releases", release)

    def _newest_record(self, manifest_dir: HadoopDirectory) -> dict:
        """Return the latest manifest, listing the directory only if the cached one is missing or stale."""
        manifest = self._seen.get(manifest_dir.path, {})
        if (not manifest or manifest_dir.has(_file_name(manifest["number"] + 1))) and (
            names := manifest_dir.names()
        ):
            manifest = self._seen[manifest_dir.path] = manifest_dir.read_json(names[-1])
        return manifest

    def _add_record(self, manifest_dir: HadoopDirectory, manifest: dict) -> None:
        manifest_dir.write_json(_file_name(manifest["number"]), manifest)
        self._seen[manifest_dir.path] = manifest
