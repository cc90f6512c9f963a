"""Readers for a directory of source extracts. Schemas are explicit, and every column is read as a string."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.folders import HadoopDirectory
from tillhouse.operators.columns import alias_expressions, project, summarize
from tillhouse.operators.screening import reject_reason_expr
from tillhouse.schemas import Source
from tillhouse.sources.csv_files import (
    read_large_file_records,
    validate_records,
    field_count_checks,
    with_fields,
)
from tillhouse.sources.warehouse import Counts, Warehouse, quarantine_of


class MalformedExtract(Exception):
    """Raised in strict mode when an extract contains a record with too few or too many fields."""


class Extracts:
    """A directory of extracts named ``raw_<name>.<format>``, each one file of any size or a directory of part files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: Literal["parquet", "csv"] = "parquet",
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, folder)
        self.file_format = file_format

    def _name(self, source: Source) -> str:
        return f"raw_{source.name}.{self.file_format}"

    def _path(self, source: Source) -> str:
        return (self.folder / self._name(source)).path

    def _csv_records(self, source: Source) -> DataFrame:
        return with_fields(read_large_file_records(self.spark, self._path(source)))

    def read(self, source: Source) -> DataFrame:
        """Read an extract as string columns. Malformed records fail the job; use ``stage`` to quarantine them."""
        if self.file_format == "parquet":
            return self.spark.read.schema(source.text_schema).parquet(
                self._path(source)
            )
        records_df = self._csv_records(source)
        reason_expr = reject_reason_expr(field_count_checks(source))
        checked_df = records_df.filter(
            f"assert_true({reason_expr} IS NULL, {reason_expr} || ' in ' || file_name) IS NULL"
        )
        return validate_records(checked_df, source).accepted.drop("file_name")

    def stage(
        self,
        warehouse: Warehouse,
        source: Source,
        strict: bool = False,
        counters: Mapping[str, str] | None = None,
    ) -> Counts:
        """Overwrite ``staging.<name>`` with valid rows and its quarantine table with rejected rows; return both counts.

        With ``strict``, raise ``MalformedExtract`` after quarantining any malformed records.
        """
        table = f"staging.{source.name}"
        if self.file_format == "parquet":
            return {
                **warehouse.replace(table, self.read(source), counters=counters),
                "rejected_rows": 0,
            }

        records_df = self._csv_records(source)
        observation = Observation()
        observed_df = records_df.observe(
            observation,
            *alias_expressions(
                rejected_rows=f"count({reject_reason_expr(field_count_checks(source))})"
            ),
        )
        counts = warehouse.replace(
            table,
            validate_records(observed_df, source).accepted.drop("file_name"),
            counters=counters,
        )
        rejected_count = observation.get["rejected_rows"]
        # The constant filter lets Spark skip the second parse when no records were rejected.
        warehouse.replace(
            quarantine_of(table),
            validate_records(
                records_df.filter(f"{rejected_count} > 0"), source
            ).rejected,
        )
        if strict and rejected_count:
            raise MalformedExtract(
                f"{rejected_count} records are malformed; see {quarantine_of(table)}."
            )
        return {**counts, "rejected_rows": rejected_count}

    def fingerprint(self, sources: Sequence[Source]) -> int | None:
        """Hash the file metadata of ``sources`` to detect added, removed or modified files. Return None if no files."""
        paths = [
            self._path(source)
            for source in sources
            if self.folder.has(self._name(source))
        ]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        return (
            summarize(
                files_df, mark="bit_xor(xxhash64(path, length, modificationTime))"
            )
            .first()
            .mark
        )

    def read_with_positions(self, source: Source) -> DataFrame:
        """Read a Parquet extract, adding ``source_file`` and the row index within that file as ``line_number``."""
        return project(
            self.read(source),
            "*",
            source_file="_metadata.file_path",
            line_number="_metadata.row_index",
        )
