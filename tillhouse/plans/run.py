"""Audited warehouse load runs that can be resumed after a failure."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import HadoopDirectory
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import utc_now
from tillhouse.sources.warehouse import Counts, Warehouse

logger = logging.getLogger(__name__)

AUDIT_SCHEMA = """
    load_number int, attempt int, job string, table_name string, status string, row_count bigint, seconds double,
    counters map<string, bigint>, error string, logged_at timestamp_ntz"""


def _audit_folder(
    warehouse: Warehouse, load_number: int | None = None
) -> HadoopDirectory:
    audit_dir = warehouse.root / "audit"
    return (
        audit_dir if load_number is None else audit_dir / f"load_number={load_number}"
    )


def _last_load_number(warehouse: Warehouse) -> int:
    return max(
        (int(name.partition("=")[2]) for name in _audit_folder(warehouse).names()),
        default=0,
    )


def read_audit(warehouse: Warehouse, load_number: int | None = None) -> DataFrame:
    """Read the audit log for one or all loads: a row per completed or failed table, plus job rows with no table."""
    reader = warehouse.spark.read.schema(AUDIT_SCHEMA).option(
        "basePath", _audit_folder(warehouse).path
    )
    return reader.json(_audit_folder(warehouse, load_number).path)


@dataclass(frozen=True)
class LoadRun:
    """A load attempt. Steps are logged only after their table is published, so the audit log acts as a checkpoint."""

    warehouse: Warehouse
    number: int
    attempt: int = 1
    finished_steps: frozenset[tuple[str, str | None]] = frozenset()
    loaded_at: datetime = field(default_factory=utc_now)

    @classmethod
    def start(cls, warehouse: Warehouse, settings: dict | None = None) -> LoadRun:
        """Start a new load. ``settings`` describes its input so that ``resume`` can detect changes."""
        load_number = _last_load_number(warehouse) + 1
        run = cls(warehouse.for_load(load_number), load_number)
        run._record(None, None, "started", settings=settings)
        return run

    @classmethod
    def resume(cls, warehouse: Warehouse, job: str, settings: dict) -> LoadRun:
        """Resume the last load if its ``settings`` match and ``job`` did not complete; otherwise start a new one."""
        load_number = _last_load_number(warehouse)
        audit_dir = _audit_folder(warehouse, load_number)
        events = [audit_dir.read_json(name) for name in audit_dir.names()]
        finished = frozenset(
            (event["job"], event["table_name"])
            for event in events
            if event["status"] == "done"
        )
        if (job, None) in finished or all(
            event.get("settings") != settings for event in events
        ):
            return cls.start(warehouse, settings)
        run = cls(
            warehouse.for_load(load_number),
            load_number,
            max(event["attempt"] for event in events) + 1,
            finished,
        )
        run._record(None, None, "started")
        return run

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def audit(self) -> DataFrame:
        """Return this load's audit rows across all attempts."""
        return read_audit(self.warehouse, self.number)

    def tables_done(self, *jobs: str) -> DataFrame:
        """Return audit rows for tables completed by ``jobs``, with names split into ``layer`` and ``table_name``."""
        completed_df = self.audit().filter(
            f"status = 'done' AND table_name IS NOT NULL AND job IN ({', '.join(map(repr, jobs))})"
        )
        name_exprs = (
            "split_part(table_name, '.', 1) AS layer",
            "split_part(table_name, '.', 2) AS table_name",
        )
        return completed_df.selectExpr(
            *name_exprs, "job", "attempt", "row_count", "counters", "logged_at"
        )

    @contextmanager
    def audited(self, job: str, table: str | None = None) -> Iterator[Counts]:
        """Log the block's duration and the counts it adds to the yielded mapping. Errors are logged and re-raised."""
        start_time = time.monotonic()
        counts: Counts = {}
        try:
            yield counts
        except Exception as error:
            seconds = time.monotonic() - start_time
            logger.error(
                "%s failed on %s: %s", job, table or "one of its tables", error
            )
            self._record(
                job,
                table,
                "failed",
                seconds=seconds,
                error=f"{type(error).__name__}: {error}",
            )
            raise
        seconds = time.monotonic() - start_time
        row_count = counts.pop("rows", None)
        logger.info(
            "%s finished %s in %.1f s",
            job,
            f"{table} ({row_count} rows)" if table else "all tables",
            seconds,
        )
        self._record(
            job, table, "done", seconds=seconds, row_count=row_count, counters=counts
        )

    def step(self, job: str, table: str, task: Callable[[], Counts]) -> None:
        """Run and audit ``task`` for one job and table, unless an earlier attempt completed it."""
        if (job, table) not in self.finished_steps:
            with self.audited(job, table) as counts:
                counts.update(task())

    def steps(self, job: str, tasks: Mapping[str, Callable[[], Counts]]) -> None:
        """Run the steps for independent tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.step, job, table, task) for table, task in tasks.items()],
        )

    def _record(
        self, job: str | None, table: str | None, status: str, **details
    ) -> None:
        event = {
            "attempt": self.attempt,
            "job": job,
            "table_name": table,
            "status": status,
            **details,
        }
        audit_dir = _audit_folder(self.warehouse, self.number)
        audit_dir.write_json(
            f"{uuid.uuid4().hex}.json", {**event, "logged_at": utc_now().isoformat()}
        )
