"""The run log: one row for each load, mart partition, export or import, and for each failure."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.schemas import LOG, TableSpec
from tallyhouse.sources.tables import Table

SUCCESS = "success"
ERROR = "error"

# The log's established `method` values for file import/export jobs and table transformation jobs.
FILE_JOB = "python script"
MART_JOB = "sql procedure"


def now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in the log."""
    return datetime.now(UTC).replace(tzinfo=None)


class LogEntry(NamedTuple):
    """A log row without its ID."""

    start_time: datetime
    end_time: datetime
    records_count: int | None
    status: str
    message: str
    table_name: str
    method: str


class JobRun:
    """Log entries for one job and target table. As a context manager, also records exceptions."""

    def __init__(self, target: TableSpec, method: str) -> None:
        self.entries: list[LogEntry] = []
        self._started = now()
        self._about = (target.full_name, method)

    def __enter__(self) -> JobRun:
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if error is not None:
            self.failed(f"{type(error).__name__}: {error}")

    def succeeded(self, record_count: int, message: str) -> None:
        self.entries.append(
            LogEntry(self._started, now(), record_count, SUCCESS, message, *self._about)
        )

    def failed(self, message: str) -> None:
        self.entries.append(
            LogEntry(self._started, now(), None, ERROR, message, *self._about)
        )


class RunLog:
    """Writes to a warehouse's log table."""

    def __init__(self, spark: SparkSession, table: Table) -> None:
        self._spark = spark
        self._table = table

    @contextmanager
    def run(self, target: TableSpec, method: str) -> Iterator[JobRun]:
        """Yield a `JobRun` and write its entries on exit. Exceptions are logged and re-raised."""
        job_run = JobRun(target, method)
        try:
            with job_run:
                yield job_run
        finally:
            self.append(job_run.entries)

    def append(self, entries: Sequence[LogEntry]) -> None:
        """Append entries in one write, with increasing IDs seeded from a microsecond timestamp."""
        if not entries:
            return
        first_id = max(time.time_ns() // 1000, self._table.marks().get("next_id", 0))
        rows = [(log_id, *entry) for log_id, entry in enumerate(entries, first_id)]
        self._table.append(
            create_literal_df(self._spark, rows, LOG.ddl),
            {"next_id": first_id + len(rows)},
        )

    def migrate(self) -> None:
        """Migrate the log from the legacy schema. No-op if the schema is already current."""
        self._table.evolve({"error_message": "message"})
