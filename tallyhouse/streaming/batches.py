"""Write a stream to warehouse tables, applying each micro-batch exactly once.

Spark replays the last batch after a restart. To make writes idempotent, each one commits the batch
ID atomically with its rows, and is skipped if the table already has that batch. Batch IDs are only
valid within one checkpoint, so a stream fails if it finds commit markers from a different one.

No stream sets a watermark, because late postings must always be counted. State that would grow
without bound is stored in partitioned tables, and a batch reads only the partitions it affects.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.scratch import ScratchDir, scratch_scope
from tallyhouse.sources.tables import CommitMarkers, WriteGuarantee, Table
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """A micro-batch and a scratch directory scoped to its lifetime."""

    rows: DataFrame
    stream: str
    query_id: str
    number: int
    scratch: ScratchDir

    def is_in(self, table: Table) -> bool:
        markers = table.marks()
        if markers.get(f"{self.stream}.query_id", self.query_id) != self.query_id:
            raise RuntimeError(
                f"{table.spec.full_name} was fed by the stream {self.stream!r} under another"
                " checkpoint, whose batches were different; restore it or empty the table"
            )
        return markers.get(self.stream, -1) >= self.number

    def append(
        self,
        table: Table,
        rows: DataFrame,
        promise: WriteGuarantee = WriteGuarantee.NOTHING,
    ) -> None:
        if not self.is_in(table):
            table.append(rows, self._marks(), promise)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        slices: Iterable[object],
        promise: WriteGuarantee = WriteGuarantee.NOTHING,
    ) -> None:
        if not self.is_in(table):
            table.replace(rows, slices, self._marks(), promise)

    def _marks(self) -> CommitMarkers:
        return {self.stream: self.number, f"{self.stream}.query_id": self.query_id}


def start_batch_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[Batch], None],
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch of `rows`, resuming from the checkpoint for `name`.

    With a `trigger_interval` such as "1 minute" the stream keeps running. Without one, it
    processes the available data and stops. The checkpoint is stored under the warehouse root.
    """
    checkpoint = warehouse.root / "streams" / name

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        with scratch_scope(warehouse.spark):
            process_batch(
                Batch(batch_df, name, query_id, batch_id, ScratchDir(warehouse.spark))
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )
