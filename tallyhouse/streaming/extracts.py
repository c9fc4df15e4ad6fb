"""Streaming ingestion of extract lines. An invalid line does not affect the rest of its file.

Lines may arrive out of order. Those that precede their file's header are quarantined, like the
lines of a file with no header, and are reprocessed when the header arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions.accounts import SIDES
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import collapse_history
from tallyhouse.schemas import LINEAGE_FIELDS, TOTAL, TableSpec, optional
from tallyhouse.sources.dataset import BYTE_LINES
from tallyhouse.sources.extracts import (
    FILE_KEY,
    FILE_ORDER,
    POSTINGS,
    SNAPSHOTS,
    ExtractSpec,
    parse,
    get_rejected_lines,
    sound,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import Batch, start_batch_stream

POSTING_JOURNAL = TableSpec(
    "live",
    "posting_journal",
    (*LINEAGE_FIELDS, *schemas.POSTINGS.fields),
    slice_by="delivery_no",
)

# Every change applied to a snapshot, preceded by the row stored before the first change.
SNAPSHOT_HISTORY = TableSpec(
    "live",
    "snapshot_history",
    (*schemas.SNAPSHOTS.fields, *optional("bigint", *FILE_ORDER)),
    slice_by="on_date",
)


def get_quarantine_spec(extract: ExtractSpec) -> TableSpec:
    return replace(schemas.QUARANTINE, name=f"streamed_{extract.name}")


def ingest_postings(
    warehouse: Warehouse, lines: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid posting lines to `POSTING_JOURNAL` as typed rows with lineage columns."""

    def append_postings(batch: Batch, postings: DataFrame) -> None:
        batch.append(warehouse.table(POSTING_JOURNAL), postings)

    return _start_extract_stream(
        warehouse, lines, POSTINGS, append_postings, trigger_interval
    )


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize `ingest_postings` per file: loaded and quarantined line counts, and totals."""
    lines = union_all(
        map(warehouse.read, (POSTING_JOURNAL, get_quarantine_spec(POSTINGS)))
    )
    return lines.groupBy("delivery_no", "file_no").agg(
        count("oper_date").alias("loaded"),
        count("reason").alias("quarantined"),
        *(F.sum(f"{side}_amount").cast(TOTAL).alias(f"{side}_total") for side in SIDES),
        F.min("oper_date").alias("first_date"),
        F.max("oper_date").alias("last_date"),
    )


def upsert_snapshots(
    warehouse: Warehouse, lines: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert valid lines into the snapshot table as if they had arrived in file order."""
    snapshots = warehouse.table(schemas.SNAPSHOTS)
    history = warehouse.table(SNAPSHOT_HISTORY)
    key = list(schemas.SNAPSHOTS.key)

    def upsert_changes(batch: Batch, changes: DataFrame) -> None:
        days = snapshots.slices_of(changes)
        existing = snapshots.read(days)
        changed_keys = changes.select(key).distinct()
        baseline_rows = existing.join(changed_keys, key, "semi").join(
            history.read(days), key, "anti"
        )
        batch.append(history, union_all([baseline_rows, changes]))
        latest = collapse_history(
            history.read(days), key, SNAPSHOTS.updated, FILE_ORDER
        )
        merged = existing.join(changed_keys, key, "anti").unionByName(
            latest.join(changed_keys, key, "semi")
        )
        batch.replace(snapshots, merged, days)

    return _start_extract_stream(
        warehouse, lines, SNAPSHOTS, upsert_changes, trigger_interval
    )


def _start_extract_stream(
    warehouse: Warehouse,
    lines: DataFrame,
    extract: ExtractSpec,
    write_valid_rows: Callable[[Batch, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    name = f"{extract.name}_headers"
    headers = warehouse.table(
        replace(BYTE_LINES, layer="live", name=name, slice_by="delivery_no")
    )
    quarantine = warehouse.table(get_quarantine_spec(extract))

    def process_batch(batch: Batch) -> None:
        deliveries = quarantine.slices_of(batch.rows)
        batch.append(headers, batch.rows.filter("line_no = 1"))
        known_headers = headers.read(deliveries).dropDuplicates(FILE_KEY)
        quarantined = quarantine.read(deliveries).drop("reason")
        raw_lines = union_all(
            [known_headers, quarantined, batch.rows.filter("line_no <> 1")]
        )
        parsed = batch.scratch.store(parse(raw_lines, extract))
        write_valid_rows(batch, sound(parsed))
        # Update the quarantine last, so a replay still finds its lines until they are committed.
        batch.replace(quarantine, get_rejected_lines(parsed).distinct(), deliveries)

    return start_batch_stream(
        warehouse,
        f"{extract.name}_lines",
        extract.own(lines),
        process_batch,
        trigger_interval,
    )
