"""Streaming deduplication and reversal detection against all previously seen postings.

Seen postings are stored in tables partitioned by posting date, so a batch is compared only with
the partitions it can match, however long the stream has been running.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.audit.postings import possibly_mirrored, reversible
from tallyhouse.days import ONE_DAY
from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import POSTINGS, Field, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import Batch, start_batch_stream

DISTINCT_POSTINGS = replace(POSTINGS, layer="live", name="distinct_postings")
REVERSIBLE_POSTINGS = replace(POSTINGS, layer="live", name="reversible_postings")
REVERSAL_ALERTS = TableSpec(
    "live", "reversal_alerts", (*POSTINGS.fields, Field("reversed_on", "date"))
)


def pass_distinct_postings(
    warehouse: Warehouse, postings: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each posting to `DISTINCT_POSTINGS`."""
    table = warehouse.table(DISTINCT_POSTINGS)

    def process_batch(batch: Batch) -> None:
        batch.append(
            table,
            _deduplicate_new_postings(
                batch.rows, table.read(table.slices_of(batch.rows))
            ),
        )

    return start_batch_stream(
        warehouse, "distinct_postings", postings, process_batch, trigger_interval
    )


def alert_on_reversals(
    warehouse: Warehouse,
    postings: DataFrame,
    trigger_interval: str | None = None,
    within_days: int = 5,
) -> StreamingQuery:
    """Append to `REVERSAL_ALERTS` when a posting has a reversal dated 1 to `within_days` days later.

    Each alert is emitted once, when the second posting of the pair arrives, in either order.
    """
    seen = warehouse.table(REVERSIBLE_POSTINGS)
    alerts = warehouse.table(REVERSAL_ALERTS)
    offsets = range(-within_days, within_days + 1)

    def process_batch(batch: Batch) -> None:
        days = seen.slices_of(batch.rows)
        seen_in_window = seen.read(
            day + offset * ONE_DAY for day in days for offset in offsets
        )
        new_postings = batch.scratch.store(
            _deduplicate_new_postings(batch.rows, seen_in_window)
        )
        combined = union_all(
            [seen_in_window, new_postings.withColumn("is_new", lit(True))]
        )
        candidates = batch.scratch.store(possibly_mirrored(combined, batch.scratch))
        reversals = candidates.selectExpr(
            "oper_date AS reversed_on",
            "debet_account_rk AS credit_account_rk",
            "credit_account_rk AS debet_account_rk",
            "debet_amount AS credit_amount",
            "credit_amount AS debet_amount",
            "is_new AS mirror_is_new",
        )
        reversed_postings = candidates.join(reversals, POSTINGS.columns[1:]).filter(
            f"datediff(reversed_on, oper_date) BETWEEN 1 AND {within_days}"
        )
        batch.append(alerts, reversed_postings.filter("is_new OR mirror_is_new"))
        # Update `seen` last: a replay must treat these postings as new until the alerts commit.
        batch.append(seen, new_postings)

    return start_batch_stream(
        warehouse,
        "reversal_alerts",
        reversible(postings),
        process_batch,
        trigger_interval,
    )


def _deduplicate_new_postings(postings: DataFrame, seen: DataFrame) -> DataFrame:
    """Return distinct postings not in `seen`, using map-side aggregation and a single shuffle."""
    return (
        postings.select(*POSTINGS.columns, lit(False).alias("was_seen"))
        .union(seen.select(*POSTINGS.columns, lit(True)))
        .groupBy(*POSTINGS.columns)
        .agg(bool_or("was_seen").alias("was_seen"))
        .filter("NOT was_seen")
        .drop("was_seen")
    )
