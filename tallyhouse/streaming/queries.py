"""Entry points for running the streaming queries on a dataset folder.

Each streams one of the dataset's tables into a new warehouse in the shared folder,
processes all available data, and returns the stored result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.defaults import OPENING_DAY
from tallyhouse.schemas import POSTINGS, SNAPSHOTS, TURNOVER, TableSpec
from tallyhouse.sources.dataset import RUN_LOG, TEXT_LINES, as_raw_lines, stream_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import extracts, monitors, screening, totals


def stream_posting_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the loaded and quarantined lines of each posting file."""
    return extracts.ingest_summary(
        _run_stream_to_completion(spark, folder, TEXT_LINES, extracts.ingest_postings)
    )


def stream_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot table after upserting all valid lines, regardless of arrival order."""
    return _run_stream_to_completion(
        spark, folder, TEXT_LINES, extracts.upsert_snapshots
    ).read(SNAPSHOTS)


def stream_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Build the turnover mart from streamed postings, including backdated ones."""
    return _run_stream_to_completion(
        spark, folder, POSTINGS, totals.maintain_turnover
    ).read(TURNOVER)


def stream_weekly_ledger_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate posting activity per ledger account over seven-day windows that slide daily."""
    warehouse = _run_stream_to_completion(
        spark, folder, POSTINGS, totals.maintain_ledger_windows
    )
    return warehouse.read(totals.LEDGER_WINDOWS).drop("end_month")


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's activity sessions. A weekend gap does not end a session."""
    warehouse = _run_stream_to_completion(
        spark, folder, POSTINGS, totals.maintain_activity_spells
    )
    return warehouse.read(totals.ACTIVITY_SESSIONS).drop("end_month")


def stream_distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated postings from the stream."""
    warehouse = _run_stream_to_completion(
        spark, folder, POSTINGS, screening.pass_distinct_postings
    )
    return warehouse.read(screening.DISTINCT_POSTINGS)


def stream_reversal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings that were reversed within five days."""
    warehouse = _run_stream_to_completion(
        spark, folder, POSTINGS, screening.alert_on_reversals
    )
    return warehouse.read(screening.REVERSAL_ALERTS)


def stream_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's current balance after applying the streamed postings."""
    start_query = partial(monitors.track_balances, opening_day=OPENING_DAY)
    warehouse = _run_stream_to_completion(spark, folder, POSTINGS, start_query)
    return monitors.get_latest_rows(warehouse.table(monitors.BALANCE_CHANGES))


def stream_log_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return error metrics for each table and hour with failures in the streamed run log."""
    warehouse = _run_stream_to_completion(
        spark, folder, RUN_LOG, monitors.watch_log_errors
    )
    return monitors.get_latest_rows(warehouse.table(monitors.HOURLY_ERRORS))


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    source: TableSpec,
    start: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.over_dataset(spark, folder)
    stream_df = stream_table(spark, folder, source)
    start(
        warehouse, as_raw_lines(stream_df) if source is TEXT_LINES else stream_df
    ).awaitTermination()
    return warehouse
