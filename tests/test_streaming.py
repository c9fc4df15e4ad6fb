"""Streaming results must not depend on arrival order, micro-batch boundaries or crashes."""

import re
from functools import partial
from itertools import pairwise
from random import Random
from shutil import copytree, ignore_patterns
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import DayRange, Warehouse
from tallyhouse.jobs import marts, progress
from tallyhouse.schemas import DETAIL_TABLES, POSTINGS, SNAPSHOTS, TURNOVER
from tallyhouse.sources.dataset import RUN_LOG, TEXT_LINES, as_raw_lines, table_path
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import extracts, monitors, queries, screening, sql, totals
from tests import small_bank
from tests.support import make_arrow_table, assert_matches_sql, jan, capture_write_plans


def stored(spec):
    return lambda warehouse: warehouse.read(spec).drop("end_month")


def make_latest_rows_reader(spec):
    return lambda warehouse: monitors.get_latest_rows(warehouse.table(spec))


# Stream name -> (source table spec, function that starts the query, result reader).
STREAMS = {
    "posting_ingest": (TEXT_LINES, extracts.ingest_postings, extracts.ingest_summary),
    "snapshot_upsert": (TEXT_LINES, extracts.upsert_snapshots, stored(SNAPSHOTS)),
    "turnover": (POSTINGS, totals.maintain_turnover, stored(TURNOVER)),
    "ledger_weeks": (
        POSTINGS,
        totals.maintain_ledger_windows,
        stored(totals.LEDGER_WINDOWS),
    ),
    "activity_spells": (
        POSTINGS,
        totals.maintain_activity_spells,
        stored(totals.ACTIVITY_SESSIONS),
    ),
    "distinct_postings": (
        POSTINGS,
        screening.pass_distinct_postings,
        stored(screening.DISTINCT_POSTINGS),
    ),
    "reversal_alerts": (
        POSTINGS,
        screening.alert_on_reversals,
        stored(screening.REVERSAL_ALERTS),
    ),
    "balances": (
        POSTINGS,
        partial(monitors.track_balances, opening_day=jan(0)),
        make_latest_rows_reader(monitors.BALANCE_CHANGES),
    ),
    "log_errors": (
        RUN_LOG,
        monitors.watch_log_errors,
        make_latest_rows_reader(monitors.HOURLY_ERRORS),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_crash_after_each_commit(
    spark, odd_dataset, tmp_path, monkeypatch, name
):
    source, start_query, read_result = STREAMS[name]
    rows = pq.read_table(table_path(odd_dataset, source))
    arrival_order = Random(name).sample(range(len(rows)), len(rows))
    warehouse = Warehouse.over_dataset(spark, odd_dataset)

    def write_input_batch(batch_id):
        pq.write_table(
            rows.take(arrival_order[batch_id::3]), tmp_path / f"{batch_id}.parquet"
        )

    def run_stream():
        stream_df = spark.readStream.schema(source.ddl).parquet(str(tmp_path))
        query = start_query(
            warehouse, as_raw_lines(stream_df) if source is TEXT_LINES else stream_df
        )
        query.awaitTermination()

    original_publish = Table._publish
    crashed_specs = []

    def publish_then_crash(table, change, marks=None):
        original_publish(table, change, marks)
        assert table.spec not in crashed_specs, "a replay wrote a table twice"
        crashed_specs.append(table.spec)
        raise OSError("executor lost")

    write_input_batch(0)
    run_stream()
    write_input_batch(1)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_publish", publish_then_crash)
        while True:
            try:
                run_stream()
                break
            except StreamingQueryException as error:
                assert "OSError: executor lost" in str(error)
    if name == "balances":
        monitors.compact_change_log(warehouse.table(monitors.BALANCE_CHANGES))
    write_input_batch(2)
    run_stream()

    assert crashed_specs
    assert_matches_sql(
        read_result(warehouse), odd_dataset, getattr(sql, f"STREAM_{name.upper()}")
    )


def test_source_table_can_be_a_directory_of_files(spark, odd_dataset, tmp_path):
    postings_df = spark.read.parquet(table_path(odd_dataset, POSTINGS))
    postings_df.repartition(3).write.parquet(table_path(tmp_path, POSTINGS))
    distinct_df = queries.stream_distinct_postings(spark, str(tmp_path))
    assert_matches_sql(distinct_df, odd_dataset, sql.STREAM_DISTINCT_POSTINGS)


@pytest.mark.parametrize("name", ["stream_turnover", "stream_balances"])
def test_source_table_can_be_partitioned_by_date(spark, odd_dataset, tmp_path, name):
    for spec in DETAIL_TABLES:
        rows = pq.read_table(table_path(odd_dataset, spec))
        pq.write_to_dataset(
            rows, table_path(tmp_path, spec), ["oper_date"] * (spec is POSTINGS)
        )
    df = getattr(queries, name)(spark, str(tmp_path))
    assert_matches_sql(df, odd_dataset, getattr(sql, name.upper()))


def feed(warehouse, start_query, source_dir, rows) -> None:
    """Write postings to a new file in `source_dir` and run the streaming query to completion."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(POSTINGS.ddl, rows), source_dir / f"{uuid4().hex}.parquet"
    )
    stream_df = warehouse.spark.readStream.schema(POSTINGS.ddl).parquet(str(source_dir))
    start_query(warehouse, stream_df).awaitTermination()


def test_stream_rejects_tables_written_under_another_checkpoint(warehouse, tmp_path):
    small_bank.store(warehouse)
    feed(
        warehouse,
        totals.maintain_turnover,
        tmp_path / "feed",
        small_bank.TABLES[POSTINGS],
    )
    copytree(
        warehouse.root.path, tmp_path / "restored", ignore=ignore_patterns("streams")
    )
    restored = Warehouse(warehouse.spark, tmp_path / "restored")
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        feed(
            restored,
            totals.maintain_turnover,
            tmp_path / "feed",
            [(jan(20), 2, 1, 5, 5)],
        )


def test_small_batch_invalidates_balances_and_shuffles_only_affected_accounts(
    warehouse, tmp_path, monkeypatch
):
    small_bank.store(warehouse)
    feed(
        warehouse,
        totals.maintain_turnover,
        tmp_path / "feed",
        small_bank.TABLES[POSTINGS],
    )
    january = DayRange(jan(1), jan(31))
    progress.mark_turnover_complete(warehouse, january)
    marts.seed_balances(warehouse, january.eve)
    marts.backfill_balances(warehouse, january)

    plans = capture_write_plans(monkeypatch, TURNOVER)
    feed(
        warehouse, totals.maintain_turnover, tmp_path / "feed", [(jan(10), 99, 1, 5, 5)]
    )
    assert marts.get_balance_watermark(warehouse) == jan(9)
    # Semi/anti joins filter the snapshots and that day's mart rows before their first shuffle.
    nodes = re.findall(
        r"(Exchange|LeftSemi|LeftAnti|FileScan parquet \[\S*)", plans[-1]
    )
    scan_re = re.compile(
        r"FileScan.*(credit_amount_rub|write#|account_rk#\d+L,currency_rk)"
    )
    parents = [
        prev
        for prev, node in pairwise(nodes)
        if scan_re.match(node) and "account" in node
    ]
    assert sorted(parents) == ["LeftAnti", "LeftSemi", "LeftSemi"]


def test_late_posting_rewrites_only_partitions_with_changed_sessions(
    warehouse, tmp_path
):
    postings = [(jan(day), n, n, 1, 1) for n in (1, 2) for day in (5, 10, 45, 75)]
    feed(warehouse, totals.maintain_activity_spells, tmp_path / "feed", postings)
    original_files = set(warehouse.read(totals.ACTIVITY_SESSIONS).inputFiles())
    feed(
        warehouse,
        totals.maintain_activity_spells,
        tmp_path / "feed",
        [(jan(8), 1, 1, 1, 1)],
    )
    sessions_df = warehouse.read(totals.ACTIVITY_SESSIONS)
    (rewritten_file,) = original_files - set(sessions_df.inputFiles())
    assert "end_month=2018-01-01" in rewritten_file
    january_rows = sessions_df.filter("end_month = '2018-01-01'").collect()
    expected = [
        (1, jan(5), jan(10), 6),
        (2, jan(5), jan(5), 2),
        (2, jan(10), jan(10), 2),
    ]
    assert sorted(row[:4] for row in january_rows) == expected
