"""Streaming aggregations whose state stays small: one row per account, or per hour and table.

Spark's state store holds the running aggregates. Each batch appends only the rows that changed to
a change log, which consumers can follow and `get_latest_rows` reduces to the current state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.merge import collapse_history
from tallyhouse.plans.legs import legs
from tallyhouse.reports.statements import account_openings
from tallyhouse.schemas import TOTAL, Field, TableSpec, optional
from tallyhouse.sources.run_log import ERROR
from tallyhouse.sources.tables import WriteGuarantee, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import Batch, start_batch_stream

# Null for rows that sort before every batch: opening balances and compacted rows.
_BATCH_NO = Field("batch_no", "bigint")

BALANCE_CHANGES = TableSpec(
    "live",
    "balance_changes",
    (
        Field("account_rk", "bigint"),
        Field("current_balance", TOTAL),
        Field("legs", "bigint"),
        Field("last_posting_date", "date"),
        _BATCH_NO,
    ),
    key=("account_rk", _BATCH_NO.name),
)

HOURLY_ERRORS = TableSpec(
    "live",
    "error_hours",
    (
        Field("hour_start", "timestamp_ntz"),
        Field("table_name", "string"),
        *optional("bigint", "runs", "errors"),
        Field("error_rate", "double"),
        Field("last_message", "string"),
        _BATCH_NO,
    ),
    key=("hour_start", "table_name", _BATCH_NO.name),
)


def get_latest_rows(change_log: Table) -> DataFrame:
    """Return the latest row for each key in a change log."""
    spec = change_log.spec
    *key_cols, order_col = spec.key
    value_cols = [name for name in spec.columns if name not in spec.key]
    return collapse_history(change_log.read(), key_cols, value_cols, [order_col])


def compact_change_log(change_log: Table) -> None:
    """Compact a change log to the latest row per key. Run only while its stream is stopped."""
    change_log.overwrite(
        get_latest_rows(change_log), change_log.marks(), WriteGuarantee.DISTINCT_KEYS
    )


def track_balances(
    warehouse: Warehouse,
    postings: DataFrame,
    opening_day: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish each account's opening balance, then its balance updates, to `BALANCE_CHANGES`.

    Only postings dated after `opening_day` are counted, and only for accounts with a snapshot.
    """
    table = warehouse.table(BALANCE_CHANGES)
    balance_expr = "opening + sign * net_debits AS current_balance"
    openings = account_openings(warehouse.ledger(), opening_day).selectExpr(
        "*", "0 AS net_debits"
    )
    table.create(openings.selectExpr("account_rk", balance_expr, "0 AS legs"))

    movements = (
        legs(postings.filter(col("oper_date") > opening_day))
        .groupBy("account_rk")
        .agg(
            sum_or_zero(expr("if(side = 'debet', amount, -amount)")).alias(
                "net_debits"
            ),
            count("*").alias("legs"),
            F.max("on_date").alias("last_posting_date"),
        )
    )

    def process_batch(batch: Batch) -> None:
        changes = _materialize_batch(batch)
        ledger = warehouse.ledger().for_accounts(changes.select("account_rk"))
        with_openings = changes.join(
            account_openings(ledger, opening_day), "account_rk"
        )
        batch.append(
            table,
            with_openings.selectExpr("*", balance_expr),
            WriteGuarantee.DISTINCT_KEYS,
        )

    return start_batch_stream(
        warehouse, "balances", movements, process_batch, trigger_interval, mode="update"
    )


def watch_log_errors(
    warehouse: Warehouse, log: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish error metrics to `HOURLY_ERRORS` for each table and clock hour with failed runs."""
    is_error = f"status = '{ERROR}'"
    hourly_stats = log.groupBy(window("start_time", "1 hour"), "table_name").agg(
        count("*").alias("runs"),
        expr(f"count_if({is_error}) AS errors"),
        expr(
            f"max(if({is_error}, struct(log_id, message), NULL)).message AS last_message"
        ),
    )

    def process_batch(batch: Batch) -> None:
        error_hours = _materialize_batch(batch).filter("errors > 0")
        rows = error_hours.selectExpr(
            "*", "window.start AS hour_start", "errors / runs AS error_rate"
        )
        batch.append(warehouse.table(HOURLY_ERRORS), rows, WriteGuarantee.DISTINCT_KEYS)

    return start_batch_stream(
        warehouse,
        "log_errors",
        hourly_stats,
        process_batch,
        trigger_interval,
        mode="update",
    )


def _materialize_batch(batch: Batch) -> DataFrame:
    """Materialize the whole batch. Spark needs this to commit its state, even on a replay."""
    return batch.scratch.store(batch.rows).withColumn(_BATCH_NO.name, lit(batch.number))
