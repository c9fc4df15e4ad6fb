"""Aggregate tables maintained incrementally from a stream of postings.

Each table serves as its own state: a batch is aggregated, merged with the affected partitions, and
written back. A late posting rewrites one old partition without a full table scan, and only the
accounts in the batch take part in any join, window or aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, date_add, explode, expr, sequence, trunc
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.days import ONE_DAY
from tallyhouse.functions.accounts import SIDES, ledger_account_prefix
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.jobs.progress import invalidate_balances
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import in_period
from tallyhouse.plans.legs import daily_movements, sum_amounts_by_side
from tallyhouse.plans.turnover import convert_movements_to_rubles
from tallyhouse.schemas import TOTAL, TURNOVER, Field, TableSpec, optional
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.tables import WriteGuarantee
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import Batch, start_batch_stream

_ACTIVITY_FIELDS = (
    Field("legs", "bigint"),
    *optional(TOTAL, "debet_amount", "credit_amount"),
)

# Both tables are partitioned by the month in which a window or session ends.
LEDGER_WINDOWS = TableSpec(
    "live",
    "ledger_windows",
    (
        *optional("date", "window_start", "window_end"),
        Field("ledger_account", "string"),
        Field("currency_rk", "bigint"),
        *_ACTIVITY_FIELDS,
        Field("end_month", "date"),
    ),
    key=("window_start", "ledger_account", "currency_rk"),
    slice_by="end_month",
)

ACTIVITY_SESSIONS = TableSpec(
    "live",
    "activity_spells",
    (
        Field("account_rk", "bigint"),
        *optional("date", "first_date", "last_date"),
        *_ACTIVITY_FIELDS,
        Field("end_month", "date"),
    ),
    key=("account_rk", "first_date"),
    slice_by="end_month",
)


def maintain_turnover(
    warehouse: Warehouse, postings: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Add streamed postings to the turnover mart. Ruble amounts are rounded from the new sums.

    The stream cannot tell when a day is complete; `progress.mark_turnover_complete` records that.
    A late posting for a completed day is still counted, and invalidates balances from that day on.
    """
    mart = warehouse.table(TURNOVER)

    def process_batch(batch: Batch) -> None:
        if batch.is_in(mart):
            return
        new_movements, days, ledger = _aggregate_batch_movements(batch, warehouse)
        unchanged, affected = (
            lookup_join(
                mart.read(days), new_movements.select(*TURNOVER.key), TURNOVER.key, how
            )
            for how in ("left_anti", "left_semi")
        )
        movements = (
            union_all([affected, new_movements])
            .groupBy(*TURNOVER.key)
            .agg(*sum_amounts_by_side())
        )
        merged = union_all([unchanged, convert_movements_to_rubles(movements, ledger)])
        invalidate_balances(warehouse, days)
        batch.replace(mart, merged, days, WriteGuarantee.DISTINCT_KEYS)

    return start_batch_stream(
        warehouse, "turnover", postings, process_batch, trigger_interval
    )


def maintain_ledger_windows(
    warehouse: Warehouse,
    postings: DataFrame,
    trigger_interval: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain `LEDGER_WINDOWS`: activity per ledger account and currency in daily sliding windows."""
    table = warehouse.table(LEDGER_WINDOWS)
    group_cols = ["ledger_account", "currency_rk"]

    def process_batch(batch: Batch) -> None:
        movements, days, ledger = _aggregate_batch_movements(batch, warehouse)
        months = {
            (day + n * ONE_DAY).replace(day=1)
            for day in days
            for n in range(window_days)
        }
        periods = ledger.accounts.periods("account_number", "currency_rk")
        classified = (
            movements.join(periods, "account_rk")
            .filter(in_period("on_date"))
            .withColumn("ledger_account", ledger_account_prefix())
        )
        # Pre-aggregate by day, so only the few daily totals are exploded into every window.
        window_ends = explode(sequence("on_date", date_add("on_date", window_days - 1)))
        new_activity = _aggregate_activity(
            classified, ["on_date", *group_cols]
        ).withColumn("window_end", window_ends)
        windows = _aggregate_activity(
            union_all([table.read(months), new_activity]), ["window_end", *group_cols]
        ).selectExpr(
            "*",
            f"window_end - {window_days - 1} AS window_start",
            "trunc(window_end, 'month') AS end_month",
        )
        batch.replace(table, windows, months, WriteGuarantee.DISTINCT_KEYS)

    return start_batch_stream(
        warehouse, "ledger_windows", postings, process_batch, trigger_interval
    )


def maintain_activity_spells(
    warehouse: Warehouse,
    postings: DataFrame,
    trigger_interval: str | None = None,
    max_gap_days: int = 3,
) -> StreamingQuery:
    """Maintain `ACTIVITY_SESSIONS`: each account's runs of active days at most `max_gap_days` apart.

    A late posting may bridge two existing sessions, which are then merged.
    """
    table = warehouse.table(ACTIVITY_SESSIONS)
    window_spec = "PARTITION BY account_rk ORDER BY first_date, last_date"
    max_previous_end = f"max(last_date) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def process_batch(batch: Batch) -> None:
        movements, days, _ = _aggregate_batch_movements(batch, warehouse)
        if not days or batch.is_in(table):
            return
        earliest_month = str((min(days) - max_gap_days * ONE_DAY).replace(day=1))
        candidates = table.read(
            month for month in table.slices() if month >= earliest_month
        )
        accounts = movements.select("account_rk").distinct()
        active_days = movements.selectExpr(
            "*", "on_date AS first_date", "on_date AS last_date"
        )
        sessionized = (
            union_all(
                [
                    lookup_join(candidates, accounts, ["account_rk"], "left_semi"),
                    active_days,
                ]
            )
            .selectExpr(
                "*",
                f"datediff(first_date, {max_previous_end}) > {max_gap_days} AS follows_gap",
            )
            .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS spell")
        )
        session_aggs = (
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
            "collect_set(end_month) AS former_months",
            "count(on_date) AS new_days",
        )
        changed = batch.scratch.store(
            _aggregate_activity(
                sessionized, ["account_rk", "spell"], *map(expr, session_aggs)
            )
            .filter("new_days > 0")
            .withColumns(
                {f"{side}_amount": coalesce_zero(f"{side}_amount") for side in SIDES}
            )
            .withColumn("end_month", trunc("last_date", "month"))
        )
        months = table.slices_of(
            changed.selectExpr(
                "explode(array_append(former_months, end_month)) AS end_month"
            )
        )
        changed_periods = changed.selectExpr(
            "account_rk", "first_date AS valid_from", "last_date AS valid_to"
        )
        is_superseded = in_period("first_date")
        unchanged = lookup_join(
            table.read(months),
            changed_periods,
            ["account_rk"],
            "left_anti",
            where=is_superseded,
        )
        batch.replace(
            table, union_all([unchanged, changed]), months, WriteGuarantee.DISTINCT_KEYS
        )

    return start_batch_stream(
        warehouse, "activity_spells", postings, process_batch, trigger_interval
    )


def _aggregate_batch_movements(
    batch: Batch, warehouse: Warehouse
) -> tuple[DataFrame, list[date], Ledger]:
    """Return a batch's daily movements per account, their dates, and the ledger for those accounts."""
    movements, days = batch.scratch.store_measured(
        daily_movements(batch.rows), collect_set("on_date")
    )
    accounts = movements.select("account_rk").distinct()
    return movements, days, warehouse.ledger().for_accounts(accounts)


def _aggregate_activity(
    df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("legs").alias("legs"), *sum_amounts_by_side(), *extra_aggs
    )
