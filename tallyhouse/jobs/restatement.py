"""Jobs that propagate late-arriving and corrected data through the marts and report the changes.

A DataFrame read from the warehouse is a snapshot of its table at read time, so the states before
and after a job can be compared without copying data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from tallyhouse.days import DayRange
from tallyhouse.jobs import progress
from tallyhouse.jobs.close import close_books
from tallyhouse.jobs.loads import load_deliveries, load_table
from tallyhouse.jobs.marts import catch_up_balances, fill_turnover
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.plans.form101 import REPORT_LINE_KEY, Marts, build_form101
from tallyhouse.schemas import (
    ACCOUNTS,
    BALANCES,
    POSTINGS,
    REPORT,
    REPORT_AMOUNTS,
    TOTAL,
    TURNOVER,
)
from tallyhouse.sources import extracts
from tallyhouse.sources.run_log import FILE_JOB, MART_JOB
from tallyhouse.sources.warehouse import Warehouse


def restate_turnover(
    warehouse: Warehouse, lines_df: DataFrame, days: DayRange
) -> DataFrame:
    """Reload postings, recompute `days`, and return the mart rows added, removed or changed."""
    old_df = warehouse.read(TURNOVER, days)
    load_table(warehouse, lines_df, extracts.POSTINGS)
    fill_turnover(warehouse, days)
    return _diff_by_key(
        old_df, warehouse.read(TURNOVER, days), TURNOVER.key
    ).selectExpr(
        *TURNOVER.key,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        *(
            f"{version}.{side}_amount_rub AS {version}_{side}_rub"
            for version in ("old", "new")
            for side in ("credit", "debet")
        ),
    )


def restate_balances(
    warehouse: Warehouse, lines_df: DataFrame, days: DayRange
) -> DataFrame:
    """Restate turnover, recompute balances from the first changed day, and summarize by account."""
    with warehouse.log.run(BALANCES, MART_JOB):
        progress.require_marts(warehouse, days)
    state = progress.get_balance_progress(warehouse)
    first_changed_day = (
        restate_turnover(warehouse, lines_df, days).agg(F.min("on_date")).first()[0]
    )
    affected_days = DayRange(first_changed_day, days.last) if first_changed_day else []
    old_df = warehouse.read(BALANCES, affected_days).drop("balance_out_rub")
    # Turnover is identical before the first changed day, so those balances are still valid.
    new_state = (
        state._replace(complete_through=affected_days.eve) if affected_days else state
    )
    warehouse.table(BALANCES).mark(new_state.marks())
    catch_up_balances(warehouse)
    new_df = warehouse.read(BALANCES, affected_days).drop("balance_out_rub")
    largest_change = F.max(F.abs(col("new.balance_out") - col("old.balance_out")))
    return (
        _diff_by_key(old_df, new_df, BALANCES.key)
        .groupBy("account_rk")
        .agg(
            F.min("on_date").alias("first_changed_date"),
            F.max("on_date").alias("last_changed_date"),
            count("*").alias("days_changed"),
            max_by("old.balance_out", "on_date").alias("old_balance"),
            max_by("new.balance_out", "on_date").alias("new_balance"),
            largest_change.cast(TOTAL).alias("largest_change"),
        )
    )


def restate_form101(
    warehouse: Warehouse, lines_df: DataFrame, report_date: date
) -> DataFrame:
    """Load the deliveries and return the changed report measures, without modifying the marts."""

    def compute_measures() -> DataFrame:
        ledger = warehouse.ledger()
        report_df = build_form101(Marts.derived(ledger, report_date), ledger)
        return report_df.unpivot(REPORT_LINE_KEY, REPORT_AMOUNTS, "measure", "value")

    old_df = compute_measures()
    load_deliveries(warehouse, lines_df)
    key_cols = (*REPORT_LINE_KEY, "measure")
    return (
        _diff_by_key(old_df, compute_measures(), key_cols)
        .filter("old.value IS DISTINCT FROM new.value")
        .selectExpr(
            *key_cols,
            "old.value AS old_value",
            "new.value AS new_value",
            f"CAST(nvl(new.value, 0) - nvl(old.value, 0) AS {TOTAL}) AS difference",
        )
    )


def correct_month(
    warehouse: Warehouse, postings_df: DataFrame, report_date: date
) -> DataFrame:
    """Overwrite a closed month's postings with its rows from `postings_df` and rerun the close.

    Returns the full report table, with `restated` set to true on lines where any amount changed.
    """
    month = DayRange.month_before(report_date)
    table = warehouse.table(POSTINGS)
    amounts = struct(*REPORT_AMOUNTS)
    old_df = warehouse.read(REPORT).select(*REPORT.key, amounts.alias("old"))
    with warehouse.log.run(POSTINGS, FILE_JOB) as run:
        progress.invalidate_turnover(warehouse, month)
        table.replace(postings_df.filter(month.holds("oper_date")), month)
        run.succeeded(
            table.read(month).count(), f"replaced the month before {report_date}"
        )
    close_books(warehouse, report_date)
    joined_df = warehouse.read(REPORT).join(old_df, list(REPORT.key), "left")
    return joined_df.select(
        *REPORT.columns, (~amounts.eqNullSafe(col("old"))).alias("restated")
    )


def load_accounts_with_change_feed(
    warehouse: Warehouse, lines_df: DataFrame
) -> DataFrame:
    """Load the account extracts and return the net changes, one row per changed value."""
    old_df = warehouse.read(ACCOUNTS)
    load_table(warehouse, lines_df, extracts.ACCOUNTS)
    struct_exprs = ", ".join(
        f"struct('{name}' AS column_name, string(old.{name}) AS was, string(new.{name}) AS now)"
        for name in ACCOUNTS.columns
        if name not in ACCOUNTS.key
    )
    return (
        _diff_by_key(old_df, warehouse.read(ACCOUNTS), ACCOUNTS.key)
        .selectExpr(
            "*",
            f"inline(array({struct_exprs}))",
            "nvl2(old, 'update', 'insert') AS change",
        )
        .filter("was IS DISTINCT FROM now")
        .selectExpr(
            *ACCOUNTS.key,
            "column_name",
            "change",
            "was AS old_value",
            "now AS new_value",
        )
    )


def load_postings_with_diff(
    warehouse: Warehouse, lines_df: DataFrame, days: DayRange
) -> DataFrame:
    """Reload the postings and return those in `days` whose occurrence count changed.

    Postings have no primary key, so a corrected amount appears as a delete and an insert.
    """
    stored_df = warehouse.read(POSTINGS, days).withColumn("is_stored", lit(True))
    load_table(warehouse, lines_df, extracts.POSTINGS)
    delivered_df = warehouse.read(POSTINGS, days).withColumn("is_stored", lit(False))
    return (
        stored_df.unionByName(delivered_df)
        .groupBy(*POSTINGS.columns)
        .agg(
            expr("count_if(is_stored) AS stored_copies"),
            expr("count_if(NOT is_stored) AS delivered_copies"),
        )
        .filter("stored_copies <> delivered_copies")
    )


def _diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return keys whose rows differ, with values as `old` and `new` structs (null if absent)."""
    value_struct = struct(*(name for name in old_df.columns if name not in key_cols))
    num_partitions = estimate_task_count(old_df.unionByName(new_df))
    old_df, new_df = old_df.select(*key_cols, value_struct.alias("old")), new_df.select(
        *key_cols, value_struct.alias("new")
    )
    if num_partitions:
        old_df, new_df = old_df.repartition(
            num_partitions, *key_cols
        ), new_df.repartition(num_partitions, *key_cols)
    return old_df.join(new_df, list(key_cols), "full").filter(
        "old IS DISTINCT FROM new"
    )
