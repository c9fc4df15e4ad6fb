"""Jobs that populate the turnover mart, the balance mart and the report table.

Each job overwrites only the given days or periods and writes a run log entry for each. On failure,
it logs the error, re-raises it and leaves the target table unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.days import ONE_DAY, DayRange
from tallyhouse.functions.accounts import RUBLE_CODES
from tallyhouse.jobs import progress
from tallyhouse.jobs.progress import BalanceProgress, IncompleteMart
from tallyhouse.operators.frames import run_concurrently, union_all
from tallyhouse.operators.sizing import small_tasks
from tallyhouse.plans.balances import opening_balances, roll_forward
from tallyhouse.plans.form101 import Marts, build_form101
from tallyhouse.plans.rates import RateRule
from tallyhouse.plans.turnover import turnover
from tallyhouse.schemas import BALANCES, MARTS, REPORT, TABLES_BY_NAME, TOTAL, TURNOVER
from tallyhouse.sources.run_log import MART_JOB, JobRun
from tallyhouse.sources.tables import WriteGuarantee, Table
from tallyhouse.sources.warehouse import Warehouse

_WRITE_GUARANTEES = WriteGuarantee.DISTINCT_KEYS | WriteGuarantee.SIZED_PARTITIONS


def fill_turnover(
    warehouse: Warehouse, days: DayRange, rule: RateRule = RateRule.START
) -> None:
    """Compute turnover for `days` from the stored postings.

    Invalidates balances from the start of the range onward.
    """
    mart = warehouse.table(TURNOVER)
    with warehouse.log.run(TURNOVER, MART_JOB) as run:
        progress.invalidate_balances(warehouse, days)
        markers = progress.build_turnover_markers(warehouse, days)
        ledger = warehouse.ledger()
        with small_tasks(ledger.postings):
            mart.replace(
                turnover(ledger, days, rule),
                days,
                markers,
                WriteGuarantee.DISTINCT_KEYS,
            )
        _log_daily_row_counts(run, mart, days)


def seed_balances(
    warehouse: Warehouse, opening_day: date, rule: RateRule = RateRule.START
) -> None:
    """Overwrite the balance mart with opening balances from the snapshots. Logs only failures."""
    with warehouse.log.run(BALANCES, MART_JOB):
        opening_df = opening_balances(warehouse.ledger(), opening_day, rule)
        markers = BalanceProgress(opening_day, opening_day, opening_day).marks()
        warehouse.table(BALANCES).overwrite(opening_df, markers, _WRITE_GUARANTEES)


def reopen_balances(warehouse: Warehouse, opening_day: date) -> None:
    """Like `seed_balances`, but overwrite only `opening_day` and invalidate later days."""
    with warehouse.log.run(BALANCES, MART_JOB):
        state = progress.get_balance_progress(warehouse)
        furthest = max(state.furthest, opening_day) if state else opening_day
        markers = BalanceProgress(opening_day, opening_day, furthest).marks()
        opening_df = opening_balances(warehouse.ledger(), opening_day)
        warehouse.table(BALANCES).replace(
            opening_df, [opening_day], markers, _WRITE_GUARANTEES
        )


def fill_balances(warehouse: Warehouse, days: DayRange) -> None:
    """Roll the previous day's stored balances forward using the stored turnover for `days`.

    The new balances are marked complete only if the previous day is, and only up to the turnover
    watermark. Later days depend on them, so they are invalidated but their rows are retained.
    """
    mart = warehouse.table(BALANCES)
    with warehouse.log.run(BALANCES, MART_JOB) as run:
        markers = progress.build_balance_markers(warehouse, days)
        previous_df = mart.read([days.eve])
        turnover_df = warehouse.read(TURNOVER, days)
        ledger = warehouse.ledger()
        with small_tasks(previous_df, turnover_df, ledger.accounts.rows):
            mart.replace(
                roll_forward(previous_df, turnover_df, ledger, days),
                days,
                markers,
                _WRITE_GUARANTEES,
            )
        _log_daily_row_counts(run, mart, days)


def get_balance_watermark(warehouse: Warehouse) -> date | None:
    """Return the last day through which balances reflect the opening and the stored turnover."""
    state = progress.get_balance_progress(warehouse)
    return state.complete_through if state else None


def backfill_balances(
    warehouse: Warehouse, days: DayRange, step_days: int = 45
) -> None:
    """Backfill the incomplete days in `days`, committing in batches of `step_days`.

    Rerunning after an interruption or a turnover recompute resumes from the balance watermark.
    Raises `IncompleteMart` if turnover is missing for any day to be backfilled.
    """
    with warehouse.log.run(BALANCES, MART_JOB):
        watermark = progress.require_balances(warehouse, days.eve)
        batches = []
        if watermark < days.last:
            remaining = DayRange(watermark + ONE_DAY, days.last)
            progress.require_turnover(warehouse, remaining)
            batches = remaining.split(step_days)
    for batch in batches:
        fill_balances(warehouse, batch)


def catch_up_balances(warehouse: Warehouse) -> None:
    """Recompute invalidated balances, up to the turnover watermark."""
    state = progress.get_balance_progress(warehouse)
    if state and state.complete_through < state.furthest:
        stale_days = DayRange(state.complete_through + ONE_DAY, state.furthest)
        if (
            watermark := progress.get_turnover_watermark(warehouse, stale_days)
        ) >= stale_days.first:
            backfill_balances(warehouse, DayRange(stale_days.first, watermark))


def rebuild_marts(warehouse: Warehouse, days: DayRange) -> None:
    """Rebuild both marts for `days`, reseeding balances from the previous day's snapshots."""
    # Invalidate first, so that only one of the two concurrent jobs writes to the balance mart.
    progress.invalidate_balances(warehouse, days)
    run_concurrently(
        warehouse.spark,
        [
            partial(fill_turnover, warehouse, days),
            partial(reopen_balances, warehouse, days.eve),
        ],
    )
    fill_balances(warehouse, days)


def extend_marts(warehouse: Warehouse, days: DayRange) -> None:
    """Populate both marts for `days` incrementally if balances were opened before `days.eve`.

    Otherwise there is no history to build on, so the marts are rebuilt from the snapshots.
    """
    state = progress.get_balance_progress(warehouse)
    if state is None or state.opened_on >= days.eve:
        rebuild_marts(warehouse, days)
        return
    with warehouse.log.run(BALANCES, MART_JOB):
        progress.require_balances(warehouse, days.eve)
    fill_turnover(warehouse, days)
    fill_balances(warehouse, days)


def reset_mart(warehouse: Warehouse, name: str) -> None:
    """Truncate the named mart and clear its commit markers."""
    spec = TABLES_BY_NAME.get(name)
    if spec not in MARTS:
        raise ValueError(f"{name} is not a mart")
    with warehouse.log.run(spec, MART_JOB) as run:
        if spec is TURNOVER:
            progress.invalidate_balances(
                warehouse, progress.get_filled_turnover_days(warehouse)
            )
        warehouse.table(spec).truncate()
        run.succeeded(0, "emptied")


def summarize_marts(warehouse: Warehouse) -> DataFrame:
    """Return the row count and ruble total per day for both marts and per period for the report.

    An empty table yields a single row with a null date.
    """
    amount_cols = {
        TURNOVER: "debet_amount_rub",
        BALANCES: "balance_out_rub",
        REPORT: "balance_out_total",
    }
    summaries = []
    for spec, amount_col in amount_cols.items():
        df = warehouse.read(spec)
        summary_df = df.groupBy([] if df.isEmpty() else [spec.slice_by]).agg(
            lit(spec.name).alias("table_name"),
            F.max(spec.slice_by).alias("slice_date"),
            count("*").alias("row_count"),
            F.sum(amount_col).cast(TOTAL).alias("amount_rub"),
        )
        summaries.append(summary_df.drop(spec.slice_by))
    return union_all(summaries)


def read_marts(warehouse: Warehouse, report_dates: Iterable[date]) -> Marts:
    """Read the mart partitions needed to report on the month before each date."""
    periods = [DayRange.month_before(day) for day in sorted(set(report_dates))]
    turnover_days = (day for period in periods for day in period)
    balance_days = (day for period in periods for day in (period.eve, period.last))
    return Marts(
        periods,
        warehouse.read(TURNOVER, turnover_days),
        warehouse.read(BALANCES, balance_days),
    )


def fill_form101(
    warehouse: Warehouse,
    report_dates: Collection[date],
    ruble_codes: Sequence[str] = RUBLE_CODES,
) -> None:
    """Compute the report for the month before each date from the stored marts, in a single write.

    Raises `IncompleteMart` if either mart is incomplete for any of these months.
    """
    if not report_dates:
        return
    report_table = warehouse.table(REPORT)
    with warehouse.log.run(REPORT, MART_JOB) as run:
        marts = read_marts(warehouse, report_dates)
        for period in marts.periods:
            progress.require_marts(warehouse, period)
        ledger = warehouse.ledger()
        with small_tasks(marts.turnover, marts.balances, ledger.accounts.rows):
            report_df = build_form101(marts, ledger, ruble_codes)
            report_table.replace(
                report_df, marts.period_ends, promise=WriteGuarantee.DISTINCT_KEYS
            )
        for period_end, row_count in report_table.row_counts(marts.period_ends).items():
            run.succeeded(row_count, f"filled the month before {period_end + ONE_DAY}")


def find_reports_to_refresh(warehouse: Warehouse, changed_from: date) -> list[date]:
    """Return the dates of stored reports that depend on data from `changed_from` onward.

    Reports with incomplete marts cannot be refreshed, so they are logged as errors and skipped.
    """
    period_ends = map(date.fromisoformat, warehouse.table(REPORT).slices())
    report_dates = []
    for report_date in (end + ONE_DAY for end in period_ends if end >= changed_from):
        with suppress(IncompleteMart), warehouse.log.run(REPORT, MART_JOB):
            progress.require_marts(warehouse, DayRange.month_before(report_date))
            report_dates.append(report_date)
    return report_dates


def _log_daily_row_counts(run: JobRun, mart: Table, days: DayRange) -> None:
    for day, row_count in mart.row_counts(days).items():
        run.succeeded(row_count, f"filled {day}")
