"""Month-end close pipeline, from raw extracts to the exported report and its imported copy.

Every stage overwrites its previous output, so a close interrupted at any stage can be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.days import ONE_DAY, DayRange
from tallyhouse.jobs.exchange import export_report, import_report
from tallyhouse.jobs.loads import LoadStep, load_deliveries, load_folders
from tallyhouse.jobs.marts import (
    catch_up_balances,
    extend_marts,
    fill_form101,
    rebuild_marts,
    find_reports_to_refresh,
)
from tallyhouse.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse,
    deliveries: DataFrame | Sequence[str],
    report_date: date,
    opening_day: date | None = None,
    export_folder: str | None = None,
) -> list[LoadStep]:
    """Load `deliveries` (folders or raw lines) and report on the month before `report_date`.

    Balances carry forward from the previous close. The first close seeds them from the snapshots
    for the day before the period. Pass `opening_day` to rebuild them from that day's snapshots
    instead. Later months that are already closed are also refreshed. Failed deliveries do not abort
    the close; they are logged and included in the returned steps.
    """
    period = DayRange.month_before(report_date)
    if opening_day and opening_day > period.eve:
        raise ValueError(f"balances must open by {period.eve}, not on {opening_day}")
    warehouse.create()
    warehouse.log.migrate()
    load_fn = load_deliveries if isinstance(deliveries, DataFrame) else load_folders
    steps = load_fn(warehouse, deliveries)
    close_books(warehouse, report_date, opening_day)
    import_report(warehouse, export_report(warehouse, export_folder))
    return steps


def close_books(
    warehouse: Warehouse, report_date: date, opening_day: date | None = None
) -> None:
    """Populate the marts and the report for the month before `report_date` from stored tables.

    If the month was already closed, turnover for later days is unchanged, but their balances and
    any stored reports covering them are recomputed to propagate corrections.
    """
    period = DayRange.month_before(report_date)
    if opening_day:
        period = DayRange(opening_day + ONE_DAY, period.last)
    (rebuild_marts if opening_day else extend_marts)(warehouse, period)
    catch_up_balances(warehouse)
    fill_form101(
        warehouse, {report_date, *find_reports_to_refresh(warehouse, period.first)}
    )
