"""Completeness tracking for the turnover and balance marts.

Turnover is sparse, so processed days are tracked in commit markers rather than inferred from rows.
Balances are cumulative, so they are complete from the opening day through a watermark. The
watermark is moved back before turnover changes, so the markers stay valid if a job is interrupted.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from tallyhouse.days import ONE_DAY, DayRange
from tallyhouse.schemas import BALANCES, TURNOVER
from tallyhouse.sources.tables import CommitMarkers
from tallyhouse.sources.warehouse import Warehouse

_FILLED_DAYS_KEY = "filled"


class IncompleteMart(ValueError):
    """Raised when a job requires mart partitions that are missing or stale."""


class BalanceProgress(NamedTuple):
    """Balance mart state. `furthest` is the highest watermark so far; corrections must reach it."""

    opened_on: date
    complete_through: date
    furthest: date

    def marks(self) -> CommitMarkers:
        return {name: str(day) for name, day in self._asdict().items()}


def get_balance_progress(warehouse: Warehouse) -> BalanceProgress | None:
    """Return the balance mart's progress, or None if it has not been seeded."""
    markers = warehouse.table(BALANCES).marks()
    if "opened_on" not in markers:
        return None
    iso_dates = (
        markers.get(name, markers["complete_through"])
        for name in BalanceProgress._fields
    )
    return BalanceProgress(*map(date.fromisoformat, iso_dates))


def build_balance_markers(warehouse: Warehouse, days: DayRange) -> CommitMarkers:
    """Build the markers to commit with newly computed balances for `days`."""
    state = get_balance_progress(warehouse)
    if state and days.first <= state.opened_on <= days.last:
        raise ValueError(
            f"the balances open on {state.opened_on}; that day is seeded, not filled"
        )
    if not state or not state.opened_on <= days.eve <= state.complete_through:
        return {}
    watermark = get_turnover_watermark(warehouse, days)
    return BalanceProgress(
        state.opened_on, watermark, max(state.furthest, watermark)
    ).marks()


def invalidate_balances(warehouse: Warehouse, days: Iterable[date]) -> None:
    """Move the balance watermark back before the turnover for `days` changes."""
    if state := get_balance_progress(warehouse):
        if affected_days := [
            day for day in days if state.opened_on < day <= state.complete_through
        ]:
            new_state = state._replace(complete_through=min(affected_days) - ONE_DAY)
            warehouse.table(BALANCES).mark(new_state.marks())


def get_filled_turnover_days(warehouse: Warehouse) -> set[date]:
    marker = warehouse.table(TURNOVER).marks().get(_FILLED_DAYS_KEY, "")
    ranges = (interval.split("/") for interval in marker.split())
    return {
        day for bounds in ranges for day in DayRange(*map(date.fromisoformat, bounds))
    }


def build_turnover_markers(warehouse: Warehouse, days: DayRange) -> CommitMarkers:
    """Build the markers to commit with newly computed turnover for `days`."""
    return _days_to_markers(get_filled_turnover_days(warehouse).union(days))


def get_turnover_watermark(warehouse: Warehouse, days: DayRange) -> date:
    """Return the day before the first turnover gap in `days`, or `days.last` if there is none."""
    return max(
        takewhile(get_filled_turnover_days(warehouse).__contains__, days),
        default=days.eve,
    )


def mark_turnover_complete(warehouse: Warehouse, days: DayRange) -> None:
    """Mark streamed turnover for `days` as complete, so balances can be computed from it."""
    warehouse.table(TURNOVER).mark(build_turnover_markers(warehouse, days))


def invalidate_turnover(warehouse: Warehouse, days: DayRange) -> None:
    """Invalidate turnover and dependent balances before the postings for `days` change."""
    invalidate_balances(warehouse, days)
    warehouse.table(TURNOVER).mark(
        _days_to_markers(get_filled_turnover_days(warehouse).difference(days))
    )


def require_turnover(warehouse: Warehouse, days: DayRange) -> None:
    if (watermark := get_turnover_watermark(warehouse, days)) < days.last:
        raise IncompleteMart(
            f"the turnover of {watermark + ONE_DAY} is not complete; fill it"
        )


def require_balances(warehouse: Warehouse, *days: date) -> date:
    """Return the balance watermark, raising `IncompleteMart` if any of `days` is incomplete."""
    state = get_balance_progress(warehouse)
    for day in days:
        if not state or not state.opened_on <= day <= state.complete_through:
            raise IncompleteMart(
                f"the balances of {day} are not complete; seed or fill them"
            )
    return state.complete_through


def require_marts(warehouse: Warehouse, period: DayRange) -> None:
    require_turnover(warehouse, period)
    require_balances(warehouse, period.eve, period.last)


def _days_to_markers(days: Iterable[date]) -> CommitMarkers:
    return {
        _FILLED_DAYS_KEY: " ".join(
            f"{span.first}/{span.last}" for span in DayRange.runs(days)
        )
    }
