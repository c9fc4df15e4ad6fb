"""Date range utilities for business dates."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, sequence

ONE_DAY = timedelta(days=1)


def add_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range {self.first} to {self.last} ends before it starts"
            )

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def month_before(cls, report_date: date) -> DayRange:
        """Return the one-month reporting period before `report_date`, which may be mid-month."""
        return cls(add_months(report_date, -1), report_date - ONE_DAY)

    @classmethod
    def runs(cls, days: Iterable[date]) -> list[DayRange]:
        """Group `days` into the fewest contiguous ranges (gaps and islands)."""
        indexed_days = enumerate(sorted(set(days)))
        groups = groupby(indexed_days, key=lambda pair: pair[1].toordinal() - pair[0])
        return [
            cls(group[0][1], group[-1][1])
            for group in (list(pairs) for _, pairs in groups)
        ]

    @property
    def eve(self) -> date:
        """The day before the range. Its closing balances are the range's opening balances."""
        return self.first - ONE_DAY

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def split(self, max_days: int) -> list[DayRange]:
        """Split into consecutive ranges of at most `max_days` days."""
        starts = list(self)[::max_days]
        return [
            DayRange(day, min(day + (max_days - 1) * ONE_DAY, self.last))
            for day in starts
        ]

    def holds(self, date_col: str) -> Column:
        """Return a predicate that is true when `date_col` is within the range."""
        return col(date_col).between(self.first, self.last)

    def each_day(self) -> Column:
        """Return a column that explodes each row into one row per day in the range."""
        return explode(sequence(lit(self.first), lit(self.last)))
