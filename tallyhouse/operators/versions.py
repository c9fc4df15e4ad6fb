"""Point-in-time lookups on effective-dated (SCD Type 2) tables.

A version is effective from its start date to its end date inclusive, and never if the end is null.
Where versions overlap, the latest start date takes precedence. An entity has at most one version
per start date, so the size of a per-entity window is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, datediff, desc, expr, lit, row_number

from tallyhouse.days import DayRange
from tallyhouse.operators.sizing import spread

_PAGE = 64


@dataclass(frozen=True)
class VersionedTable:
    """The rows of an effective-dated table, with the names of its entity and date columns."""

    rows: DataFrame
    entity: str
    start: str = "data_actual_date"
    end: str | None = "data_actual_end_date"

    def touching(self, days: DayRange) -> VersionedTable:
        """Filter to versions whose effective period overlaps `days`."""
        overlap = (
            f"{self.start} <= DATE '{days.last}' AND {self.end} >= DATE '{days.first}'"
        )
        return replace(self, rows=self.rows.filter(overlap))

    def spread(self) -> VersionedTable:
        """Repartition a large table by entity, scaling the partition count with its size."""
        return replace(self, rows=spread(self.rows, self.entity))

    def covering(self, day: date) -> DataFrame:
        """Return each entity's version effective on `day`, if any."""
        return self.touching(DayRange.single(day)).latest()

    def latest(self, started_by: date | None = None) -> DataFrame:
        """Return each entity's latest version, optionally as of `started_by`, ignoring end dates."""
        df = (
            self.rows
            if started_by is None
            else self.rows.filter(col(self.start) <= started_by)
        )
        return self._first(df, desc(self.start))

    def earliest(self) -> DataFrame:
        return self._first(self.rows, asc(self.start))

    def nearest(self, day: date) -> DataFrame:
        """Return each entity's latest version starting on or before `day`, else its earliest."""
        age_days = datediff(lit(day), self.start)
        return self._first(self.rows, age_days < 0, F.abs(age_days))

    def nearest_each(self, days: Sequence[date], date_col: str) -> DataFrame:
        """Compute `nearest` for several days in one pass, adding each day as `date_col`."""
        window = f"OVER (PARTITION BY {self.entity} ORDER BY {self.start})"
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return (
            self.rows.selectExpr(
                "*",
                f"lag({self.start}) {window} AS _previous",
                f"lead({self.start}) {window} AS _next",
            )
            .selectExpr("*", f"explode(array({date_literals})) AS {date_col}")
            .filter(
                f"({self.start} <= {date_col} OR _previous IS NULL) AND nvl({date_col} < _next, true)"
            )
            .drop("_previous", "_next")
        )

    def successive(self, *attributes: str) -> DataFrame:
        """Like `periods`, but each version is valid until the next starts, ignoring end dates."""
        next_start = f"lead({self.start}) OVER (PARTITION BY {self.entity} ORDER BY {self.start})"
        return self.rows.selectExpr(
            self.entity,
            f"{self.start} AS valid_from",
            f"nvl({next_start} - 1, DATE '{date.max}') AS valid_to",
            *attributes,
        )

    def periods(self, *attributes: str) -> DataFrame:
        """Resolve overlaps into disjoint periods: entity, valid_from, valid_to and `attributes`.

        The effective version can change only on a start date or the day after an end date, so it
        is looked up at those boundaries. Histories are searched in pages to scale to thousands of
        versions: of the pages spanning a day, all but the last must contain a version covering it.
        """
        version = f"""struct({self.start} AS first, {self.end} AS last,
            struct({", ".join(attributes)}) AS attributes)"""
        boundaries = "sort_array(array_union(history.first, transform(history.last, day -> day + 1)))"
        pages = f"""transform(
            transform(sequence(1, size(history), {_PAGE}), n -> slice(history, n, {_PAGE})),
            page -> struct(page[0].first AS first, array_max(page.last) AS last, page))"""
        spanning_pages = "reverse(filter(pages, p -> p.first <= cut AND cut <= p.last))"
        candidates = f"flatten(slice({spanning_pages}, 1, 2).page)"
        effective_version = (
            f"array_max(filter({candidates}, v -> v.first <= cut AND cut <= v.last))"
        )
        intervals = f"""transform(cuts, (cut, n) -> struct(
            cut AS first, get(cuts, n + 1) - 1 AS last, {effective_version}.attributes AS attributes))"""
        return (
            self.rows.filter(f"{self.start} <= {self.end}")
            .repartition(self.entity)
            .groupBy(self.entity)
            .agg(expr(f"sort_array(collect_list({version})) AS history"))
            .selectExpr("*", f"{boundaries} AS cuts", f"{pages} AS pages")
            .selectExpr(
                self.entity, f"inline(if(size(history) = 1, history, {intervals}))"
            )
            .filter("attributes IS NOT NULL")
            .selectExpr(
                self.entity, "first AS valid_from", "last AS valid_to", "attributes.*"
            )
        )

    def _first(self, df: DataFrame, *order: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(self.entity).orderBy(*order))
        return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def in_period(date_expr: str) -> Column:
    """Return the point-in-time join condition for the output of `VersionedTable.periods`."""
    return expr(f"{date_expr} BETWEEN valid_from AND valid_to")
