"""Form 101, the monthly trial balance: opening, turnover and closing per ledger account."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.days import DayRange
from tallyhouse.functions.accounts import (
    RUBLE_CODES,
    is_ruble,
    ledger_account_key,
    ledger_account_prefix,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.plans.balances import balance_spans, balances_on, opening_balances
from tallyhouse.plans.turnover import turnover
from tallyhouse.schemas import BALANCES, MONEY, REPORT, REPORT_AMOUNTS, REPORT_MEASURES
from tallyhouse.sources.ledger import Ledger

REPORT_LINE_KEY = ("ledger_account", "characteristic")

# Account filters for each measure's ruble, foreign currency and total amounts.
_CURRENCY_FILTERS = {"rub": "is_ruble", "val": "NOT is_ruble", "total": "true"}


class Marts(NamedTuple):
    """Report periods and the mart rows they need: turnover, and opening and closing balances."""

    periods: Sequence[DayRange]
    turnover: DataFrame
    balances: DataFrame

    @property
    def period_ends(self) -> list[date]:
        return [period.last for period in self.periods]

    @classmethod
    def derived(cls, ledger: Ledger, *report_dates: date) -> Marts:
        """Compute marts for the month before each date from the first period's opening snapshots."""
        periods = [DayRange.month_before(day) for day in sorted(set(report_dates))]
        days = DayRange(periods[0].first, periods[-1].last)
        daily_turnover = turnover(ledger, days)
        spans = balance_spans(
            ledger.snapshots.nearest(days.eve), daily_turnover, ledger.accounts, days
        )
        boundary_dates = {
            day for period in periods for day in (period.eve, period.last)
        } - {days.eve}
        balance_dfs = opening_balances(ledger, days.eve), balances_on(
            spans, ledger.rates, sorted(boundary_dates)
        )
        return cls(
            periods,
            daily_turnover,
            union_all(df.select(*BALANCES.columns) for df in balance_dfs),
        )


def build_form101(
    marts: Marts, ledger: Ledger, ruble_codes: Sequence[str] = RUBLE_CODES
) -> DataFrame:
    """Build the report, with one row per period, ledger account in the chart and account type.

    All amounts are in rubles. Sums without values are null, as are the reserved `r_` columns.
    """
    aggregates = (
        expr(f"sum({measure}_rub) FILTER (WHERE {predicate}) AS {measure}_{suffix}")
        for measure in REPORT_MEASURES
        for suffix, predicate in _CURRENCY_FILTERS.items()
    )
    report_lines = (
        compute_account_measures(marts, ledger, ruble_codes)
        .groupBy("to_date", *REPORT_LINE_KEY)
        .agg(*aggregates)
    )
    column_exprs = {"from_date": "add_months(to_date + 1, -1)"}
    for name in REPORT_AMOUNTS:
        column_exprs |= {
            name: f"CAST({name} AS {MONEY})",
            f"r_{name}": f"CAST(NULL AS {MONEY})",
        }
    return in_chart(report_lines, marts, ledger, "chapter").selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in REPORT.columns)
    )


def compute_account_measures(
    marts: Marts, ledger: Ledger, ruble_codes: Sequence[str] = RUBLE_CODES
) -> DataFrame:
    """Compute per-period measures for every account, active or not, in its currency and in rubles.

    An account is classified by its version nearest to the period's end, `to_date`. Unless it has
    balance rows on both that day and the day before the period (`has_balances`), both balances are
    null; its turnover counts regardless. The marts are scanned once, even if periods overlap.
    """

    def build_measure_exprs(
        name: str, source_col: str, condition: str = "true"
    ) -> list[str]:
        return [
            f"if({condition}, {source_col}{suffix}, NULL) AS {name}{suffix}"
            for suffix in ("", "_rub")
        ]

    bounds = ", ".join(
        f"struct(DATE '{p.eve}', DATE '{p.last}')" for p in marts.periods
    )
    explode_periods = f"inline(array({bounds})) AS (eve, to_date)"
    period_balances = (
        marts.balances.selectExpr("*", explode_periods)
        .filter("on_date IN (eve, to_date)")
        .selectExpr(
            "account_rk",
            "to_date",
            "true AS is_balance",
            *build_measure_exprs("balance_in", "balance_out", "on_date = eve"),
            *build_measure_exprs("balance_out", "balance_out", "on_date = to_date"),
        )
    )
    period_turnover = (
        marts.turnover.selectExpr("*", explode_periods)
        .filter("on_date > eve AND on_date <= to_date")
        .selectExpr(
            "account_rk",
            "to_date",
            *build_measure_exprs("turn_deb", "debet_amount"),
            *build_measure_exprs("turn_cre", "credit_amount"),
        )
    )
    has_balances = "count(is_balance) = 2"
    aggregates = (
        expr(
            f"if({has_balances if 'balance' in name else 'true'}, sum({name}), NULL) AS {name}"
        )
        for name in (*REPORT_MEASURES, *(f"{name}_rub" for name in REPORT_MEASURES))
    )
    versions = ledger.accounts.spread().nearest_each(marts.period_ends, "to_date")
    accounts = versions.select(
        "account_rk",
        "to_date",
        "account_number",
        ledger_account_prefix().alias("ledger_account"),
        col("char_type").alias("characteristic"),
        is_ruble(codes=ruble_codes).alias("is_ruble"),
    )
    entries = union_all([period_balances, period_turnover])
    join_keys = ["account_rk", "to_date"]
    if num_partitions := estimate_task_count(entries):
        entries = entries.repartition(num_partitions, *join_keys)
        accounts = accounts.repartition(num_partitions, *join_keys)
    measures = entries.groupBy(join_keys).agg(
        expr(f"{has_balances} AS has_balances"), *aggregates
    )
    return accounts.join(measures, join_keys, "left").fillna({"has_balances": False})


def in_chart(df: DataFrame, marts: Marts, ledger: Ledger, *columns: str) -> DataFrame:
    """Keep the rows whose ledger_account is in the chart, adding its `columns` as of to_date."""
    versions = ledger.chart.nearest_each(marts.period_ends, "to_date")
    chart = versions.selectExpr("ledger_account AS _key", "to_date", *columns)
    keyed_df = df.withColumn("_key", ledger_account_key("ledger_account"))
    return lookup_join(keyed_df, chart, ["_key", "to_date"], "inner").drop("_key")
