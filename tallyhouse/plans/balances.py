"""The balance mart: each account's closing balance per day, revalued in rubles daily.

Day by day the rule is: an account that had a balance yesterday and has a version in force today
gets yesterday's balance (null as 0) plus today's signed turnover, or null if its type is
unknown. Unrolled, that is a running sum which stops at the account's first uncovered day and
restarts from 0 after an unknown type, so a range of any length takes one shuffle by account.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    lit,
)

from tallyhouse.days import DayRange
from tallyhouse.functions.accounts import debit_sign
from tallyhouse.functions.money import to_rubles
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.sizing import spread
from tallyhouse.operators.versions import VersionedTable
from tallyhouse.plans.legs import daily_movements
from tallyhouse.plans.rates import RateRule, with_rate
from tallyhouse.plans.turnover import filter_postings_by_date
from tallyhouse.schemas import BALANCES, MONEY, TOTAL
from tallyhouse.sources.ledger import Ledger

_ACCOUNTS_PER_TASK = 2**17


def opening_balances(
    ledger: Ledger, day: date, rule: RateRule = RateRule.START
) -> DataFrame:
    """The mart's first rows, and their `rate`: every account's snapshot nearest to `day`.

    They come partitioned for writing, by account: all have one date, which would be one task.
    """
    snapshots = ledger.snapshots.spread().nearest(day).withColumn("on_date", lit(day))
    return _with_ruble_balance(snapshots, ledger.rates, rule)


def roll_forward(
    previous: DataFrame, turnover: DataFrame, ledger: Ledger, days: DayRange
) -> DataFrame:
    """The mart's rows for `days`, given those of the day before and the turnover mart's.

    They come partitioned for writing. Spans are cut into weeks and dealt out before their days are
    spelled out, so no daily row is ever shuffled. A task gets one week of a bounded number of
    accounts: the size of the spans says little about how many rows they become.
    """
    weeks = len(days.split(7))
    shares = max(ceil(previous.count() / _ACCOUNTS_PER_TASK), 1)
    task = expr(f"int(week * {shares} + pmod(xxhash64(account_rk), {shares}))")
    first_week, last_week = (
        f"int(datediff({end}, DATE '{days.first}') div 7)"
        for end in ("span_from", "span_to")
    )
    weekly = (
        balance_spans(previous, turnover, ledger.accounts, days)
        .selectExpr("*", f"explode(sequence({first_week}, {last_week})) AS week")
        .selectExpr(
            "account_rk",
            "currency_rk",
            "balance_out",
            "week",
            f"greatest(span_from, DATE '{days.first}' + 7 * week) AS span_from",
            f"least(span_to, DATE '{days.first}' + 7 * week + 6) AS span_to",
        )
        .repartitionById(weeks * shares, task)
    )
    return daily_balances(weekly, ledger.rates, days).select(*BALANCES.columns)


def spans_from_postings(ledger: Ledger, days: DayRange, *attributes: str) -> DataFrame:
    """`balance_spans` straight from the detail layer, opening with the snapshots on the eve."""
    movements = daily_movements(filter_postings_by_date(ledger, days))
    opening = ledger.snapshots.nearest(days.eve)
    return balance_spans(opening, movements, ledger.accounts, days, attributes)


def balance_spans(
    previous: DataFrame,
    movements: DataFrame,
    accounts: VersionedTable,
    days: DayRange,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """The stretches, span_from to span_to, over which an account's balance and version hold.

    Each has balance_out and the version's char_type, currency_rk and `attributes`. The other
    columns of `movements` are those of its first day. Idle days take no rows until
    `daily_balances` spells them out, so they are never shuffled here.
    """
    attributes = ("char_type", "currency_rk", *attributes)
    first, last, eve = (f"DATE '{day}'" for day in (days.first, days.last, days.eve))
    opening = previous.selectExpr(
        "account_rk",
        f"{eve} AS on_date",
        f"{eve} AS valid_to",
        _net_amount_expr("nvl(balance_out, 0)"),
    )
    moved = movements.filter(days.holds("on_date")).selectExpr(
        "*", _net_amount_expr("nvl(debet_amount, 0) - nvl(credit_amount, 0)")
    )
    periods = (
        accounts.touching(days)
        .periods(*attributes)
        .selectExpr(
            "account_rk",
            f"greatest(valid_from, {first}) AS on_date",
            f"least(valid_to, {last}) AS valid_to",
            *attributes,
        )
        .filter("on_date <= valid_to")
    )
    events = union_all([opening, periods, moved])

    order = "ORDER BY on_date, valid_to NULLS LAST"
    so_far = f"OVER (PARTITION BY account_rk {order} ROWS UNBOUNDED PRECEDING)"
    since_restart = (
        f"OVER (PARTITION BY account_rk, restarts {order} ROWS UNBOUNDED PRECEDING)"
    )
    change = f"""CASE
        WHEN sign > 0 OR on_date = {eve} THEN net.amount
        WHEN sign < 0 THEN -net.amount
    END"""
    return (
        spread(events, "account_rk")
        .withColumn("is_unknown", isnotnull("char_type") & debit_sign().isNull())
        .selectExpr(
            f"* EXCEPT (is_unknown, {', '.join(attributes)})",
            *(f"last({name}) IGNORE NULLS {so_far} AS {name}" for name in attributes),
            f"count_if(is_unknown) {so_far} AS restarts",
            f"max(valid_to) {so_far} AS covered_to",
            f"sum(datediff(valid_to, on_date) + 1) {so_far} AS covered_days",
            f"lead(on_date) OVER (PARTITION BY account_rk {order}) AS next_event",
        )
        # Periods are disjoint, so their lengths add up exactly if no day since the eve is missing.
        .filter(f"covered_days = datediff(covered_to, {eve}) + 1")
        .withColumn("sign", debit_sign().cast("int"))
        .selectExpr(
            *(name for name in movements.columns if name != "on_date"),
            *attributes,
            "on_date AS span_from",
            "least(next_event - 1, covered_to) AS span_to",
            f"nvl2(sign, nvl(sum({change}) {since_restart}, 0), NULL) AS balance_out",
        )
        .filter(f"span_from BETWEEN {first} AND span_to")
        .withColumn("balance_out", col("balance_out").cast(MONEY))
    )


def daily_balances(
    spans: DataFrame, rates: VersionedTable, days: DayRange
) -> DataFrame:
    """One row for each of `days` in each span, with on_date, rate and balance_out_rub added."""
    first = f"greatest(span_from, DATE '{days.first}')"
    last = f"least(span_to, DATE '{days.last}')"
    each_day = f"explode(sequence(unix_date({first}), unix_date({last}))) AS on_date"
    rows = spans.filter(f"{first} <= {last}").selectExpr("*", each_day)
    rows = rows.withColumn("on_date", date_from_unix_date("on_date"))
    return _with_ruble_balance(rows, rates, RateRule.INTERVAL)


def balances_on(
    spans: DataFrame, rates: VersionedTable, days: Sequence[date]
) -> DataFrame:
    """`daily_balances` for a few single days."""
    rows = spans.withColumn("on_date", explode(lit(list(days))))
    return _with_ruble_balance(
        rows.filter("on_date BETWEEN span_from AND span_to"), rates, RateRule.INTERVAL
    )


def _net_amount_expr(amount: str) -> str:
    """An event's one amount. Steps copy a struct as it is, but decode each wide decimal column."""
    return f"struct(CAST({amount} AS {TOTAL}) AS amount) AS net"


def _with_ruble_balance(
    balances: DataFrame, rates: VersionedTable, rule: RateRule
) -> DataFrame:
    rated = with_rate(balances, rates, rule)
    return rated.withColumn("balance_out_rub", to_rubles("balance_out", "rate"))
