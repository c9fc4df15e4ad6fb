"""The turnover mart: each account's credit and debit totals per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.days import DayRange
from tallyhouse.functions.accounts import SIDES
from tallyhouse.functions.money import to_rubles
from tallyhouse.plans.legs import daily_movements
from tallyhouse.plans.rates import RateRule, with_rate
from tallyhouse.schemas import MONEY, TURNOVER
from tallyhouse.sources.ledger import Ledger


def turnover(
    ledger: Ledger, days: DayRange | None = None, rule: RateRule = RateRule.START
) -> DataFrame:
    """Compute the mart's rows for `days`, or for all dates, in a single scan of the postings.

    An account gets a row only on days when it has a leg, and a side without amounts is null.
    """
    movements = daily_movements(filter_postings_by_date(ledger, days))
    return convert_movements_to_rubles(movements, ledger, rule).select(
        *TURNOVER.columns
    )


def filter_postings_by_date(ledger: Ledger, days: DayRange | None) -> DataFrame:
    return (
        ledger.postings
        if days is None
        else ledger.postings.filter(days.holds("oper_date"))
    )


def convert_movements_to_rubles(
    movements: DataFrame, ledger: Ledger, rule: RateRule = RateRule.START
) -> DataFrame:
    """Add currency_rk, rate and the ruble amounts to daily movements.

    The currency comes from the balance snapshots, so accounts without a snapshot are dropped.
    """
    movements_with_rate = with_rate(
        with_snapshot_currency(movements, ledger), ledger.rates, rule
    )
    return movements_with_rate.withColumns(
        {f"{side}_amount": col(f"{side}_amount").cast(MONEY) for side in SIDES}
        | {f"{side}_amount_rub": to_rubles(f"{side}_amount", "rate") for side in SIDES}
    )


def with_snapshot_currency(movements: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the currency from the account's latest snapshot as of on_date, or else its earliest.

    Only snapshots that change the currency are joined, so daily snapshots do not slow the join.
    """
    account_window = "OVER (PARTITION BY account_rk ORDER BY on_date)"
    currency_periods = (
        ledger.snapshots.rows.selectExpr(
            "*",
            f"lag(on_date) {account_window} IS NULL AS is_first",
            f"lag(currency_rk) {account_window} AS former_currency_rk",
        )
        .filter("is_first OR currency_rk IS DISTINCT FROM former_currency_rk")
        .selectExpr(
            "account_rk",
            "currency_rk",
            "if(is_first, NULL, on_date) AS since",
            f"lead(on_date) {account_window} AS replaced_on",
        )
    )
    return (
        movements.join(currency_periods, "account_rk")
        .filter("(on_date < since OR on_date >= replaced_on) IS NOT TRUE")
        .drop("since", "replaced_on")
    )
