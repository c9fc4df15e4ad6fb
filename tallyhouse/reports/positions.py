"""Daily balance reports. Opening balances come from snapshots on the day before the date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    trunc,
    when,
)

from tallyhouse.days import DayRange
from tallyhouse.functions.accounts import ASSET, LIABILITY, debit_sign
from tallyhouse.functions.money import cast_totals, exact_sum, rate_or_one, sum_or_zero
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running
from tallyhouse.operators.scratch import materialize
from tallyhouse.plans.balances import (
    daily_balances,
    opening_balances,
    spans_from_postings,
)
from tallyhouse.reports.dimensions import with_currency_iso_code
from tallyhouse.schemas import BALANCES, MONEY
from tallyhouse.sources.ledger import Ledger


def average_daily_balance(ledger: Ledger, days: DayRange) -> DataFrame:
    """Return the average, min and max closing balance per account and month, ignoring nulls."""
    # Break ties with a day offset below the eighth decimal place. A struct key would force a sort.
    max_date_expr = "max_by(on_date, balance_out - day(on_date) * 0.0000000001)"
    return (
        _compute_daily_balances(ledger, days)
        .groupBy("account_rk", trunc("on_date", "month").alias("month_start"))
        .agg(
            count("balance_out").alias("days_counted"),
            avg("balance_out").cast(MONEY).alias("avg_balance"),
            avg("balance_out_rub").cast(MONEY).alias("avg_balance_rub"),
            F.min("balance_out").alias("min_balance"),
            F.max("balance_out").alias("max_balance"),
            expr(max_date_expr).alias("max_date"),
        )
    )


def currency_position(ledger: Ledger, days: DayRange) -> DataFrame:
    """Return the bank's open position (assets minus liabilities) per day and currency."""
    sums_by_type = {
        name: sum_or_zero(
            when(col("char_type") == char_type, col("balance_out"))
        ).alias(name)
        for name, char_type in (("assets", ASSET), ("liabilities", LIABILITY))
    }
    positions = (
        _compute_daily_balances(ledger, days)
        .filter("balance_out IS NOT NULL")
        .groupBy("on_date", "currency_rk")
        .agg(
            *sums_by_type.values(),
            F.sum(debit_sign() * col("balance_out")).alias("net_position"),
            F.sum(debit_sign() * col("balance_out_rub")).alias("net_position_rub"),
        )
    )
    return with_currency_iso_code(positions, ledger).select(
        "on_date",
        "currency_rk",
        "code_iso_char",
        *cast_totals(*sums_by_type, "net_position", "net_position_rub"),
    )


def fx_revaluation(ledger: Ledger, days: DayRange) -> DataFrame:
    """Split each account's ruble balance change into FX revaluation and movements.

    Only accounts whose exchange rate changed are returned.
    """
    # Most accounts only use currencies with no exchange rates, so skip generating their daily rows.
    account_currencies = union_all(
        table.rows.select("account_rk", "currency_rk")
        for table in (ledger.accounts, ledger.snapshots)
    )
    fx_currencies = ledger.rates.rows.select("currency_rk").distinct()
    fx_accounts = (
        lookup_join(account_currencies, fx_currencies, ["currency_rk"], "left_semi")
        .select("account_rk")
        .distinct()
    )
    spans = spans_from_postings(ledger, days).join(
        fx_accounts, "account_rk", "left_semi"
    )
    daily = daily_balances(spans, ledger.rates, days)
    history = union_all(
        balances.select(*BALANCES.columns, rate_or_one("rate").alias("rate"))
        for balances in (opening_balances(ledger, days.eve), daily)
    )
    window = "OVER (PARTITION BY account_rk ORDER BY on_date)"
    # Subtracting two exact products preserves 16 decimal places; multiplying by the rate
    # difference would lose precision.
    at_new_rate, at_old_rate = (
        f"CAST(before.balance_out * {rate} AS decimal(37,16))"
        for rate in ("rate", "before.rate")
    )
    revaluation = expr(f"CAST({at_new_rate} - {at_old_rate} AS {MONEY})")
    return (
        history.selectExpr(
            "*", f"lag(struct(balance_out, balance_out_rub, rate)) {window} AS before"
        )
        .filter("balance_out IS NOT NULL AND before.balance_out IS NOT NULL")
        .groupBy("account_rk")
        .agg(
            expr("count_if(rate <> before.rate) AS rate_changes"),
            exact_sum(expr("balance_out_rub - before.balance_out_rub")).alias(
                "change_rub"
            ),
            exact_sum(revaluation).alias("revaluation_rub"),
        )
        .filter("rate_changes > 0")
        .selectExpr("*", "change_rub - revaluation_rub AS movement_rub")
        .select(
            "account_rk",
            "rate_changes",
            *cast_totals("change_rub", "revaluation_rub", "movement_rub"),
        )
    )


def negative_balance_spells(ledger: Ledger, days: DayRange) -> DataFrame:
    """Return each account's continuous negative-balance periods and their minimum balances."""
    window = "OVER (PARTITION BY account_rk ORDER BY span_from)"
    return (
        spans_from_postings(ledger, days)
        .selectExpr(
            "*",
            f"count_if((balance_out < 0) IS NOT TRUE) {window} AS spell",
            f"lead(span_from) {window} IS NULL AS is_last",
        )
        .filter("balance_out < 0")
        .groupBy("account_rk", "spell")
        .agg(
            F.min("span_from").alias("first_date"),
            F.max("span_to").alias("last_date"),
            F.min(struct("balance_out", "span_from")).alias("lowest"),
            bool_or("is_last").alias("is_unresolved"),
        )
        .selectExpr(
            "account_rk",
            "first_date",
            "last_date",
            "datediff(last_date, first_date) + 1L AS day_count",
            "lowest.balance_out AS lowest_balance",
            "lowest.span_from AS lowest_date",
            "is_unresolved",
        )
    )


def balance_concentration(
    ledger: Ledger, days: DayRange, tier_percents: tuple[int, ...] = (80, 95)
) -> DataFrame:
    """Rank accounts with a positive ruble balance on the last day within each account type.

    An account is in tier 1 if the cumulative share of higher-ranked accounts is below the first
    threshold in `tier_percents`, in tier 2 if it is below the second, and so on.
    """
    closing_balances = daily_balances(
        spans_from_postings(ledger, days), ledger.rates, DayRange.single(days.last)
    )
    positive_balances = materialize(
        closing_balances.filter("balance_out_rub > 0").selectExpr(
            "char_type AS characteristic", "account_rk", "balance_out_rub"
        )
    )
    ranked = running(
        positive_balances,
        ["characteristic"],
        [desc("balance_out_rub"), "account_rk"],
        {"rank_no": lit(1), "held_so_far": col("balance_out_rub")},
    )
    # Safe to broadcast: only the two known account types have balances, so at most two rows.
    totals = positive_balances.groupBy("characteristic").agg(
        F.sum("balance_out_rub").alias("total")
    )
    tier_flags = (
        f"int((held_so_far - balance_out_rub) * 100 >= total * {p})"
        for p in tier_percents
    )
    return ranked.join(broadcast(totals), "characteristic").selectExpr(
        "characteristic",
        "rank_no",
        "account_rk",
        "balance_out_rub",
        "double(held_so_far) / double(total) AS cumulative_share",
        f"1 + {' + '.join(tier_flags)} AS tier",
    )


def _compute_daily_balances(ledger: Ledger, days: DayRange) -> DataFrame:
    return daily_balances(spans_from_postings(ledger, days), ledger.rates, days)
