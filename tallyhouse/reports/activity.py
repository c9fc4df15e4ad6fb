"""Account activity reports: dormant accounts, top accounts and rolling turnover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, trunc, unix_date

from tallyhouse.functions.accounts import ledger_account_prefix
from tallyhouse.functions.money import SUM_TYPE, coalesce_zero
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.sizing import spread
from tallyhouse.plans.legs import daily_movements, legs
from tallyhouse.plans.turnover import turnover
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.ledger import Ledger


def dormant_accounts(ledger: Ledger, day: date, min_idle_days: int = 30) -> DataFrame:
    """Return accounts open on `day` with no postings in the `min_idle_days` ending on that day.

    For an account with no postings at all, idle days count from the start of its first version.
    """
    last_posting_dates = (
        legs(ledger.postings.filter(col("oper_date") <= day))
        .groupBy("account_rk")
        .agg(F.max("on_date").alias("last_posting_date"))
    )
    opening_dates = ledger.accounts.earliest().selectExpr(
        "account_rk", "data_actual_date AS opened_on"
    )
    reported_balances = ledger.snapshots.latest(day).select("account_rk", "balance_out")
    return (
        ledger.accounts.covering(day)
        .join(last_posting_dates, "account_rk", "left")
        .filter(
            f"(datediff(DATE '{day}', last_posting_date) < {min_idle_days}) IS NOT TRUE"
        )
        .join(opening_dates, "account_rk")
        .join(reported_balances, "account_rk", "left")
        .selectExpr(
            "account_rk",
            "account_number",
            "last_posting_date",
            f"datediff(DATE '{day}', nvl(last_posting_date, opened_on)) AS idle_days",
            "balance_out AS last_reported_balance",
        )
    )


def top_accounts(ledger: Ledger, top_n: int = 10) -> DataFrame:
    """Return the `top_n` accounts by ruble turnover for each ledger account and month."""
    group_cols = ["month_start", "ledger_account"]
    account_prefixes = ledger.accounts.latest().select(
        "account_rk", ledger_account_prefix().alias("ledger_account")
    )
    monthly_turnover = materialize(
        turnover(ledger)
        .groupBy("account_rk", trunc("on_date", "month").alias("month_start"))
        .agg(
            expr(
                "sum(nvl(credit_amount_rub, 0) + nvl(debet_amount_rub, 0)) AS turnover_rub"
            )
        )
        .join(account_prefixes, "account_rk")
    )
    # With only a rank in the window, Spark pushes the limit down, so tasks shuffle only their top N.
    rank_window = Window.partitionBy(group_cols).orderBy(
        desc("turnover_rub"), "account_rk"
    )
    rank = row_number().over(rank_window)
    top_ranked = monthly_turnover.withColumn("rank_no", rank).filter(
        f"rank_no <= {top_n}"
    )
    totals = monthly_turnover.groupBy(group_cols).agg(
        F.sum("turnover_rub").alias("total")
    )
    return top_ranked.join(totals, group_cols).selectExpr(
        *group_cols,
        "rank_no",
        "account_rk",
        f"CAST(turnover_rub AS {TOTAL}) AS turnover_rub",
        "try_divide(double(turnover_rub), double(total)) AS turnover_share",
    )


def rolling_turnover(
    postings: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute trailing `window_days` and month-to-date turnover on each account's active days."""
    account_window = Window.partitionBy("account_rk").orderBy(unix_date("on_date"))
    month_window = Window.partitionBy("account_rk", trunc("on_date", "month")).orderBy(
        "on_date"
    )

    def cumulative_sum(side: str, days_ago: int) -> Column:
        frame = account_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce_zero(F.sum(f"{side}_amount").over(frame)).cast(SUM_TYPE)

    # Spark recomputes a sliding frame for every row, but updates an expanding one in constant time.
    sides = ("debet", "credit")
    sums = {
        f"{side}_{n}d": cumulative_sum(side, 0) - cumulative_sum(side, n)
        for n in window_days
        for side in sides
    }
    sums |= {
        f"{side}_mtd": coalesce_zero(F.sum(f"{side}_amount").over(month_window))
        for side in sides
    }
    return spread(daily_movements(postings), "account_rk").select(
        "account_rk",
        "on_date",
        *(value.cast(TOTAL).alias(name) for name, value in sums.items()),
    )
