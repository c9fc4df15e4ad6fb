"""Posting-level reports: general journal, account statements and open debit aging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, datediff, expr, least, lit

from tallyhouse.days import DayRange
from tallyhouse.functions.accounts import ASSET, SIDES, debit_sign
from tallyhouse.functions.money import SUM_TYPE, cast_totals, coalesce_zero, sum_or_zero
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordered import running_in_mixed_groups
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.sizing import estimate_task_count
from tallyhouse.plans.journal import journal
from tallyhouse.plans.legs import legs
from tallyhouse.schemas import POSTINGS, TOTAL
from tallyhouse.sources.ledger import Ledger

_AGING_BUCKETS = {
    "open_0_30": "<= 30",
    "open_31_60": "BETWEEN 31 AND 60",
    "open_over_60": "> 60",
}


def general_journal(ledger: Ledger) -> DataFrame:
    """Enrich postings with both sides' account numbers and ruble amounts as of the posting date."""
    added_cols = (
        f"{side}_{col}" for col in ("account_number", "amount_rub") for side in SIDES
    )
    return journal(ledger, ["account_number"]).select(*POSTINGS.columns, *added_cols)


def account_openings(ledger: Ledger, opening_day: date) -> DataFrame:
    """Return the `opening` balance and debit `sign` for each account with a snapshot.

    The sign comes from the latest account version and is null if its type is unknown.
    """
    debit_signs = ledger.accounts.latest().select(
        "account_rk", debit_sign().alias("sign")
    )
    return (
        ledger.snapshots.nearest(opening_day)
        .select("account_rk", coalesce_zero("balance_out").alias("opening"))
        .join(debit_signs, "account_rk", "left")
    )


def account_statements(ledger: Ledger, opening_day: date) -> DataFrame:
    """Return each account's legs after `opening_day` with entry numbers and running balances."""
    entries = legs(ledger.postings.filter(F.col("oper_date") > opening_day)).selectExpr(
        "account_rk", "on_date AS oper_date", "side", "counter_account_rk", "amount"
    )
    # The opening balance row has a null date, so it sorts first and its values are forward-filled.
    numbered = running_in_mixed_groups(
        union_all([entries, materialize(account_openings(ledger, opening_day))]),
        ["account_rk"],
        ["oper_date", "side", "counter_account_rk", asc_nulls_last("amount")],
        sums={
            "entry_no": expr("int(side IS NOT NULL)"),
            "net_debits": expr("if(side = 'debet', amount, -amount)"),
        },
        maxima={"opening": F.col("opening"), "sign": F.col("sign")},
    )
    return numbered.filter("entry_no > 0 AND opening IS NOT NULL").selectExpr(
        "account_rk",
        "entry_no",
        *entries.columns[1:],
        f"CAST(opening + sign * net_debits AS {TOTAL}) AS running_balance",
    )


def open_debit_aging(ledger: Ledger, days: DayRange) -> DataFrame:
    """Return outstanding debits on asset accounts as of the last day, by aging bucket.

    Credits settle the oldest debits first (FIFO). The snapshot from the day before the date range
    counts as a single entry.
    """
    opening_snapshots = ledger.snapshots.rows.filter(F.col("on_date") == days.eve)
    entries = (
        legs(ledger.postings.filter(days.holds("oper_date")))
        .selectExpr(
            "account_rk", "on_date", "if(side = 'debet', amount, -amount) AS entry"
        )
        .union(opening_snapshots.select("account_rk", "on_date", "balance_out"))
    )
    daily = entries.groupBy("account_rk", "on_date").agg(
        expr("sum(greatest(entry, 0)) AS charged"),
        expr("sum(least(entry, 0)) AS settled"),
    )
    window = Window.partitionBy("account_rk")
    running_debits = F.sum("charged").over(window.orderBy("on_date")).cast(SUM_TYPE)
    unsettled = least(
        "charged", running_debits + F.sum("settled").over(window).cast(SUM_TYPE)
    )
    assets = ledger.accounts.covering(days.last).filter(F.col("char_type") == ASSET)
    # The join keys are unique, so an inner join is safe. A semi-join could be pushed below the
    # aggregation and shuffle every leg.
    assets = assets.select("account_rk")
    if num_partitions := estimate_task_count(entries):
        daily, assets = (
            df.repartition(num_partitions, "account_rk") for df in (daily, assets)
        )
    bucket_sums = (
        sum_or_zero(expr(f"if(age {condition}, unsettled, NULL)")).alias(name)
        for name, condition in _AGING_BUCKETS.items()
    )
    return (
        daily.join(assets, "account_rk")
        .withColumns(
            {"unsettled": unsettled, "age": datediff(lit(days.last), "on_date")}
        )
        .filter("unsettled > 0")
        .groupBy("account_rk")
        .agg(
            *bucket_sums,
            F.sum("unsettled").alias("open_total"),
            F.min("on_date").alias("oldest_open_date"),
        )
        .select(
            "account_rk",
            *cast_totals(*_AGING_BUCKETS, "open_total"),
            "oldest_open_date",
        )
    )
