"""Statistical screens and sampling that select postings for audit review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, expr, lit, struct

from tallyhouse.functions.accounts import ledger_account_prefix
from tallyhouse.functions.money import cast_totals, sum_or_zero
from tallyhouse.operators.ordered import running, values_at_ranks
from tallyhouse.operators.period_lookup import PeriodLookup
from tallyhouse.operators.scratch import ScratchDir, materialize
from tallyhouse.plans.journal import journal
from tallyhouse.plans.legs import daily_movements, legs
from tallyhouse.sources.ledger import Ledger

_PERCENTILES_PER_MILLE = {"p50": 500, "p90": 900, "p99": 990, "p999": 999}
_DIGITS = range(1, 10)


def detect_turnover_spikes(
    postings: DataFrame, mad_threshold: int = 20, min_active_days: int = 10
) -> DataFrame:
    """Return days on which an account's volume exceeds its median by more than `mad_threshold` median
    absolute deviations (MAD). Accounts with fewer than `min_active_days` active days are skipped.
    """

    def lower_median(array_expr: str) -> Column:
        return expr(f"sort_array({array_expr})[int((active_days - 1) div 2)]")

    # Each account's array has one element per active day, so its size is bounded by the date range.
    account_histories = (
        daily_movements(postings, sum_or_zero(F.abs("amount")).alias("volume"))
        .groupBy("account_rk")
        .agg(
            collect_list(struct("on_date", "volume")).alias("days"),
            count("*").alias("active_days"),
        )
        .filter(f"active_days >= {min_active_days}")
    )
    absolute_deviations = (
        "transform(days.volume, volume -> abs(volume - median_volume))"
    )
    is_spike = (
        f"day.volume - median_volume > {mad_threshold} * nullif(median_deviation, 0)"
    )
    return (
        account_histories.withColumn("median_volume", lower_median("days.volume"))
        .withColumn("median_deviation", lower_median(absolute_deviations))
        .selectExpr("*", f"inline(filter(days, day -> {is_spike}))")
        .select(
            "account_rk",
            "on_date",
            *cast_totals("volume", "median_volume", "median_deviation"),
            "active_days",
        )
    )


def compute_amount_percentiles(ledger: Ledger) -> DataFrame:
    """Compute exact nearest-rank percentiles of leg amounts per currency and side (no interpolation)."""
    posting_legs = legs(ledger.postings).select(
        "account_rk", "on_date", "side", "amount"
    )
    legs_with_currency = PeriodLookup(ledger.accounts, ["currency_rk"]).join(
        posting_legs, "on_date", "inner"
    )
    percentile_ranks = {
        name: f"(n * {per_mille} + 999) div 1000"
        for name, per_mille in _PERCENTILES_PER_MILLE.items()
    }
    ranks = {"min_amount": "1", **percentile_ranks, "max_amount": "n"}
    group_columns = ["currency_rk", "side"]
    with ScratchDir(legs_with_currency.sparkSession) as scratch:
        # Ranking scans the amounts twice. Materializing them is much cheaper than repeating the join.
        amounts = scratch.store(
            legs_with_currency.select(*group_columns, "amount").filter(
                "amount IS NOT NULL"
            )
        )
        percentiles = materialize(
            values_at_ranks(amounts, group_columns, "amount", ranks)
        )
    return percentiles.withColumnRenamed("n", "legs")


def first_digit_test(ledger: Ledger, min_postings: int = 100) -> DataFrame:
    """Test the leading digits of each ledger account's debit amounts against Benford's law."""
    leading_digit = (
        "int(left(trim(LEADING '-0.' FROM try_cast(debet_amount AS string)), 1))"
    )
    count_columns = [f"starting_with_{d}" for d in _DIGITS]
    account_digit_counts = (
        ledger.postings.filter("debet_amount <> 0")
        .selectExpr("debet_account_rk AS account_rk", f"{leading_digit} AS digit")
        .groupBy("account_rk")
        .agg(
            *(
                expr(f"count_if(digit = {d}) AS {name}")
                for d, name in zip(_DIGITS, count_columns)
            )
        )
    )
    chi_square_term = expr("pow(observed - expected, 2) / expected")
    return (
        account_digit_counts.join(ledger.accounts.latest(), "account_rk")
        .groupBy(ledger_account_prefix().alias("ledger_account"))
        .agg(
            array(*map(F.sum, count_columns)).alias("counts"),
            expr(f"sum({'+'.join(count_columns)}) AS n"),
        )
        .filter(f"n >= {min_postings}")
        .selectExpr("*", "posexplode(counts) AS (place, observed)")
        .selectExpr(
            "ledger_account",
            "place + 1 AS digit",
            "observed",
            "n * log10(1 + 1 / (place + 1)) AS expected",
        )
        .withColumn(
            "chi_square",
            F.sum(chi_square_term).over(Window.partitionBy("ledger_account")),
        )
    )


def draw_monetary_unit_sample(
    ledger: Ledger, interval_rub: int = 5_000_000, first_point_rub: int = 2_500_000
) -> DataFrame:
    """Draw a systematic sample of postings at fixed intervals of the cumulative ruble debit amount.

    `hits` is the number of sampling points that fall within a posting, so a posting of at least
    `interval_rub` is always selected.
    """
    if not 0 < first_point_rub <= interval_rub:
        raise ValueError("the first sampling point must lie within the first interval")
    sort_columns = [
        "oper_date",
        "debet_account_rk",
        "credit_account_rk",
        "debet_amount_rub",
    ]
    population = (
        journal(ledger, sides=["debet"])
        .filter("debet_amount_rub > 0")
        .select(sort_columns)
    )
    running_totals = {"row_no": lit(1), "cumulative_rub": col("debet_amount_rub")}

    def count_points_up_to(amount_expr: str) -> str:
        return (
            f"(({amount_expr} + {interval_rub - first_point_rub}) div {interval_rub})"
        )

    hits_expr = f"{count_points_up_to('cumulative_rub')} - {count_points_up_to('cumulative_rub - debet_amount_rub')}"
    return (
        running(population, [], sort_columns, running_totals)
        .withColumn("hits", expr(hits_expr))
        .filter("hits > 0")
        .select("row_no", *sort_columns, *cast_totals("cumulative_rub"), "hits")
    )
