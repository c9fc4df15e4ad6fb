"""Approximate aggregations that shuffle kilobytes of mergeable sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from tallyhouse.functions.accounts import SIDES, ledger_account_prefix
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir, materialize
from tallyhouse.plans.journal import with_accounts
from tallyhouse.schemas import MONEY
from tallyhouse.sources.ledger import Ledger

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Amounts below this limit have at most 15 significant digits, all of which a double preserves.
_MAX_EXACT_DOUBLE_AMOUNT = 10**7
_PARTITIONS_PER_SUMMARY = 64


def active_accounts(postings: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count postings and estimate distinct accounts per day, week and month, and overall.

    Daily HyperLogLog sketches are merged into the longer periods. The default sketch size has a
    standard error of 0.8%.
    """
    sketches = (hll_sketch_agg(f"{side}_account_rk", log2_registers) for side in SIDES)
    daily_sketches = postings.groupBy("oper_date").agg(
        count("*").alias("postings"), hll_union(*sketches).alias("accounts")
    )
    periods = """stack(4, 'day', oper_date, 'week', trunc(oper_date, 'week'),
        'month', trunc(oper_date, 'month'), 'all', NULL) AS (grain, period)"""
    return (
        daily_sketches.selectExpr("*", periods)
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("oper_date")).alias("period_start"),
            F.sum("postings").alias("postings"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
        .drop("period")
    )


def amount_quantiles(ledger: Ledger, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p95 and p99 of debit amounts per month, ledger account and currency.

    Each result is an actual amount from the group, with a relative rank error up to `rank_error`.
    """
    group_cols = ["month_start", "ledger_account", "currency_rk"]
    debits = with_accounts(
        ledger.postings.filter("debet_amount IS NOT NULL"),
        ledger.accounts,
        ["account_number", "currency_rk"],
        ["debet"],
        "inner",
    ).select(
        trunc("oper_date", "month").alias("month_start"),
        ledger_account_prefix("debet_account_number").alias("ledger_account"),
        col("debet_currency_rk").alias("currency_rk"),
        "debet_amount",
        col("debet_amount").cast("double").alias("approximate"),
    )
    quantiles = percentile_approx(
        "approximate", list(_QUANTILES.values()), round(1 / rank_error)
    )
    estimates = materialize(
        debits.groupBy(group_cols)
        .agg(count("*").alias("postings"), quantiles.alias("quantiles"))
        .selectExpr(
            *group_cols, "postings", "posexplode(quantiles) AS (place, estimate)"
        )
    )
    is_exact = F.abs("estimate") < _MAX_EXACT_DOUBLE_AMOUNT
    amounts = estimates.filter(is_exact).withColumn(
        "amount", col("estimate").cast(MONEY)
    )
    if not estimates.filter(~is_exact).isEmpty():
        amounts = union_all(
            [
                amounts,
                _resolve_exact_amounts(estimates.filter(~is_exact), debits, group_cols),
            ]
        )
    quantile_cols = (
        expr(f"min(amount) FILTER (WHERE place = {index})").alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return amounts.groupBy(*group_cols, "postings").agg(*quantile_cols)


def _resolve_exact_amounts(
    estimates: DataFrame, debits: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Map double-precision quantile estimates back to exact decimal amounts.

    The sketch stores doubles, and many large amounts can round to the same double. Of those, keep
    the ones that reach the quantile's rank, or else the largest. Amounts below the estimate are
    only counted, so a window's size is bounded by the number of amounts that share one double.
    """
    quantile_keys = [*group_cols, "postings", "place"]
    at_most_estimate = expr("approximate <= estimate")
    amount_window = (
        f"OVER (PARTITION BY {', '.join(quantile_keys)} ORDER BY amount NULLS FIRST)"
    )
    target_rank = f"postings * array{tuple(_QUANTILES.values())}[place]"
    return (
        lookup_join(debits, estimates, group_cols, "inner", where=at_most_estimate)
        .groupBy(
            *quantile_keys,
            expr("if(approximate = estimate, debet_amount, NULL) AS amount"),
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) {amount_window} AS reached",
            f"lead(amount) {amount_window} AS next",
        )
        .filter(f"reached >= {target_rank} OR next IS NULL")
    )


def find_frequent_routes(postings: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Find routes (debit and credit account pairs) with at least 1/`inverse_support` of postings.

    Each group of input partitions builds its own frequent-items sketch and counts its postings.
    The estimates are then summed by route, so no single task merges all the sketches. Candidates
    near or above the threshold are counted in a second scan, which makes the result exact.
    """
    route_cols = ["debet_account_rk", "credit_account_rk"]
    hashed_routes = postings.select(*route_cols, xxhash64(*route_cols).alias("hash"))
    # At these sizes a sketch undercounts any route by less than 3/4 of the support threshold.
    top_k = expr(
        f"approx_top_k(hash, {2 * inverse_support}, {12 * inverse_support}) AS frequent"
    )
    with ScratchDir(postings.sparkSession) as scratch:
        summaries, total_postings = scratch.store_measured(
            hashed_routes.withColumn(
                "part", expr(f"spark_partition_id() div {_PARTITIONS_PER_SUMMARY}")
            )
            .groupBy("part")
            .agg(top_k, count("*").alias("postings")),
            expr("nvl(sum(postings), 0)"),
        )
        candidates = materialize(
            summaries.selectExpr("inline(frequent) AS (hash, estimate)")
            .groupBy("hash")
            .agg(F.sum("estimate").alias("estimate"))
            .filter(f"estimate * {4 * inverse_support} >= {total_postings}")
        )
    return (
        lookup_join(hashed_routes, candidates, ["hash"], "left_semi")
        .groupBy(route_cols)
        .agg(count("*").alias("estimated_postings"))
        .filter(f"estimated_postings * {inverse_support} >= {total_postings}")
        .withColumn("total_postings", lit(total_postings).cast("bigint"))
    )
