"""Reconciliations of the ledger, marts and Form 101, with discrepancies broken down by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, lag, struct

from tallyhouse.days import DayRange
from tallyhouse.functions.accounts import debit_sign, is_ruble
from tallyhouse.functions.money import (
    SUM_TYPE,
    cast_totals,
    exact_sum,
    coalesce_zero,
    scale_total,
    sum_or_zero,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import in_period
from tallyhouse.plans.form101 import (
    REPORT_LINE_KEY,
    Marts,
    compute_account_measures,
    in_chart,
)
from tallyhouse.plans.legs import daily_movements
from tallyhouse.plans.rates import with_last_known_rate
from tallyhouse.plans.turnover import (
    filter_postings_by_date,
    convert_movements_to_rubles,
    with_snapshot_currency,
)
from tallyhouse.sources.ledger import Ledger

_RESIDUAL_KINDS = {
    "residual_no_balance": "NOT has_balances",
    "residual_ruble": "has_balances AND is_ruble",
    "residual_foreign": "has_balances AND NOT is_ruble",
    "residual_total": "true",
}


def reconcile_double_entry_by_day(ledger: Ledger, days: DayRange) -> DataFrame:
    """Compute the turnover mart's daily ruble debits minus credits, with dropped and null leg counts."""
    postings = filter_postings_by_date(ledger, days)
    movements = daily_movements(postings, expr("count_if(amount IS NULL) AS null_legs"))
    posting_markers = postings.selectExpr("oper_date AS on_date", "1 AS posting")
    calendar = postings.sparkSession.range(1).select(days.each_day().alias("on_date"))
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("on_date")
    return (
        union_all(
            [calendar, posting_markers, convert_movements_to_rubles(movements, ledger)]
        )
        .groupBy("on_date")
        .agg(
            count("posting").alias("postings"),
            expr("2 * count(posting) - nvl(sum(legs), 0) AS dropped_legs"),
            coalesce_zero(F.sum("null_legs")).alias("null_legs"),
            count("account_rk").alias("accounts"),
            sum_or_zero("debet_amount_rub").alias("debet_rub"),
            sum_or_zero("credit_amount_rub").alias("credit_rub"),
        )
        .selectExpr("*", "debet_rub - credit_rub AS imbalance_rub")
        .withColumn(
            "cumulative_imbalance_rub", F.sum("imbalance_rub").over(cumulative_window)
        )
        .select(
            "on_date",
            "postings",
            "dropped_legs",
            "null_legs",
            "accounts",
            *cast_totals(
                "debet_rub", "credit_rub", "imbalance_rub", "cumulative_imbalance_rub"
            ),
        )
    )


def reconcile_snapshots(ledger: Ledger) -> DataFrame:
    """Compare each snapshot with the account's previous one plus the postings in between."""
    snapshots = ledger.snapshots.rows.selectExpr(
        "account_rk",
        "on_date",
        "balance_out AS reported_balance",
        "true AS is_snapshot",
    )
    net_movements = daily_movements(ledger.postings).selectExpr(
        "account_rk",
        "on_date",
        "nvl(debet_amount, 0) - nvl(credit_amount, 0) AS net_debit",
    )
    account_window = Window.partitionBy("account_rk").orderBy(
        "on_date", asc_nulls_first("is_snapshot")
    )
    previous_snapshot = lag(struct("on_date", "reported_balance", "debited")).over(
        account_window
    )
    intervals = (
        union_all([snapshots, net_movements])
        .withColumn(
            "debited",
            coalesce_zero(F.sum("net_debit").over(account_window)).cast(SUM_TYPE),
        )
        .filter("is_snapshot")
        .withColumn("before", previous_snapshot)
        .filter("before IS NOT NULL")
    )
    account_types = ledger.accounts.periods("char_type").withColumnRenamed(
        "account_rk", "typed_rk"
    )
    balance_change = debit_sign() * expr("debited - before.debited")
    return (
        intervals.join(
            account_types, expr("account_rk = typed_rk") & in_period("on_date"), "left"
        )
        .withColumn(
            "expected_balance",
            coalesce_zero("before.reported_balance") + balance_change,
        )
        .selectExpr("*", "reported_balance - expected_balance AS difference")
        .select(
            "account_rk",
            "on_date",
            col("before.on_date").alias("previous_date"),
            *cast_totals("expected_balance"),
            "reported_balance",
            *cast_totals("difference"),
            expr(
                "nvl2(difference, if(difference = 0, 'match', 'break'), 'unknown') AS status"
            ),
        )
    )


def compute_form101_residuals(marts: Marts, ledger: Ledger) -> DataFrame:
    """Compute each report line's residual (closing - opening - net turnover) by account category.

    Accounts missing either balance contribute only turnover; foreign-currency accounts are
    revalued daily.
    """
    net_debit = expr("nvl(turn_deb_rub, 0) - nvl(turn_cre_rub, 0)")
    balance_change = expr("nvl(balance_out_rub, 0) - nvl(balance_in_rub, 0)")
    residual_aggs = (
        sum_or_zero(expr(f"if({predicate}, residual, NULL)")).alias(name)
        for name, predicate in _RESIDUAL_KINDS.items()
    )
    report_lines = (
        compute_account_measures(marts, ledger)
        .withColumn("sign", debit_sign("characteristic"))
        .filter("sign IS NOT NULL")
        .withColumn("residual", balance_change - col("sign") * net_debit)
        .groupBy("to_date", *REPORT_LINE_KEY)
        .agg(*residual_aggs, expr("count_if(residual <> 0) AS accounts_off"))
    )
    return in_chart(report_lines, marts, ledger).select(
        "to_date", *REPORT_LINE_KEY, *cast_totals(*_RESIDUAL_KINDS), "accounts_off"
    )


def reconcile_form101_continuity(marts: Marts, ledger: Ledger) -> DataFrame:
    """Reconcile each report line's closing balance with the next period's opening, by cause.

    An account contributes to a line only if it has both opening and closing balances for the
    period. Between periods it may move to another line, leave the report or enter it; each change
    is valued at the account's balance on the period boundary.
    """
    boundary_dates = [
        period.first for period in marts.periods if period.eve in marts.period_ends
    ]
    unpivot_expr = """stack(2, to_date + 1, true, balance_out_rub,
        add_months(to_date + 1, -1), false, balance_in_rub) AS (from_date, closes, amount)"""
    boundary_window = "OVER (PARTITION BY account_rk, from_date)"
    line_key = f"struct({', '.join(REPORT_LINE_KEY)})"
    cause_predicates = {
        "previous_closing": "closes",
        "moved_out": "closes AND before <> after",
        "dropped": "closes AND after IS NULL",
        "moved_in": "NOT closes AND before <> after",
        "entered": "NOT closes AND before IS NULL",
        "opening": "NOT closes",
    }
    return (
        in_chart(compute_account_measures(marts, ledger), marts, ledger)
        .selectExpr("account_rk", *REPORT_LINE_KEY, "has_balances", unpivot_expr)
        .filter(col("from_date").isin(boundary_dates))
        .selectExpr(
            "*",
            f"max(if(has_balances AND closes, {line_key}, NULL)) {boundary_window} AS before",
            f"max(if(has_balances AND NOT closes, {line_key}, NULL)) {boundary_window} AS after",
        )
        .groupBy("from_date", *REPORT_LINE_KEY)
        .agg(
            *(
                sum_or_zero(expr(f"if({predicate}, amount, NULL)")).alias(name)
                for name, predicate in cause_predicates.items()
            )
        )
        .select("from_date", *REPORT_LINE_KEY, *cast_totals(*cause_predicates))
    )


def compute_missing_rate_exposure(ledger: Ledger, days: DayRange) -> DataFrame:
    """Compute foreign-currency turnover that the mart converts at 1 because no rate starts that day.

    `misstated_rub` is the amount that converting at the last known rate would have added.
    """
    movements = with_snapshot_currency(
        daily_movements(filter_postings_by_date(ledger, days)), ledger
    )
    gross_amount = exact_sum(expr("nvl(credit_amount, 0) + nvl(debet_amount, 0)"))
    daily_turnover = (
        movements.filter("currency_rk IS NOT NULL")
        .groupBy("on_date", "currency_rk")
        .agg(count("*").alias("accounts"), gross_amount.alias("gross_amount"))
    )
    ruble_keys = ledger.currencies.rows.filter(is_ruble()).select("currency_rk")
    foreign_turnover = lookup_join(
        daily_turnover, ruble_keys, ["currency_rk"], "left_anti"
    )
    return (
        with_last_known_rate(foreign_turnover, ledger.rates)
        .filter("rate_since IS DISTINCT FROM on_date")
        .select(
            "on_date",
            "currency_rk",
            "accounts",
            *cast_totals("gross_amount"),
            col("rate").alias("last_rate"),
            scale_total(col("gross_amount"), col("rate") - 1).alias("misstated_rub"),
        )
    )
