"""Bilateral and multilateral netting: offset payments while preserving each net position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from tallyhouse.functions.accounts import is_ruble
from tallyhouse.functions.money import cast_totals, exact_sum, sum_or_zero
from tallyhouse.operators.matching import match_fifo
from tallyhouse.plans.journal import with_accounts
from tallyhouse.plans.legs import normalise_account_pairs, legs
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.ledger import Ledger


def bilateral_netting(postings: DataFrame) -> DataFrame:
    """Net the monthly flows of account pairs that post both ways, in the low account's currency."""
    month = trunc("oper_date", "month").alias("month_start")
    flows = (
        normalise_account_pairs(postings)
        .groupBy(month, "low_account_rk", "high_account_rk")
        .agg(
            expr("count_if(debits_low) AS debet_postings"),
            expr("count_if(NOT debits_low) AS credit_postings"),
            sum_or_zero(expr("if(debits_low, low_amount, NULL)")).alias("debet_amount"),
            sum_or_zero(expr("if(debits_low, NULL, low_amount)")).alias(
                "credit_amount"
            ),
        )
    )
    return (
        flows.filter("debet_postings > 0 AND credit_postings > 0")
        .selectExpr("*", "debet_amount - credit_amount AS net_amount")
        .select(
            *flows.columns[:5],
            *cast_totals("debet_amount", "credit_amount", "net_amount"),
        )
    )


def multilateral_netting(ledger: Ledger) -> DataFrame:
    """Compute the transfers that settle each day's balanced ruble postings.

    Net debtors and creditors are matched FIFO in key order, giving fewer transfers than accounts.
    """
    balanced_postings = ledger.postings.filter("credit_amount = debet_amount")
    ruble_postings = with_accounts(
        balanced_postings, ledger.accounts, ["currency_code"], how="inner"
    ).filter(is_ruble("credit_currency_code") & is_ruble("debet_currency_code"))
    positions = (
        legs(ruble_postings)
        .groupBy("on_date", "account_rk")
        .agg(exact_sum(expr("if(side = 'debet', amount, -amount)")).alias("net"))
        .filter("net <> 0")
        .selectExpr(
            "on_date",
            "net > 0 AS is_left",
            "account_rk AS item",
            "abs(net) AS quantity",
        )
    )
    return match_fifo(positions, ["on_date"]).selectExpr(
        "on_date AS oper_date",
        "left_item AS payer_account_rk",
        "right_item AS payee_account_rk",
        f"CAST(quantity AS {TOTAL}) AS amount",
    )
