"""Transformations on postings and their legs. Each posting has a credit leg and a debit leg."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from tallyhouse.functions.accounts import SIDES

# The columns of `normalise_account_pairs` that are equal for a posting and its reversal.
ACCOUNT_PAIR_AMOUNTS = (
    "low_account_rk",
    "high_account_rk",
    "low_amount",
    "high_amount",
)


def legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into its credit and debit legs in a single scan.

    Each leg has on_date, account_rk, side, counter_account_rk and amount. The amount, in the
    account's own currency, is repeated in credit_amount or debet_amount; the other is null.
    """
    return postings.selectExpr("*", f"explode(array{SIDES}) AS side").selectExpr(
        "oper_date AS on_date",
        "if(side = 'credit', credit_account_rk, debet_account_rk) AS account_rk",
        "side",
        "if(side = 'credit', debet_account_rk, credit_account_rk) AS counter_account_rk",
        "if(side = 'credit', credit_amount, debet_amount) AS amount",
        *(
            f"if(side = '{side}', {side}_amount, NULL) AS {side}_amount"
            for side in SIDES
        ),
    )


def daily_movements(postings: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate credit_amount, debet_amount, the leg count and `measures` per account and day.

    A side without amounts is null. Legs are partially aggregated before the shuffle, and even the
    busiest account ends up with one row per day, so joins and windows by account start from this
    result to avoid skew.
    """
    return (
        legs(postings)
        .groupBy("account_rk", "on_date")
        .agg(*sum_amounts_by_side(), count("*").alias("legs"), *measures)
    )


def sum_amounts_by_side() -> list[Column]:
    return [expr(f"sum({side}_amount) AS {side}_amount") for side in SIDES]


def select_transfers(postings: DataFrame) -> DataFrame:
    """Select postings with a positive debit amount from a `payer` to a different `payee`."""
    return postings.filter(
        "debet_account_rk <> credit_account_rk AND debet_amount > 0"
    ).selectExpr(
        "oper_date",
        "debet_account_rk AS payer",
        "credit_account_rk AS payee",
        "debet_amount",
    )


def normalise_account_pairs(postings: DataFrame) -> DataFrame:
    """Return postings between two different accounts, with each pair in canonical order.

    low_account_rk and high_account_rk are the smaller and larger key, low_amount and high_amount
    are their legs' amounts, and debits_low is true when the low account is debited.
    """
    return (
        postings.filter("debet_account_rk <> credit_account_rk")
        .selectExpr("*", "debet_account_rk < credit_account_rk AS debits_low")
        .selectExpr(
            "* EXCEPT (credit_account_rk, debet_account_rk, credit_amount, debet_amount)",
            "least(debet_account_rk, credit_account_rk) AS low_account_rk",
            "greatest(debet_account_rk, credit_account_rk) AS high_account_rk",
            "if(debits_low, debet_amount, credit_amount) AS low_amount",
            "if(debits_low, credit_amount, debet_amount) AS high_amount",
        )
    )
