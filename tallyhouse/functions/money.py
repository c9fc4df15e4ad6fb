"""Exact decimal arithmetic for monetary amounts.

Spark reduces the scale of a decimal result whose precision would exceed 38. These helpers limit
operand precision to preserve all eight decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyhouse.schemas import MONEY, RATE, TOTAL

# Enough precision for any sum of amounts, with five digits of headroom for further arithmetic.
SUM_TYPE = "decimal(33,8)"


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def exact_sum(amount: Column | str) -> Column:
    """Sum as `SUM_TYPE` so that adding sums preserves scale. Null if there are no values."""
    return F.sum(amount).cast(SUM_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    return coalesce_zero(exact_sum(amount))


def cast_totals(*col_names: str) -> list[Column]:
    """Cast the given columns to the decimal type used for report totals."""
    return [col(name).cast(TOTAL).alias(name) for name in col_names]


def rate_or_one(rate: str) -> Column:
    """Default a null exchange rate to 1, which also covers ruble-to-ruble conversion."""
    return coalesce(rate, lit(1).cast(RATE))


def to_rubles(amount: str, rate: str) -> Column:
    """Convert an amount to rubles at `rate` (1 if null), rounding once, half away from zero."""
    amount = f"CAST({amount} AS {MONEY})"
    return expr(f"nvl2({rate}, CAST({amount} * {rate} AS {MONEY}), {amount})")


def scale_total(amount: Column, factor: Column) -> Column:
    """Multiply a sum by a rate or rate difference, rounding once to eight decimal places.

    A direct product would exceed 38 digits, so the integer and fractional parts are multiplied
    separately. They have the same sign, so rounding the fractional product also rounds the result.
    """
    fractional_part = (amount % 1).cast("decimal(8,8)")
    integer_part = (amount.cast(SUM_TYPE) - fractional_part).cast("decimal(21,0)")
    factor = factor.cast("decimal(15,8)")
    return (integer_part * factor + (fractional_part * factor).cast(MONEY)).cast(TOTAL)
