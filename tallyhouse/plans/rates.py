"""Exchange rate lookups by currency and date."""

from __future__ import annotations

from dataclasses import replace
from enum import StrEnum

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import VersionedTable, in_period


class RateRule(StrEnum):
    """Rate lookup rules, whose results differ after the first day of a rate's validity interval.

    START, used for turnover and opening balances, takes the rate that starts on that exact day.
    INTERVAL, used for daily balances, takes the rate whose interval covers the day.
    """

    START = "start"
    INTERVAL = "interval"


def with_rate(
    df: DataFrame,
    rates: VersionedTable,
    rule: RateRule,
    date_col: str = "on_date",
    currency_col: str = "currency_rk",
) -> DataFrame:
    """Add `rate` in rubles per unit, or null if none matches. No rows are dropped or duplicated."""
    column_mapping = {"currency_rk": currency_col, "reduced_cource": "rate"}
    if RateRule(rule) is RateRule.START:
        starting_rates = rates.rows.selectExpr(
            f"{rates.start} AS {date_col}", *column_mapping
        )
        return lookup_join(
            df,
            starting_rates.withColumnsRenamed(column_mapping),
            [currency_col, date_col],
        )
    periods = rates.periods("reduced_cource").withColumnsRenamed(column_mapping)
    return _join_rate_periods(df, rates, periods, date_col, currency_col)


def with_last_known_rate(df: DataFrame, rates: VersionedTable) -> DataFrame:
    """Add the latest non-null `rate` as of on_date, even if expired, and its start, `rate_since`."""
    non_null_rates = replace(
        rates, rows=rates.rows.filter("reduced_cource IS NOT NULL")
    )
    periods = non_null_rates.successive(
        "reduced_cource AS rate", f"{rates.start} AS rate_since"
    )
    return _join_rate_periods(df, rates, periods, "on_date", "currency_rk")


def _join_rate_periods(
    df: DataFrame,
    rates: VersionedTable,
    periods: DataFrame,
    date_col: str,
    currency_col: str,
) -> DataFrame:
    """Range join on currency and date bin, so each row is compared with about a week of rates.

    A currency's periods are disjoint, so binning adds at most 3,200 rows per currency.
    """
    explode_bins = (
        f"explode(sequence({_block('valid_from')}, {_block('valid_to')})) AS _block"
    )
    binned_df = df.selectExpr("*", f"{_block(date_col)} AS _block")
    binned_periods = periods.selectExpr("*", explode_bins)
    join_keys = [currency_col, "_block"]
    joined_df = lookup_join(
        binned_df,
        binned_periods,
        join_keys,
        where=in_period(date_col),
        sized_like=rates.rows,
    )
    return joined_df.drop("_block", "valid_from", "valid_to")


def _block(date_col: str) -> str:
    """Return SQL for a date's eight-day bin. Dates are clamped so open-ended rates span few bins."""
    return f"unix_date(least(greatest({date_col}, DATE '1990-01-01'), DATE '2060-01-01')) div 8"
