"""Point-in-time and history views of the versioned account, currency and rate dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.days import DayRange
from tallyhouse.functions.accounts import is_ruble, ledger_account_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import in_period
from tallyhouse.plans.rates import RateRule, with_last_known_rate, with_rate
from tallyhouse.sources.ledger import Ledger

_ACCOUNT_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")


def accounts_in_force(ledger: Ledger, day: date) -> DataFrame:
    """Return accounts open on `day`, with that day's rate, ISO code and ledger account name."""
    rates = ledger.rates.covering(day).select("currency_rk", "reduced_cource")
    iso_codes = ledger.currencies.latest(day).select("currency_rk", "code_iso_char")
    ledger_account_names = ledger.chart.latest(day).select(
        "ledger_account", "ledger_account_name"
    )
    accounts = ledger.accounts.covering(day).select(
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        is_ruble().alias("is_ruble"),
        ledger_account_key().alias("ledger_account"),
    )
    enriched_accounts = lookup_join(
        lookup_join(accounts, rates, ["currency_rk"]), iso_codes, ["currency_rk"]
    )
    return lookup_join(
        enriched_accounts, ledger_account_names, ["ledger_account"]
    ).drop("ledger_account")


def account_history(ledger: Ledger) -> DataFrame:
    """Return account history as disjoint periods, merging adjacent ones with equal attributes."""
    attributes_struct = f"struct({', '.join(_ACCOUNT_ATTRIBUTES)})"
    account_window = "OVER (PARTITION BY account_rk ORDER BY valid_from)"
    continues_previous = f"valid_from = lag(valid_to) {account_window} + 1 AND {attributes_struct} = lag({attributes_struct}) {account_window}"
    return (
        ledger.accounts.periods(*_ACCOUNT_ATTRIBUTES)
        .selectExpr("*", f"{continues_previous} AS continues")
        .selectExpr("*", f"count_if(continues IS NOT TRUE) {account_window} AS run")
        .groupBy("account_rk", "run", *_ACCOUNT_ATTRIBUTES)
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .select("account_rk", "valid_from", "valid_to", *_ACCOUNT_ATTRIBUTES)
    )


def rate_calendar(ledger: Ledger, days: DayRange) -> DataFrame:
    """Return one row per currency and day, with the rate under each lookup rule (null if none)."""
    currencies = ledger.rates.rows.select("currency_rk").union(
        ledger.currencies.rows.select("currency_rk")
    )
    calendar = currencies.distinct().withColumn("on_date", days.each_day())
    for rule in RateRule:
        calendar = with_rate(calendar, ledger.rates, rule).withColumnRenamed(
            "rate", f"{rule}_rate"
        )
    return with_last_known_rate(calendar, ledger.rates).selectExpr(
        *calendar.columns,
        "rate AS carried_rate",
        "datediff(on_date, rate_since) AS carried_days",
    )


def with_currency_iso_code(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add code_iso_char from the currency's latest version starting on or before on_date."""
    iso_codes = ledger.currencies.successive("code_iso_char")
    joined_df = lookup_join(df, iso_codes, ["currency_rk"], where=in_period("on_date"))
    return joined_df.drop("valid_from", "valid_to")
