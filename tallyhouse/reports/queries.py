"""Entry points for running each report against a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.days import DayRange
from tallyhouse.defaults import JANUARY, OPENING_DAY, QUARTER, REPORT_DATE
from tallyhouse.plans.form101 import Marts
from tallyhouse.plans.rates import RateRule
from tallyhouse.plans.turnover import turnover
from tallyhouse.reports import (
    activity,
    dimensions,
    estimates,
    netting,
    positions,
    runs,
    statements,
)
from tallyhouse.sources.dataset import RUN_LOG, read_table
from tallyhouse.sources.ledger import Ledger


def accounts_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts open at the end of January with currency, rate and ledger account name."""
    return dimensions.accounts_in_force(Ledger.from_folder(spark, folder), JANUARY.last)


def account_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact overlapping and redundant account versions into non-overlapping validity periods."""
    return dimensions.account_history(Ledger.from_folder(spark, folder))


def rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rates per currency and lookup rule, from the opening day to quarter end."""
    days = DayRange(OPENING_DAY, QUARTER.last)
    return dimensions.rate_calendar(Ledger.from_folder(spark, folder), days)


def turnover_interval_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily turnover for all dates, converted like balances at each day's effective rate."""
    return turnover(Ledger.from_folder(spark, folder), rule=RateRule.INTERVAL)


def average_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average, min and max balance per account for each month of the quarter."""
    return positions.average_daily_balance(Ledger.from_folder(spark, folder), QUARTER)


def currency_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return assets minus liabilities per currency for each day of January."""
    return positions.currency_position(Ledger.from_folder(spark, folder), JANUARY)


def fx_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Split January's ruble balance changes into FX revaluation and movements."""
    return positions.fx_revaluation(Ledger.from_folder(spark, folder), JANUARY)


def negative_balance_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's continuous negative-balance periods during the quarter."""
    return positions.negative_balance_spells(Ledger.from_folder(spark, folder), QUARTER)


def balance_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank accounts by ruble balance at the end of January and compute cumulative shares."""
    return positions.balance_concentration(Ledger.from_folder(spark, folder), JANUARY)


def postings_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the general journal: all postings enriched with account numbers and ruble amounts."""
    return statements.general_journal(Ledger.from_folder(spark, folder))


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return account statements with the running balance after each posting leg."""
    return statements.account_statements(Ledger.from_folder(spark, folder), OPENING_DAY)


def open_debit_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return outstanding debits on asset accounts at quarter end, by aging bucket."""
    return statements.open_debit_aging(Ledger.from_folder(spark, folder), QUARTER)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that are open at quarter end but have been inactive for 30 days."""
    return activity.dormant_accounts(Ledger.from_folder(spark, folder), QUARTER.last)


def top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten accounts by ruble turnover per ledger account and month."""
    return activity.top_accounts(Ledger.from_folder(spark, folder))


def rolling_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling 7-day, 30-day and month-to-date turnover per account."""
    return activity.rolling_turnover(Ledger.from_folder(spark, folder).postings)


def bilateral_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net monthly flow for each account pair with postings in both directions."""
    return netting.bilateral_netting(Ledger.from_folder(spark, folder).postings)


def multilateral_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Net each day's ruble postings into a small set of settlement transfers."""
    return netting.multilateral_netting(Ledger.from_folder(spark, folder))


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of active accounts per day, week and month, and overall."""
    return estimates.active_accounts(Ledger.from_folder(spark, folder).postings)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate debit amount quantiles per month, ledger account and currency."""
    return estimates.amount_quantiles(Ledger.from_folder(spark, folder))


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs that appear in at least 1 in 2,000 postings."""
    return estimates.find_frequent_routes(Ledger.from_folder(spark, folder).postings)


def log_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset's run log with row numbers starting from the latest entry."""
    return runs.newest_first(read_table(spark, folder, RUN_LOG))


def log_job_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate run counts, errors, loaded rows and durations per day and target table."""
    return runs.job_stats(read_table(spark, folder, RUN_LOG))


def log_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's streaks of consecutive failed runs and their recovery times."""
    return runs.outages(read_table(spark, folder, RUN_LOG))
