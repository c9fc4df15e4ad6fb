"""Entry points for running the audit checks and screens on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audit import extracts, master_data, reconciliation, screens
from tallyhouse.defaults import JANUARY, MONTHLY_REPORT_DATES, REPORT_DATE
from tallyhouse.operators import constraints
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.form101 import Marts
from tallyhouse.schemas import DETAIL_TABLES
from tallyhouse.sources.dataset import table_path, read_pending_lines
from tallyhouse.sources.extracts import ACCOUNTS, POSTINGS, SNAPSHOTS
from tallyhouse.sources.ledger import Ledger


def extract_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys within each pending extract."""
    return extracts.find_duplicate_keys(read_pending_lines(spark, folder))


def extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the large pending extracts (snapshots, postings and accounts)."""
    return extracts.profile_columns(
        read_pending_lines(spark, folder), [SNAPSHOTS, POSTINGS, ACCOUNTS]
    )


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count unique key violations in each detail table that has a key."""
    return _run_detail_table_check(spark, folder, constraints.check_unique_key)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column of the detail tables."""
    return _run_detail_table_check(spark, folder, constraints.check_not_null)


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Count values that do not fit the declared length or type of each detail table column."""
    return _run_detail_table_check(spark, folder, constraints.check_domain)


def version_gaps_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps, overlaps and invalid date ranges in the four versioned tables."""
    return master_data.find_version_issues(Ledger.from_folder(spark, folder))


def balance_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find January account-days with more than one effective account version or exchange rate."""
    return master_data.find_ambiguous_account_days(
        Ledger.from_folder(spark, folder), JANUARY
    )


def account_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate account versions against the chart of accounts, currencies and snapshots."""
    return master_data.find_account_issues(Ledger.from_folder(spark, folder))


def double_entry_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the turnover mart's ruble debits and credits for each day of January."""
    return reconciliation.reconcile_double_entry_by_day(
        Ledger.from_folder(spark, folder), JANUARY
    )


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile balance changes between consecutive snapshots against the postings."""
    return reconciliation.reconcile_snapshots(Ledger.from_folder(spark, folder))


def form101_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the opening-to-closing residual of each line in January's Form 101."""
    ledger = Ledger.from_folder(spark, folder)
    residuals = reconciliation.compute_form101_residuals(
        Marts.derived(ledger, REPORT_DATE), ledger
    )
    return residuals.drop("to_date")


def form101_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile February and March Form 101 opening balances with the prior month's closing."""
    ledger = Ledger.from_folder(spark, folder)
    return reconciliation.reconcile_form101_continuity(
        Marts.derived(ledger, *MONTHLY_REPORT_DATES), ledger
    )


def missing_rate_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report January's foreign-currency turnover whose missing exchange rate defaulted to 1."""
    return reconciliation.compute_missing_rate_exposure(
        Ledger.from_folder(spark, folder), JANUARY
    )


def turnover_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which an account's turnover is far above its median."""
    return screens.detect_turnover_spikes(Ledger.from_folder(spark, folder).postings)


def amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of posting amounts per currency and side."""
    return screens.compute_amount_percentiles(Ledger.from_folder(spark, folder))


def first_digit_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test the leading digits of each ledger account's debits against Benford's law."""
    return screens.first_digit_test(Ledger.from_folder(spark, folder))


def monetary_unit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a monetary unit sample of postings, with one sampling point per 5 million rubles debited."""
    return screens.draw_monetary_unit_sample(Ledger.from_folder(spark, folder))


def _run_detail_table_check(
    spark: SparkSession, folder: str, check: constraints.Check
) -> DataFrame:
    """Check each detail table using its Parquet types, which may be wider than the warehouse's."""
    tables = {
        spec: spark.read.parquet(table_path(folder, spec)) for spec in DETAIL_TABLES
    }
    return union_all(check(df, spec) for spec, df in tables.items())
