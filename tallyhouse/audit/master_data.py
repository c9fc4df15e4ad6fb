"""Validity and referential integrity checks for accounts, currencies, rates and the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse import schemas
from tallyhouse.days import DayRange
from tallyhouse.functions.accounts import debit_sign, ledger_account_key
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import VersionedTable
from tallyhouse.sources.ledger import Ledger


def find_version_issues(ledger: Ledger) -> DataFrame:
    """Return versions that are inverted or unclosed, or have an overlap or gap with the next one."""
    tables = {
        schemas.ACCOUNTS.name: ledger.accounts,
        schemas.CURRENCIES.name: ledger.currencies,
        schemas.RATES.name: ledger.rates,
        schemas.CHART_OF_ACCOUNTS.name: ledger.chart,
    }
    versions = union_all(
        table.rows.selectExpr(
            f"'{name}' AS table_name",
            f"{table.entity} AS entity_id",
            f"{table.start} AS valid_from",
            f"{table.end} AS valid_to",
        )
        for name, table in tables.items()
    )
    entity_window = "OVER (PARTITION BY table_name, entity_id ORDER BY valid_from)"
    issue_expr = """CASE
        WHEN valid_to < valid_from THEN 'inverted'
        WHEN valid_to IS NULL AND next_from IS NOT NULL THEN 'unclosed'
        WHEN valid_to >= next_from THEN 'overlap'
        WHEN datediff(next_from, valid_to) > 1 THEN 'gap'
    END AS issue"""
    return (
        versions.selectExpr("*", f"lead(valid_from) {entity_window} AS next_from")
        .selectExpr("*", issue_expr)
        .filter("issue IS NOT NULL")
    )


def find_ambiguous_account_days(ledger: Ledger, days: DayRange) -> DataFrame:
    """Return account-days where overlapping versions or rates give multiple candidate balance rows."""
    daily_rate_counts = (
        _explode_versions_by_day(ledger.rates, days)
        .groupBy("currency_rk", "on_date")
        .count()
    )
    versions = ledger.accounts.touching(days).rows.selectExpr(
        "*", "count(*) OVER (PARTITION BY account_rk) > 1 AS has_rivals"
    )
    multi_version_days = _explode_versions_by_day(
        VersionedTable(versions.filter("has_rivals"), "account_rk"), days
    )
    # Most accounts have a single version, so they only need rows for days with overlapping rates.
    is_effective = expr("on_date BETWEEN data_actual_date AND data_actual_end_date")
    single_versions = versions.filter("NOT has_rivals")
    rate_overlaps = daily_rate_counts.filter("count > 1")
    single_version_days = lookup_join(
        single_versions, rate_overlaps, ["currency_rk"], "inner", where=is_effective
    )
    return (
        union_all(
            [
                single_version_days,
                lookup_join(
                    multi_version_days, daily_rate_counts, ["currency_rk", "on_date"]
                ),
            ]
        )
        .groupBy("on_date", "account_rk")
        .agg(
            count("*").alias("version_count"),
            expr("sum(nvl(count, 1)) AS candidate_rows"),
        )
        .filter("candidate_rows > 1")
    )


def find_account_issues(ledger: Ledger) -> DataFrame:
    """Return one row per format or cross-table consistency issue in each account version."""
    versions = ledger.accounts.rows
    shared_numbers = (
        versions.groupBy("account_number")
        .agg(expr("min(account_rk) < max(account_rk) AS is_shared"))
        .filter("is_shared")
    )
    chart_accounts = ledger.chart.rows.selectExpr(
        "ledger_account", "true AS in_chart"
    ).distinct()
    currency_codes = ledger.currencies.rows.groupBy("currency_rk").agg(
        collect_set("currency_code").alias("codes")
    )
    snapshot_currencies = ledger.snapshots.rows.groupBy("account_rk").agg(
        expr("struct(min(currency_rk) AS low, max(currency_rk) AS high) AS reported")
    )
    enriched = versions.join(snapshot_currencies, "account_rk", "left")
    enriched = lookup_join(
        enriched.withColumn("ledger_account", ledger_account_key()),
        chart_accounts,
        ["ledger_account"],
    )
    enriched = lookup_join(enriched, currency_codes, ["currency_rk"])
    enriched = lookup_join(
        enriched, shared_numbers, ["account_number"], keys_from=versions
    )
    issue_predicates = {
        "bad_type": debit_sign().isNull(),
        "bad_number": ~col("account_number").rlike(r"\A[0-9]{20}\z"),
        "shared_number": col("is_shared"),
        "not_in_chart": isnull("in_chart"),
        "unknown_currency": isnull("codes"),
        "code_mismatch": expr("NOT array_contains(codes, currency_code)"),
        "no_snapshot": isnull("reported"),
        "snapshot_currency": expr(
            "reported.low <> currency_rk OR reported.high <> currency_rk"
        ),
    }
    issues = array(
        *(when(predicate, name) for name, predicate in issue_predicates.items())
    )
    return enriched.select(
        *schemas.ACCOUNTS.key, explode(issues).alias("issue")
    ).dropna()


def _explode_versions_by_day(versions: VersionedTable, days: DayRange) -> DataFrame:
    """Explode each version into one row per effective day within `days`, preserving overlaps."""
    start_date = greatest(versions.start, lit(days.first))
    end_date = least(versions.end, lit(days.last))
    effective_versions = versions.touching(days).rows.filter(start_date <= end_date)
    return effective_versions.withColumn(
        "on_date", explode(sequence(start_date, end_date))
    )
