"""Test upsert rules and table constraint checks against hand-computed expected rows."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.audit import queries as audit
from tallyhouse.jobs import queries
from tallyhouse.schemas import (
    ACCOUNTS,
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    DETAIL_TABLES,
    RATES,
    SNAPSHOTS,
)
from tallyhouse.sources.dataset import BYTE_LINES, TEXT_LINES
from tests.support import jan, rows_of, write_dataset

STORED_ACCOUNTS = [(jan(1), jan(31), n, "30102", "А", 34, "643") for n in (1, 2)]
ACCOUNT_LINES = [
    "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;"
    "CURRENCY_CODE",
    "2018-1-1;2018-12-31;01;00777 ;П;35;008",
    "2018-01-05;2018-01-06;1;first;А;1;001",
    "2018-01-05;2018-01-07;1;second;a;2;002",
]


def write_load_dataset(folder, tables) -> str:
    empty_tables = dict.fromkeys((*DETAIL_TABLES, TEXT_LINES, BYTE_LINES), [])
    return write_dataset(folder, empty_tables | tables)


def write_delivery_dataset(folder, spec, existing_rows, lines) -> str:
    landing_table = TEXT_LINES if spec in (SNAPSHOTS, ACCOUNTS) else BYTE_LINES
    rows = [(1, spec.name, 1, line_no, line) for line_no, line in enumerate(lines, 1)]
    return write_load_dataset(folder, {spec: existing_rows, landing_table: rows})


def test_snapshot_upsert_updates_only_balance(spark, tmp_path):
    lines = ["ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", "01.01.2018;1;35;"]
    folder = write_delivery_dataset(tmp_path, SNAPSHOTS, [(jan(1), 1, 34, 5)], lines)
    assert queries.load_balances(spark, folder).collect() == [(jan(1), 1, 34, None)]


def test_account_upsert_updates_all_but_end_date(spark, tmp_path):
    folder = write_delivery_dataset(tmp_path, ACCOUNTS, STORED_ACCOUNTS, ACCOUNT_LINES)
    assert sorted(queries.load_accounts(spark, folder).collect()) == [
        (jan(1), jan(31), 1, "00777 ", "П", 35, "008"),
        (jan(1), jan(31), 2, "30102", "А", 34, "643"),
        (jan(5), jan(6), 1, "second", "a", 2, "002"),
    ]


def test_change_feed_reports_net_changes_per_column(spark, tmp_path):
    update_and_revert = [
        "2018-01-01;2018-01-02;2;x;П;1;1",
        "2018-01-01;2018-01-02;2;30102;А;34;643",
    ]
    folder = write_delivery_dataset(
        tmp_path, ACCOUNTS, STORED_ACCOUNTS, ACCOUNT_LINES + update_and_revert
    )
    assert sorted(queries.account_change_feed(spark, folder).collect()) == [
        (1, jan(1), "account_number", "update", "30102", "00777 "),
        (1, jan(1), "char_type", "update", "А", "П"),
        (1, jan(1), "currency_code", "update", "643", "008"),
        (1, jan(1), "currency_rk", "update", "34", "35"),
        (1, jan(5), "account_number", "insert", None, "second"),
        (1, jan(5), "char_type", "insert", None, "a"),
        (1, jan(5), "currency_code", "insert", None, "002"),
        (1, jan(5), "currency_rk", "insert", None, "2"),
        (1, jan(5), "data_actual_end_date", "insert", None, "2018-01-06"),
    ]


def test_currency_upsert_overwrites_codes_including_nulls_and_preserves_end_date(
    spark, tmp_path
):
    existing_rows = [(1, jan(1), None, "840", "USD"), (2, jan(1), jan(9), "978", "EUR")]
    lines = [
        b"CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR",
        b"1;2018-01-01;2018-01-20;0085;\x81",
        b"2;2018-01-01;;;\x98\x9d eu",
        b"3;2018-01-01;2018-01-02;001;AAA",
        b"3;2018-01-01;2018-01-03;002;BBB",
    ]
    actual = queries.load_currencies(
        spark, write_delivery_dataset(tmp_path, CURRENCIES, existing_rows, lines)
    )
    assert sorted(actual.collect()) == [
        (1, jan(1), None, "008", None),
        (2, jan(1), jan(9), None, "\N{SMALL TILDE} e"),
        (3, jan(1), jan(2), "002", "BBB"),
    ]


def test_rate_upsert_overwrites_values_including_nulls_and_preserves_end_date(
    spark, tmp_path
):
    existing_rows = [(jan(1), None, 1, 57, "840"), (jan(2), jan(9), 1, 58, "840")]
    lines = [
        b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM",
        b"2018-01-01;2018-01-20;1;0.123456785;",
        b"2018-01-02;;1;;008",
        b"2018-01-03;2018-01-04;1;1;001",
        b"2018-01-03;2018-01-05;1;2;002",
    ]
    actual = queries.load_rates(
        spark, write_delivery_dataset(tmp_path, RATES, existing_rows, lines)
    )
    assert sorted(actual.collect()) == [
        (jan(1), None, 1, Decimal("0.12345679"), None),
        (jan(2), jan(9), 1, None, "008"),
        (jan(3), jan(4), 1, 2, "002"),
    ]


def test_chart_upsert_updates_only_columns_present_in_source(spark, tmp_path):
    flags = (1, 2, 3, 4, 5, 6, 7, "30111")
    terms = (8, *"abcdefg")
    existing_values = (
        "A",
        "old",
        1,
        "old",
        "old",
        301,
        "old",
        30102,
        "old",
        "А",
        *flags,
        jan(1),
        jan(9),
    )
    lines = [
        b"CHAPTER;CHAPTER_NAME;SECTION_NUMBER;SECTION_NAME;SUBSECTION_NAME;LEDGER1_ACCOUNT;"
        b"LEDGER1_ACCOUNT_NAME;LEDGER_ACCOUNT;LEDGER_ACCOUNT_NAME;CHARACTERISTIC;"
        b"START_DATE;END_DATE",
        b'B;one ;2;"t;""wo";;302;three;30102;four;P;2018-01-01;2018-02-30',
        b";;;;;;;30103;;;2018-01-01;2050-12-31",
    ]
    actual = queries.load_chart(
        spark,
        write_delivery_dataset(
            tmp_path, CHART_OF_ACCOUNTS, [(*existing_values, *terms)], lines
        ),
    )
    updated_values = ("B", "one ", 2, 't;"wo', None, 302, "three", 30102, "four", "P")
    inserted_row = (
        *[None] * 7,
        30103,
        *[None] * 10,
        jan(1),
        date(2050, 12, 31),
        *[None] * 8,
    )
    assert rows_of(actual) == Counter(
        [(*updated_values, *flags, jan(1), None, *terms), inserted_row]
    )


@pytest.mark.parametrize("published", [2, 3, 4])
def test_postings_are_overwritten_by_latest_valid_delivery(spark, tmp_path, published):
    header = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT"
    lines = [
        (delivery_no, schemas.POSTINGS.name, 1, line_no, line)
        for delivery_no in range(1, 5)
        for day in [delivery_no if delivery_no <= published else 32]
        for line_no, line in enumerate([header, *[f"{day}-1-2018;1;2;5;5"] * 2], 1)
    ]
    folder = write_load_dataset(
        tmp_path, {schemas.POSTINGS: [(jan(9), 1, 2, 7, 7)], TEXT_LINES: lines}
    )
    assert (
        queries.load_postings(spark, folder).collect()
        == [(jan(published), 1, 2, 5, 5)] * 2
    )


def test_delivery_fails_when_all_lines_are_in_wrong_landing_table(spark, tmp_path):
    folder = write_load_dataset(
        tmp_path, {TEXT_LINES: [(7, CURRENCIES.name, 1, 1, "CURRENCY_RK")]}
    )
    steps = queries.load_all(spark, folder).select("delivery_no", "status")
    assert rows_of(steps) == {(7, "error"): 1, (7, "skipped"): 5}


def test_table_checks_report_injected_violations(spark, tmp_path):
    # Build synthetic invalid tables using wider types than the warehouse schema.
    columns = (
        ("on_date", "string"),
        ("account_rk", "decimal(30,0)"),
        ("currency_rk", "int"),
    )
    widened_fields = [
        schemas.Field(*column) for column in (*columns, ("balance_out", "double"))
    ]
    snapshots = [("2018-02-30", 10**20, 1, 1e15), ("2018-01-01", None, 1, 1.0)]
    accounts = [STORED_ACCOUNTS[0], (*STORED_ACCOUNTS[0][:-1], "6430")]
    tables = {
        replace(SNAPSHOTS, fields=tuple(widened_fields)): snapshots,
        ACCOUNTS: accounts,
    }
    folder = write_load_dataset(tmp_path, tables)

    checks = audit.check_unique_key, audit.check_not_null, audit.check_domain
    failed_checks = (
        row
        for check in checks
        for row in check(spark, folder).collect()
        if row.violations
    )
    assert sorted((*row[:3], row.violations) for row in failed_checks) == [
        ("ft_balance_f", "domain", "account_rk", 1),
        ("ft_balance_f", "domain", "balance_out", 1),
        ("ft_balance_f", "domain", "on_date", 1),
        ("ft_balance_f", "not_null", "account_rk", 1),
        ("md_account_d", "domain", "currency_code", 1),
        ("md_account_d", "unique_key", "account_rk, data_actual_date", 1),
    ]
