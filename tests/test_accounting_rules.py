"""Tests for the accounting rules, using a dataset small enough to verify by hand."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import DayRange, Ledger
from tallyhouse.plans.balances import opening_balances, roll_forward
from tallyhouse.plans.form101 import Marts, build_form101
from tallyhouse.plans.rates import RateRule
from tallyhouse.plans.turnover import turnover
from tallyhouse.schemas import ACCOUNTS, BALANCES, POSTINGS, RATES, SNAPSHOTS
from tests.small_bank import EXPECTED_REPORT, TABLES, collect_report_amounts
from tests.support import make_df, jan, make_ledger, rows_of

JANUARY = DayRange(jan(1), jan(31))


def balances(spark, account_rk, overrides=None) -> dict:
    """Return an account's (balance, ruble balance), keyed by day of January."""
    ledger = make_ledger(spark, TABLES | (overrides or {}))
    balances_df = roll_forward(
        opening_balances(ledger, jan(0)), turnover(ledger), ledger, JANUARY
    )
    return {
        row.on_date.day: row[2:]
        for row in balances_df.collect()
        if row.account_rk == account_rk
    }


def report(spark, overrides=None, **options):
    ledger = make_ledger(spark, TABLES | (overrides or {}))
    return build_form101(Marts.derived(ledger, jan(32)), ledger, **options)


def with_first_account_versions(*versions) -> dict:
    account_number = TABLES[ACCOUNTS][0][3]
    rows = [
        (jan(start), jan(end), 1, account_number, char_type, 34, "643")
        for start, end, char_type in versions
    ]
    return {ACCOUNTS: rows + TABLES[ACCOUNTS][1:]}


def test_turnover_is_sparse_and_uses_only_rates_starting_on_posting_date(spark):
    assert sorted(rows_of(turnover(make_ledger(spark, TABLES), JANUARY))) == [
        (jan(9), 1, 114, 114, 100, 100),
        (jan(9), 2, 100, 100, None, None),
        (jan(9), 3, None, None, 2, 2),
        (jan(10), 1, None, None, 7, 7),
        (jan(10), 2, None, None, 58, 58),
        (jan(10), 3, 1, 58, None, None),
    ]


def test_turnover_with_interval_rule_uses_effective_rate(spark):
    turnover_df = turnover(make_ledger(spark, TABLES), rule=RateRule.INTERVAL)
    assert (jan(9), 3, None, None, 2, 114) in rows_of(turnover_df)


def test_daily_sum_is_rounded_once_half_away_from_zero(spark):
    smallest_amount = Decimal("0.00000001")
    overrides = {
        POSTINGS: [(jan(9), 3, 3, smallest_amount, -smallest_amount)] * 3,
        RATES: [(jan(9), None, 35, "0.5", None)],
    }
    (row,) = turnover(make_ledger(spark, TABLES | overrides)).collect()
    assert (row.credit_amount_rub, row.debet_amount_rub) == (
        2 * smallest_amount,
        -2 * smallest_amount,
    )


def test_balances_are_forward_filled_and_revalued_daily(spark):
    expected = {day: (10, 570) if day < 9 else (11, 638) for day in range(1, 32)} | {
        9: (12, 684)
    }
    assert balances(spark, 3) == expected


def test_balance_revaluation_ignores_rates_with_null_end_date(spark):
    overrides = {RATES: [TABLES[RATES][0], (jan(10), None, 35, 58, "840")]}
    assert balances(spark, 3, overrides)[10] == (11, 11)


def test_account_opened_after_range_start_has_no_balances(spark):
    assert balances(spark, 1, with_first_account_versions((2, 31, "А"))) == {}


def test_balances_stop_at_first_gap_in_account_versions(spark):
    assert sorted(
        balances(spark, 1, with_first_account_versions((1, 3, "А"), (5, 31, "А")))
    ) == [1, 2, 3]


def test_unknown_account_type_nulls_balance_then_restarts_from_zero(spark):
    latin_a = "A"
    actual = balances(
        spark, 1, with_first_account_versions((1, 31, "А"), (5, 9, latin_a))
    )
    assert [actual[day][0] for day in (4, 5, 9, 10, 31)] == [1000, None, None, 7, 7]


def test_incremental_roll_forward_matches_full_run(spark, odd_dataset):
    ledger = Ledger.from_folder(spark, odd_dataset)
    days = DayRange(jan(1), jan(61))
    previous_df = opening_balances(ledger, days.eve)
    full_rows = rows_of(roll_forward(previous_df, turnover(ledger), ledger, days))
    incremental_rows = Counter()
    for batch in days.split(30):
        incremental_rows += rows_of(
            roll_forward(previous_df, turnover(ledger, batch), ledger, batch)
        )
        previous_df = make_df(
            spark, BALANCES, [row for row in incremental_rows if row[0] == batch.last]
        )
    assert incremental_rows == full_rows


def test_report_matches_hand_computed_values(spark):
    report_df = report(spark)
    assert collect_report_amounts(report_df) == EXPECTED_REPORT
    reserved_columns = [name for name in report_df.columns if name.startswith("r_")]
    assert set(
        rows_of(report_df.select("from_date", "to_date", "chapter", *reserved_columns))
    ) == {(jan(1), jan(31), "А", *[None] * 11)}


def test_account_without_closing_balance_contributes_only_turnover(spark):
    account_1, account_2, account_3 = TABLES[ACCOUNTS]
    closed_account = (jan(1), jan(20), *account_2[2:])
    amounts = collect_report_amounts(
        report(spark, {ACCOUNTS: [account_1, closed_account, account_3]})
    )["30111", "П"]
    assert amounts[2::3] == [None, 58, 100, None]


def test_extra_snapshots_and_account_versions_do_not_cause_join_fanout(spark):
    snapshots = {
        SNAPSHOTS: [*TABLES[SNAPSHOTS], (jan(-30), 1, 34, 5), (jan(15), 1, 34, 6)]
    }
    assert (
        collect_report_amounts(
            report(
                spark,
                snapshots | with_first_account_versions((1, 20, "А"), (16, 31, "А")),
            )
        )
        == EXPECTED_REPORT
    )


def test_ruble_codes_are_configurable(spark):
    assert collect_report_amounts(report(spark, ruble_codes=["643"]))["30111", "П"][
        :3
    ] == [None, 500, 500]


@pytest.mark.parametrize(
    "report_date, first, last",
    [
        (date(2018, 2, 15), date(2018, 1, 15), date(2018, 2, 14)),
        (date(2018, 1, 1), date(2017, 12, 1), date(2017, 12, 31)),
        (date(2018, 3, 31), date(2018, 2, 28), date(2018, 3, 30)),
    ],
)
def test_reporting_period_is_month_before_report_date(report_date, first, last):
    assert DayRange.month_before(report_date) == DayRange(first, last)


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        DayRange(jan(2), jan(1))
