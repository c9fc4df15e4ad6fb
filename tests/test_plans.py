"""Check physical plans for scalability regressions."""

import inspect

import pytest

from tallyhouse import DayRange, Ledger
from tallyhouse.audit import queries as audit
from tallyhouse.jobs import marts
from tallyhouse.plans.form101 import Marts, build_form101
from tallyhouse.plans.turnover import turnover
from tallyhouse.reports import queries as reports
from tallyhouse.schemas import BALANCES
from tests import small_bank
from tests.support import jan, get_physical_plan, capture_write_plans

JANUARY = DayRange(jan(1), jan(31))


def find_posting_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "debet_account_rk" in line
    ]


def test_turnover_scans_postings_once_with_predicate_pushdown(spark, odd_dataset):
    df = turnover(Ledger.from_folder(spark, odd_dataset)).filter(
        "on_date = '2018-01-09'"
    )
    (scan,) = find_posting_scans(get_physical_plan(df))
    assert "EqualTo(oper_date,2018-01-09)" in scan
    assert "partial_sum" in get_physical_plan(df)


def test_report_from_detail_layer_aggregates_postings_once(spark, odd_dataset):
    ledger = Ledger.from_folder(spark, odd_dataset)
    report = build_form101(Marts.derived(ledger, jan(32)), ledger)
    report.collect()
    assert len(find_posting_scans(get_physical_plan(report))) == 1


def test_stored_mart_reads_prune_partitions(warehouse):
    small_bank.store(warehouse)
    marts.rebuild_marts(warehouse, JANUARY)
    files = build_form101(
        marts.read_marts(warehouse, [jan(32)]), warehouse.ledger()
    ).inputFiles()
    balance_days = {
        path.split("on_date=")[1][:10] for path in files if BALANCES.name in path
    }
    assert balance_days == {"2017-12-31", "2018-01-31"}


def test_balance_write_does_not_shuffle_after_exploding_dates(warehouse, monkeypatch):
    small_bank.store(warehouse)
    plans = capture_write_plans(monkeypatch, BALANCES)
    marts.rebuild_marts(warehouse, JANUARY)
    after_explode, _ = plans[-1].split("Generate explode(sequence(unix_date")
    assert "Exchange" not in after_explode
    assert len(warehouse.read(BALANCES, JANUARY).inputFiles()) == len(JANUARY)


def test_balance_windows_use_only_net_amount(warehouse, monkeypatch):
    small_bank.store(warehouse)
    plans = capture_write_plans(monkeypatch, BALANCES)
    marts.rebuild_marts(warehouse, JANUARY)
    after_union, before_union = plans[-1].split("Union")
    for column in ("debet_amount", "credit_amount"):
        assert column in before_union and column not in after_union
    report = build_form101(marts.read_marts(warehouse, [jan(32)]), warehouse.ledger())
    assert small_bank.collect_report_amounts(report) == small_bank.EXPECTED_REPORT


@pytest.mark.parametrize("module", [reports, audit])
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, odd_dataset, module
):
    for name, query in inspect.getmembers(module, inspect.isfunction):
        if query.__module__ == module.__name__ and not name.startswith("_"):
            plan = get_physical_plan(query(spark, odd_dataset))
            assert not any(
                node in plan for node in ("Python", "Cartesian", "NestedLoop")
            ), name
