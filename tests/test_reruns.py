"""Reruns and out-of-order runs must never leave stale or partial data marked as complete."""

from datetime import date

import pytest

from tallyhouse import DayRange
from tallyhouse.jobs import marts
from tallyhouse.jobs.close import close_books
from tallyhouse.jobs.progress import IncompleteMart
from tallyhouse.schemas import ACCOUNTS, BALANCES, LOG, POSTINGS, REPORT, TURNOVER
from tests import small_bank
from tests.support import make_df, jan, rows_of

JANUARY = DayRange(jan(1), jan(31))
FEBRUARY = DayRange(jan(32), jan(59))
LATE_DEBIT = [(jan(15), 99, 1, 500, 500)]


@pytest.fixture
def books(spark, warehouse):
    open_accounts = [
        (start, jan(99), *rest) for start, _, *rest in small_bank.TABLES[ACCOUNTS]
    ]
    tables = small_bank.TABLES | {ACCOUNTS: open_accounts}
    warehouse.create(
        {spec: make_df(spark, spec, rows) for spec, rows in tables.items()}
    )
    return warehouse


def balance(warehouse, day: date):
    return warehouse.read(BALANCES, [day]).filter("account_rk = 1").first().balance_out


def errors(warehouse) -> list[tuple[str, str]]:
    errors_df = warehouse.read(LOG).filter("status = 'error'").orderBy("log_id")
    return [
        (entry.table_name, entry.message.split(";")[0]) for entry in errors_df.collect()
    ]


def test_backfill_after_turnover_rerun_matches_full_rebuild(spark, books):
    marts.rebuild_marts(books, JANUARY)
    books.table(POSTINGS).append(make_df(spark, POSTINGS, LATE_DEBIT))
    marts.fill_turnover(books, DayRange.single(jan(15)))
    assert marts.get_balance_watermark(books) == jan(14)
    with pytest.raises(IncompleteMart):
        marts.fill_form101(books, [jan(32)])
    assert books.read(REPORT).isEmpty()
    message = "IncompleteMart: the balances of 2018-01-31 are not complete"
    assert errors(books) == [(REPORT.full_name, message)]

    marts.backfill_balances(books, JANUARY)
    backfilled_rows = rows_of(books.read(BALANCES))
    assert balance(books, jan(31)) == 1493
    marts.rebuild_marts(books, JANUARY)
    assert rows_of(books.read(BALANCES)) == backfilled_rows


def test_balance_watermark_stops_at_missing_turnover(books):
    marts.seed_balances(books, jan(0))
    for days in (DayRange(jan(1), jan(8)), DayRange(jan(10), jan(31))):
        marts.fill_turnover(books, days)
    marts.fill_balances(books, JANUARY)
    assert marts.get_balance_watermark(books) == jan(8)
    with pytest.raises(IncompleteMart, match="turnover of 2018-01-09"):
        marts.backfill_balances(books, JANUARY)
    with pytest.raises(ValueError, match="seeded, not filled"):
        marts.fill_balances(books, DayRange(jan(0), jan(1)))

    marts.reset_mart(books, TURNOVER.name)
    assert marts.get_balance_watermark(books) == jan(0)
    books.table(BALANCES).truncate()
    assert marts.get_balance_watermark(books) is None


def test_rerunning_month_end_close_also_corrects_next_month(spark, books, monkeypatch):
    for report_date in (FEBRUARY.first, date(2018, 3, 1)):
        close_books(books, report_date)
    books.table(POSTINGS).append(make_df(spark, POSTINGS, LATE_DEBIT))

    def simulate_failure(warehouse):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tallyhouse.jobs.close.catch_up_balances", simulate_failure)
        close_books(books, FEBRUARY.first)
    assert (marts.get_balance_watermark(books), balance(books, jan(59))) == (
        jan(31),
        993,
    )

    close_books(books, FEBRUARY.first)
    assert books.read(BALANCES, FEBRUARY).count() == 84
    assert (marts.get_balance_watermark(books), balance(books, jan(59))) == (
        jan(59),
        1493,
    )
    february = small_bank.collect_report_amounts(books.read(REPORT, [FEBRUARY.last]))
    assert february["30102", "А"][::3] == [1493, None, None, 1493]
    assert not errors(books)
