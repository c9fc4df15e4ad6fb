"""Check invariants and error bounds for reports that have more than one valid result."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse.audit.screens import draw_monetary_unit_sample
from tallyhouse.plans.sql import JOURNAL, LEGS
from tallyhouse.reports import estimates, queries
from tallyhouse.schemas import POSTINGS
from tests import small_bank
from tests.support import connect_duckdb, jan, make_ledger


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dataset, datasets):
    return odd_dataset if request.param == "odd" else str(datasets / "sf0.01")


def test_netting_settles_every_position_with_fewer_transfers_than_accounts(
    spark, folder
):
    positions = Counter()
    eligible_postings = connect_duckdb(folder).sql(f"""WITH {JOURNAL}
        SELECT oper_date, debet_account_rk, credit_account_rk, debet_amount FROM journal
        WHERE debet_amount = credit_amount AND debet.currency_code IN ('810', '643')
          AND credit.currency_code IN ('810', '643')""")
    for day, payer, payee, amount in eligible_postings.fetchall():
        positions[day, payer] += amount
        positions[day, payee] -= amount
    positions = {key: net for key, net in positions.items() if net}

    settled = Counter()
    transfers = queries.multilateral_netting(spark, folder).collect()
    for day, payer, payee, amount in transfers:
        assert positions[day, payee] < 0 < amount <= positions[day, payer]
        settled[day, payer] += amount
        settled[day, payee] -= amount
    assert dict(settled) == positions
    account_counts = Counter(day for day, _ in positions)
    assert all(
        n < account_counts[day]
        for day, n in Counter(row[0] for row in transfers).items()
    )


def test_approx_active_accounts_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(f"""WITH {LEGS}
        SELECT grain, date_trunc(grain, oper_date)::DATE, count(*) // 2, count(DISTINCT account_rk)
        FROM legs, unnest(['day', 'week', 'month']) AS grains(grain) GROUP BY ALL
        UNION ALL SELECT 'all', min(oper_date), count(*) // 2, count(DISTINCT account_rk) FROM legs
        ORDER BY ALL""")
    actual = sorted(queries.approx_active_accounts(spark, folder).collect())
    for row, (*period, account_count) in zip(actual, exact.fetchall(), strict=True):
        assert list(row[:3]) == period
        assert row.active_accounts == pytest.approx(account_count, rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""WITH {JOURNAL}
        SELECT date_trunc('month', oper_date)::DATE, debet.account_number[:5], debet.currency_rk,
               list(debet_amount ORDER BY debet_amount)
        FROM journal WHERE debet_amount_rub IS NOT NULL GROUP BY ALL""")
    actual = sorted(queries.approx_amount_quantiles(spark, folder).collect())
    for row, (*group_key, amounts) in zip(
        actual, sorted(exact.fetchall()), strict=True
    ):
        assert list(row[:4]) == [*group_key, len(amounts)]
        assert row.p50 <= row.p95 <= row.p99
        tolerance = 0.005 * len(amounts) + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("123456789012345.12345678")
    ledger = make_ledger(
        spark, small_bank.TABLES | {POSTINGS: [(jan(9), 2, 1, amount, amount)] * 3}
    )
    assert estimates.amount_quantiles(ledger).first()[3:] == (3, amount, amount, amount)


def test_quantiles_distinguish_amounts_that_round_to_same_double(spark):
    amounts = [10**14 + Decimal(n).scaleb(-8) for n in range(1, 1001)]
    postings = [(jan(9), 2, 1, amount, amount) for amount in amounts]
    actual = estimates.amount_quantiles(
        make_ledger(spark, small_bank.TABLES | {POSTINGS: postings})
    )
    assert actual.first()[3:] == (1000, amounts[499], amounts[949], amounts[989])


def test_monetary_unit_sample_handles_totals_that_overflow_long(spark):
    amount = 99 * 10**13
    ledger = make_ledger(
        spark, small_bank.TABLES | {POSTINGS: [(jan(9), 2, 1, 1, amount)] * 10_000}
    )
    sample = draw_monetary_unit_sample(ledger).selectExpr(
        "max(cumulative_rub)", "collect_set(hits)"
    )
    assert tuple(sample.first()) == (10_000 * amount, [amount // 5_000_000])


@pytest.mark.parametrize("partitions", [7, 140])
def test_finds_frequent_routes_among_many_rare_routes(spark, partitions):
    postings = spark.range(200_000, numPartitions=partitions).selectExpr(
        "CASE WHEN id % 2000 = 1 THEN -2 WHEN id % 4001 = 2 THEN -3 WHEN id % 4 = 0 THEN -1"
        " ELSE id END AS debet_account_rk",
        "7L AS credit_account_rk",
    )
    actual = {
        row[0]: row[2:] for row in estimates.find_frequent_routes(postings).collect()
    }
    assert actual.keys() == {-1, -2} and actual[-2] == (100, 200_000)
