"""Evaluate models on held-out data against simple baselines."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from tallyhouse import DayRange, Ledger
from tallyhouse.defaults import MARCH
from tallyhouse.models import accounts, anomalies, volume
from tallyhouse.plans.sql import LEGS
from tallyhouse.schemas import ACCOUNTS, POSTINGS
from tests.support import connect_duckdb, make_df, jan, make_ledger, rows_of


@pytest.fixture(scope="module")
def folder(datasets):
    return str(datasets / "sf0.01")


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return Ledger.from_folder(spark, folder)


def override_table(ledger, spec, df) -> Ledger:
    return Ledger(lambda requested: df if requested is spec else ledger.read(requested))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_segments_explain_most_of_the_variance(ledger):
    segments = accounts.segment_accounts(ledger.postings).toPandas()
    features = np.log1p(segments[["legs", "counterparties", "mean_amount"]]).join(
        segments.debet_share
    )
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(segments.segment).transform("mean")
    assert set(segments.segment) == set(range(8))
    assert (residuals**2).to_numpy().sum() <= 0.4 * (scaled**2).to_numpy().sum()


def test_profiles_count_both_legs_and_treat_null_amounts_as_zero(spark):
    postings_df = make_df(
        spark, POSTINGS, [(jan(1), 1, 1, -6, None), (jan(1), 2, 1, 5, 3)]
    )
    actual = accounts.segment_accounts(postings_df).drop("segment")
    assert sorted(rows_of(actual)) == [(1, 3, 2, 2 / 3, 3.0), (2, 1, 1, 0.0, 5.0)]


def test_dormancy_model_is_comparable_to_baseline_without_leakage(ledger, folder):
    predictions = accounts.predict_dormancy(ledger.postings, MARCH.first).toPandas()
    ground_truth = connect_duckdb(folder).sql(f"""WITH {LEGS}
        SELECT account_rk, count(*) FILTER (month(oper_date) = 2) AS february,
               count(*) FILTER (month(oper_date) = 3) = 0 AS silent
        FROM legs GROUP BY 1 HAVING february > 0""")
    joined = predictions.merge(ground_truth.df(), how="outer")
    assert (joined.went_dormant == joined.silent).all() and joined.score.between(
        0, 1
    ).all()
    baseline_auc = compute_roc_auc(-joined.february, joined.silent)
    assert compute_roc_auc(joined.score, joined.silent) >= baseline_auc - 0.02

    history_df = ledger.postings.where("oper_date < '2018-03-01'")
    history_only_predictions = accounts.predict_dormancy(history_df, MARCH.first)
    history_only_scores = dict(
        history_only_predictions.select("account_rk", "score").collect()
    )
    assert history_only_scores == pytest.approx(
        dict(zip(predictions.account_rk, predictions.score))
    )


def test_account_type_model_is_comparable_to_baseline_without_leakage(ledger):
    predictions = accounts.predict_account_types(ledger).toPandas()
    assert ((predictions.account_rk % 5 == 0) | predictions.known_type.isna()).all()
    held_out = predictions.dropna().merge(
        accounts.build_account_profiles(ledger.postings).toPandas()
    )
    is_asset = held_out.known_type == "А"
    baseline_auc = compute_roc_auc(held_out.debet_share, is_asset)
    assert compute_roc_auc(held_out.asset_score, is_asset) >= baseline_auc - 0.05

    relabeled_df = ledger.accounts.rows.selectExpr(
        "* EXCEPT (char_type)", "if(account_rk % 5 = 0, 'П', char_type) AS char_type"
    )
    relabeled_predictions = accounts.predict_account_types(
        override_table(ledger, ACCOUNTS, relabeled_df)
    )
    scores = dict(relabeled_predictions.select("account_rk", "asset_score").collect())
    assert scores == pytest.approx(
        dict(zip(predictions.account_rk, predictions.asset_score))
    )


def test_classifiers_fall_back_to_base_rate_without_training_data(spark):
    ledger = make_ledger(spark, {POSTINGS: [(jan(40), 1, 2, None, None)]})
    dormancy = accounts.predict_dormancy(ledger.postings, MARCH.first)
    assert {row.score for row in dormancy.collect()} == {0.5}
    assert {
        row.asset_score for row in accounts.predict_account_types(ledger).collect()
    } == {0.5}


def test_forecast_beats_weekday_mean_baseline_without_leakage(ledger):
    forecast = volume.forecast_volume(ledger, MARCH).toPandas()
    february = volume.forecast_volume(ledger, DayRange(jan(32), jan(59))).toPandas()
    for pdf in (forecast, february):
        pdf["weekday"] = pd.to_datetime(pdf.on_date).dt.weekday
    weekday_means = (
        february.groupby(["ledger_account", "weekday"])
        .actual_postings.mean()
        .rename("usual")
    )
    baseline = forecast.join(
        weekday_means, on=["ledger_account", "weekday"]
    ).usual.fillna(0)
    assert set(forecast.groupby("ledger_account").size()) == {31}
    absolute_error = (
        (forecast.predicted_postings - forecast.actual_postings).abs().sum()
    )
    assert absolute_error < (baseline - forecast.actual_postings).abs().sum()

    history_ledger = override_table(
        ledger, POSTINGS, ledger.postings.where("oper_date < '2018-03-01'")
    )
    history_only_forecast = volume.forecast_volume(history_ledger, MARCH).toPandas()
    assert sorted(history_only_forecast.predicted_postings) == pytest.approx(
        sorted(forecast.predicted_postings)
    )


def test_bank_forecast_learns_weekday_and_month_end_effects_but_not_holidays():
    history = {
        day: 100 if day.weekday() < 5 else 10 for day in DayRange(jan(9), jan(59))
    }
    history |= {jan(2): 3, jan(31): 150, jan(59): 150}
    forecast = dict(zip(MARCH, volume.forecast_bank_volume(history, MARCH)))
    assert [forecast[jan(59 + day)] for day in (1, 3, 29, 30, 31)] == [
        100,
        10,
        100,
        150,
        10,
    ]


def test_bank_forecast_uses_prior_year_month_ends():
    recent = dict.fromkeys(DayRange(jan(1), jan(59)), 100)
    month_ends = pd.date_range("2017-01-01", "2017-12-31", freq="BME").date
    prior_year = dict.fromkeys(DayRange(jan(-364), jan(0)), 50) | dict.fromkeys(
        month_ends, 150
    )
    assert volume.forecast_bank_volume(recent, MARCH)[28:] == [100, 100, 100]
    assert volume.forecast_bank_volume(prior_year | recent, MARCH)[28:] == [
        100,
        300,
        100,
    ]


def test_dormancy_model_uses_long_term_history(spark):
    """Steady and short-lived accounts match in their last month; only earlier months differ."""
    steady = [
        (jan(day), n, n, 1, 1) for n in range(30) for day in (-100, -70, -40, 15, 43)
    ]
    short_lived = [
        (jan(day), n + 10 * day, n + 10 * day, 1, 1)
        for n in range(30)
        for day in (15, 43)
    ]
    predictions = accounts.predict_dormancy(
        make_df(spark, POSTINGS, steady + short_lived), MARCH.first
    )
    scores = dict(predictions.select("account_rk", "score").collect())
    assert scores[0] < 0.2 and scores[430] > 0.8


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = Random(9)
    working_days = [day for day in DayRange(jan(1), jan(90)) if day.weekday() < 5]
    normal_rows = [
        (rng.choice(working_days), 100 + payer, payer, amount, amount)
        for payer in range(1, 6)
        for amount in (rng.randint(80, 120) * 10**payer for _ in range(400))
    ]
    injected = {
        (jan(9), 101, 1, 10**7, 10**7): "amount",
        (jan(9), 102, 2, None, None): "amount",
        (jan(9), 101, 3, 10**5, 10**5): "route",
        (jan(7), 104, 4, 10**6, 10**6): "weekday",
    }
    scored = anomalies.score_postings(
        make_ledger(spark, {POSTINGS: [*normal_rows, *injected]})
    )
    top_rows = scored.orderBy("anomaly_score", ascending=False).take(len(injected))
    assert {row[:5]: row.main_reason for row in top_rows} == injected


def test_every_edge_case_posting_gets_a_finite_score(spark, odd_dataset):
    ledger = Ledger.from_folder(spark, odd_dataset)
    scored = anomalies.score_postings(ledger).where("anomaly_score BETWEEN 0 AND 1000")
    assert rows_of(scored.select(POSTINGS.columns)) == rows_of(ledger.postings)
