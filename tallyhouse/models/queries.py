"""Query entry points that train and apply each model on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import MARCH
from tallyhouse.models import accounts, anomalies, volume
from tallyhouse.sources.ledger import Ledger


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into eight segments by activity, counterparties, amount and debit share."""
    return accounts.segment_accounts(Ledger.from_folder(spark, folder).postings)


def dormancy_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each account active in February has no postings in March."""
    return accounts.predict_dormancy(
        Ledger.from_folder(spark, folder).postings, MARCH.first
    )


def account_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each held-out or unlabelled account is an asset account."""
    return accounts.predict_account_types(Ledger.from_folder(spark, folder))


def posting_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast March's daily posting counts per ledger account from prior months, with actuals."""
    return volume.forecast_volume(Ledger.from_folder(spark, folder), MARCH)


def posting_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each posting for audit by how anomalous its amount, route and weekday are."""
    return anomalies.score_postings(Ledger.from_folder(spark, folder))
