"""Account-level models: segmentation, dormancy prediction and account type classification.

Features are aggregated per account in Spark and materialized once, then used to train MLlib models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, trunc

from tallyhouse.days import add_months
from tallyhouse.functions.accounts import ASSET, debit_sign
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import materialize
from tallyhouse.plans.legs import daily_movements, legs
from tallyhouse.sources.ledger import Ledger

_PROFILE_FEATURES = (
    "log1p(legs)",
    "log1p(counterparties)",
    "debet_share",
    "log1p(mean_amount)",
)


def build_account_profiles(postings: DataFrame) -> DataFrame:
    """Compute leg count, counterparty count, debit share and mean absolute amount per account."""
    return (
        legs(postings)
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("legs"),
            count_distinct("counter_account_rk").alias("counterparties"),
            expr("count_if(side = 'debet') / count(*) AS debet_share"),
            expr("double(sum(abs(nvl(amount, 0)))) / count(*) AS mean_amount"),
        )
    )


def segment_accounts(
    postings: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return account profiles with a `segment` assigned by k-means on standardised features."""
    profiles = materialize(build_account_profiles(postings))
    num_segments = profiles.drop("account_rk").distinct().limit(num_segments).count()
    if num_segments < 2:
        return profiles.withColumn("segment", lit(0))
    unscaled = _with_features(profiles, _PROFILE_FEATURES)
    scaled = (
        StandardScaler(inputCol="features", outputCol="scaled")
        .fit(unscaled)
        .transform(unscaled)
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        featuresCol="scaled",
        predictionCol="segment",
    )
    return kmeans.fit(scaled).transform(scaled).select(*profiles.columns, "segment")


def predict_dormancy(postings: DataFrame, month_start: date) -> DataFrame:
    """Predict the dormancy probability of accounts active in the month before `month_start`.

    The model is trained on the same task shifted back one month. Features cover an account's latest
    month and its average monthly activity to date. `went_dormant` is the actual outcome (no postings
    in the following month); it is returned for evaluation and does not affect the score.
    """
    training_month = add_months(month_start, -2)
    scoring_month = add_months(month_start, -1)
    activity = materialize(
        daily_movements(postings.filter(col("oper_date") < add_months(month_start, 1)))
        .selectExpr("*", "datediff(last_day(on_date), on_date) AS days_left")
        .groupBy("account_rk", trunc("on_date", "month").alias("month"))
        .agg(
            F.sum("legs").alias("legs"),
            F.count("*").alias("active_days"),
            F.min("days_left").alias("idle_days"),
            expr("sum(if(days_left < 7, legs, 0)) AS last_week_legs"),
            expr("sum(if(days_left < 14, legs, 0)) AS last_fortnight_legs"),
        )
    )
    # History length is cumulative bank volume divided by the month's volume, so low-volume early
    # months do not dilute the averages and features are comparable between training and scoring.
    bank_totals = activity.groupBy("month").agg(F.sum("legs").alias("legs"))
    history_lengths = bank_totals.selectExpr(
        "month", "sum(legs) OVER (ORDER BY month) / legs AS history"
    )
    account_window = "OVER (PARTITION BY account_rk ORDER BY month)"
    monthly_features = materialize(
        lookup_join(activity, materialize(history_lengths), ["month"]).selectExpr(
            "*",
            f"sum(legs) {account_window} / history AS usual_legs",
            f"sum(active_days) {account_window} / history AS usual_days",
            f"lead(month) {account_window} IS DISTINCT FROM add_months(month, 1) AS went_dormant",
        )
    )
    recent_cols = (
        "legs",
        "active_days",
        "idle_days",
        "last_week_legs",
        "last_fortnight_legs",
    )
    features = [
        "idle_days",
        *(f"log1p({name})" for name in (*recent_cols, "usual_legs", "usual_days")),
    ]
    training_df, scoring_df = (
        monthly_features.filter(col("month") == m)
        for m in (training_month, scoring_month)
    )
    score = _fit_logistic_regression(training_df, features, "went_dormant")
    return scoring_df.select("account_rk", score.alias("score"), "went_dormant")


def predict_account_types(ledger: Ledger, holdout_modulus: int = 5) -> DataFrame:
    """Predict the probability that an account is an asset account, using only posting features.

    Scores accounts with no known type and accounts whose key is a multiple of `holdout_modulus`.
    The latter are held out of training, so their `known_type` can be used for evaluation.
    """
    labelled_accounts = ledger.accounts.latest().filter(debit_sign().isNotNull())
    profiles = materialize(
        build_account_profiles(ledger.postings).join(
            labelled_accounts.selectExpr("account_rk", "char_type AS known_type"),
            "account_rk",
            "left",
        )
    )
    # The debit share is noisy for accounts with few legs, so smooth it towards a prior of 0.5.
    smoothed_share = "(debet_share * legs + 2) / (legs + 4)"
    features = [smoothed_share, *_PROFILE_FEATURES]
    should_score = expr(f"known_type IS NULL OR account_rk % {holdout_modulus} = 0")
    score = _fit_logistic_regression(
        profiles.filter(~should_score), features, f"known_type = '{ASSET}'"
    )
    return profiles.filter(should_score).select(
        "account_rk", "known_type", score.alias("asset_score")
    )


def _with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_array = expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    return df.withColumn("features", array_to_vector(feature_array))


def _fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], label_expr: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression over the input columns."""
    labelled = _with_features(training_df, features).selectExpr(
        "features", f"int({label_expr}) AS label"
    )
    count, positives = labelled.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))
    model = LogisticRegression(regParam=0.002, tol=1e-4).fit(labelled)
    terms = (
        f"{weight}D * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
