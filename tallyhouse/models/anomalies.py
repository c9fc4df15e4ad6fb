"""Anomaly detection that scores each posting by its surprisal given all other postings.

The model consists of counts and moments per route (debit and credit account pair), per debit
account and bank-wide. Sparse routes are smoothed towards their account, and sparse accounts towards
the bank. Leave-one-out statistics prevent an isolated outlier from masking itself.
Surprisals are measured in nats, are 0 for the most likely case, and sum to the anomaly score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import materialize
from tallyhouse.plans.journal import journal
from tallyhouse.schemas import POSTINGS
from tallyhouse.sources.ledger import Ledger

_ROUTE = ["debet_account_rk", "credit_account_rk"]
_WEEKDAYS = [f"weekday_{number}" for number in range(7)]
_MOMENTS = ["postings", "sized", "size_sum"]
_SCORE_COMPONENTS = ("amount", "route", "weekday")

# Prior strength, as a pseudo-count of postings, when smoothing towards the parent level.
_PRIOR_POSTINGS = 3
_PRIOR_WEEKDAYS = 20
# Log amounts are modelled with Student's t, whose heavy tails suit monetary data. The variance
# floor prevents an amount from being treated as exactly constant.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01


def score_postings(ledger: Ledger) -> DataFrame:
    """Return each posting with three score components, their sum `anomaly_score` and `main_reason`.

    amount_surprise: deviation of the log ruble debit amount from the route's expected value.
        Missing or non-positive amounts are scored by their bank-wide rarity instead.
    route_surprise: rarity of the route relative to the debit account's typical route.
    weekday_surprise: rarity of the weekday relative to the debit account's busiest weekday.
    """
    # Legs with no matching account version have no ruble amount, so fall back to the raw amount.
    postings = journal(ledger, sides=["debet"]).selectExpr(
        *POSTINGS.columns,
        "debet_amount_rub",
        "ln(nvl(debet_amount_rub, debet_amount)) AS size",
    )
    route_stats = materialize(_aggregate_route_stats(postings))
    stat_cols = [name for name in route_stats.columns if name not in _ROUTE]
    sum_exprs = [F.sum(name).alias(name) for name in stat_cols]
    account_stats = route_stats.groupBy("debet_account_rk").agg(
        struct(*sum_exprs).alias("account")
    )
    bank_stats = route_stats.agg(*sum_exprs).fillna(0).first()
    baselines = materialize(
        lookup_join(
            route_stats.select(*_ROUTE, struct(*_MOMENTS).alias("route")),
            account_stats,
            _ROUTE[:1],
        )
    )

    mean_log_count = "account.log_use / account.postings"
    component_structs = ", ".join(
        f"struct({name}_surprise AS nats, '{name}' AS name)"
        for name in _SCORE_COMPONENTS
    )
    return (
        lookup_join(postings, baselines, _ROUTE, "inner", keys_from=ledger.postings)
        .selectExpr(
            *POSTINGS.columns,
            "debet_amount_rub",
            f"{_amount_surprise(bank_stats)} AS amount_surprise",
            f"greatest({mean_log_count} - ln(route.postings), 0) AS route_surprise",
            f"{_weekday_surprise(bank_stats)} AS weekday_surprise",
        )
        .selectExpr(
            "*",
            f"{' + '.join(f'{name}_surprise' for name in _SCORE_COMPONENTS)} AS anomaly_score",
            f"greatest({component_structs}).name AS main_reason",
        )
    )


def _aggregate_route_stats(postings: DataFrame) -> DataFrame:
    """Compute additive per-route statistics that roll up to account and bank level."""
    return postings.groupBy(_ROUTE).agg(
        F.count("*").alias("postings"),
        F.count("size").alias("sized"),
        expr("nvl(sum(size), 0) AS size_sum"),
        expr("nvl(var_pop(size) * count(size), 0) AS scatter"),
        expr("greatest(count(size) - 1, 0) AS repeats"),
        expr("count(*) * ln(count(*)) AS log_use"),
        *(
            expr(f"count_if(weekday(oper_date) = {n}) AS {_WEEKDAYS[n]}")
            for n in range(7)
        ),
    )


def _smoothed_mean(total: str, count: str, prior: str) -> str:
    """Build a SQL expression for a mean that shrinks towards `prior` when `count` is small."""
    return (
        f"(({total}) + {_PRIOR_POSTINGS} * {prior}) / (({count}) + {_PRIOR_POSTINGS})"
    )


def _amount_surprise(bank_stats: Row) -> str:
    bank_mean = f"{bank_stats.size_sum / max(bank_stats.sized, 1)}D"
    bank_variance = (
        f"{bank_stats.scatter / bank_stats.repeats if bank_stats.repeats else 1.0}D"
    )
    account_mean = _smoothed_mean(
        "account.size_sum - size", "account.sized - 1", bank_mean
    )
    route_mean = _smoothed_mean(
        "route.size_sum - size", "route.sized - 1", account_mean
    )

    sum_sq_contribution = (
        "pow(size - route.size_sum / route.sized, 2) * route.sized / (route.sized - 1)"
    )
    variance = _smoothed_mean(
        f"account.scatter - if(route.sized > 1, {sum_sq_contribution}, 0)",
        "account.repeats - int(route.sized > 1)",
        bank_variance,
    )
    # Inflate the variance to account for uncertainty in the mean of routes with few postings.
    predictive_variance = (
        f"greatest({variance}, {_MIN_VARIANCE}D) * (1 + 1 / route.sized)"
    )
    sq_distance = (
        f"pow(size - {route_mean}, 2) / ({_DEGREES_OF_FREEDOM} * {predictive_variance})"
    )
    missing_surprise = (
        f"ln({bank_stats.postings + 1} / {bank_stats.postings - bank_stats.sized + 1})"
    )
    return f"nvl2(size, {(_DEGREES_OF_FREEDOM + 1) / 2}D * log1p({sq_distance}), {missing_surprise})"


def _weekday_surprise(bank_stats: Row) -> str:
    smoothed_counts = ", ".join(
        f"account.{column} - int(weekday(oper_date) = {weekday})"
        f" + {_PRIOR_WEEKDAYS * (bank_stats[column] + 1) / (bank_stats.postings + 7)}D"
        for weekday, column in enumerate(_WEEKDAYS)
    )
    return f"ln(greatest({smoothed_counts}) / array({smoothed_counts})[weekday(oper_date)])"
