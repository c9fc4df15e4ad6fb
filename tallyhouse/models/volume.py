"""Top-down forecasting of daily posting counts per ledger account.

Most ledger accounts have too few postings to estimate weekly seasonality. The forecast is therefore
made at bank level and allocated to ledger accounts by their recent share of postings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode

from tallyhouse.days import ONE_DAY, DayRange
from tallyhouse.functions.accounts import ledger_account_prefix
from tallyhouse.operators.scratch import materialize
from tallyhouse.sources.ledger import Ledger

_FRIDAY = 4


def forecast_volume(
    ledger: Ledger, days: DayRange, half_life_days: float = 14
) -> DataFrame:
    """Return predicted and actual daily posting counts for each previously debited ledger account.

    The forecast covers `days` and uses only earlier postings. When computing a ledger account's
    share, posting weights decay exponentially with a half-life of `half_life_days`.
    """
    daily_counts = materialize(
        ledger.postings.selectExpr(
            "debet_account_rk AS account_rk", "oper_date AS on_date"
        )
        .filter(col("on_date") <= days.last)
        .groupBy("account_rk", "on_date")
        .count()
        .join(ledger.accounts.earliest(), "account_rk")
        .groupBy(ledger_account_prefix().alias("ledger_account"), "on_date")
        .agg(F.sum("count").alias("postings"))
    )
    weight = col("postings") * F.pow(
        0.5, datediff(lit(days.eve), "on_date") / half_life_days
    )
    history = daily_counts.filter(col("on_date") < days.first).withColumn(
        "weight", weight
    )
    daily_totals = history.groupBy("on_date").sum("postings", "weight").collect()
    bank_forecast = forecast_bank_volume(
        {day: postings for day, postings, _ in daily_totals}, days
    )
    total_weight = sum(weight for _, _, weight in daily_totals) or 1.0
    return (
        history.groupBy("ledger_account")
        .agg((F.sum("weight") / total_weight).alias("share"))
        .select("*", posexplode(lit(bank_forecast)).alias("ahead", "bank_postings"))
        .withColumn("on_date", date_add(lit(days.first), "ahead"))
        .join(daily_counts, ["ledger_account", "on_date"], "left")
        .selectExpr(
            "ledger_account",
            "on_date",
            "nvl(postings, 0) AS actual_postings",
            "share * bank_postings AS predicted_postings",
        )
    )


def forecast_bank_volume(
    history: Mapping[date, int],
    days: DayRange,
    level_half_life: float = 7,
    weekday_half_life: float = 28,
    month_end_half_life: float = 365,
) -> list[float]:
    """Forecast the bank-wide posting count for each of `days` from historical daily totals.

    Each forecast is the weekday baseline times the recent level, times a month-end factor on the
    last business day of the month. Each component is a weighted median, for robustness to holidays,
    with exponentially decaying weights (half-lives are in days). Month-end factors are normalised
    and weighted by their month's level, so neither growth nor outlier dates bias the estimate.
    """
    if not history:
        return [0.0] * len(days)
    volumes = {day: history.get(day, 0) for day in DayRange(min(history), days.eve)}

    def weighted_median(
        values: Mapping[date, float], half_life: float, base_weights: ArrayLike = 1
    ) -> float:
        if not values:
            return 1.0
        ordinals = np.array([day.toordinal() for day in values])
        weights = 0.5 ** ((ordinals.max() - ordinals) / half_life) * base_weights
        return float(
            np.quantile([*values.values()], 0.5, weights=weights, method="inverted_cdf")
        )

    by_weekday = defaultdict(dict)
    by_month = defaultdict(list)
    for day, volume in volumes.items():
        by_weekday[day.weekday()][day] = volume
    baselines = [
        weighted_median(by_weekday[weekday] or volumes, weekday_half_life)
        for weekday in range(7)
    ]
    ratios = {
        day: n / baselines[day.weekday()]
        for day, n in volumes.items()
        if baselines[day.weekday()]
    }
    level = weighted_median(ratios, level_half_life)

    for day, ratio in ratios.items():
        by_month[day.replace(day=1)].append(ratio)
    month_levels = {
        day: np.median(by_month[day.replace(day=1)])
        for day in filter(_is_last_business_day, ratios)
    }
    month_end_ratios = {
        day: ratios[day] / month_level
        for day, month_level in month_levels.items()
        if month_level
    }
    month_end_factor = weighted_median(
        month_end_ratios,
        month_end_half_life,
        [month_levels[day] for day in month_end_ratios],
    )
    return [
        baselines[day.weekday()]
        * level
        * (month_end_factor if _is_last_business_day(day) else 1.0)
        for day in days
    ]


def _is_last_business_day(day: date) -> bool:
    next_business_day = day + (3 if day.weekday() == _FRIDAY else 1) * ONE_DAY
    return day.weekday() <= _FRIDAY and next_business_day.month != day.month
