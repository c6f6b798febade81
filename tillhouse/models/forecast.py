"""Forecast daily revenue per category as a smoothed category level times a shared weekday factor.

The weekday factors are estimated from order counts across all categories and the full history, which
are far less noisy than any one category's revenue. The level is an exponentially weighted mean of the
category's recent daily revenue, deseasonalized by those factors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.session import materialize
from tillhouse.warehouse.feed import filter_valid_dates

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 21
# Pseudo-count of orders per weekday, which shrinks its factor towards 1 on sparse data.
PRIOR_ORDERS = 20
# Cap daily order counts at this quantile so that a one-off promotion is not mistaken for weekly seasonality.
BUSY_DAY_QUANTILE = 0.99
WEEK = 7


def backtest(feed: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days from the preceding history.

    Returns one row per day and category with earlier sales: ``actual_revenue``, ``forecast_revenue`` and
    ``baseline_revenue``, the category's daily mean over the ``horizon`` days before the forecast period.
    """
    daily = materialize(
        filter_valid_dates(feed)
        .groupBy("product_category", F.unix_date("sale_day").alias("day"))
        .agg(
            F.zeroifnull(revenue("sale_total_price")).alias("revenue"),
            F.count("*").alias("orders"),
        )
    )
    first_day, last_day = (
        day or 0 for day in daily.agg(F.min("day"), F.max("day")).first()
    )
    cutoff_day = last_day - horizon

    forecasts = _forecast(
        daily.filter(F.col("day") <= cutoff_day),
        cutoff_day,
        cutoff_day - first_day + 1,
        horizon,
    )
    results = forecasts.join(daily, ["product_category", "day"], "left").select(
        "product_category",
        F.date_from_unix_date("day").alias("sale_day"),
        F.zeroifnull("revenue").alias("actual_revenue"),
        "forecast_revenue",
        "baseline_revenue",
    )
    return materialize(results)


def sum_squared_errors(results: DataFrame) -> tuple[float | None, float | None]:
    """Return the sums of squared errors for a backtest's forecast and baseline."""
    errors = [
        F.col(column) - F.col("actual_revenue")
        for column in ("forecast_revenue", "baseline_revenue")
    ]
    return tuple(results.agg(*[F.sum(error**2) for error in errors]).first())


def _forecast(
    history: DataFrame, cutoff_day: int, history_days: int, horizon: int
) -> DataFrame:
    """Forecast ``horizon`` days after ``cutoff_day``. Days are epoch days, so day modulo 7 identifies the weekday."""
    ages = np.arange(max(history_days, 1))
    weekdays = (cutoff_day - ages) % WEEK
    factors = _weekday_factors(
        history, np.bincount(weekdays, minlength=WEEK) / len(ages)
    )
    # Days without sales have no row but still count towards the mean.
    total_weight = float(0.5 ** (ages / HALF_LIFE_DAYS) @ factors[weekdays])

    age = cutoff_day - F.col("day")
    levels = history.groupBy("product_category").agg(
        (
            F.sum(F.col("revenue") * F.pow(0.5, age / HALF_LIFE_DAYS)) / total_weight
        ).alias("level"),
        (F.sum(F.when(age < horizon, F.col("revenue")).otherwise(0)) / horizon).alias(
            "baseline_revenue"
        ),
    )
    future = levels.withColumn(
        "day", F.explode(F.sequence(F.lit(cutoff_day + 1), F.lit(cutoff_day + horizon)))
    )
    return future.withColumn(
        "forecast_revenue",
        F.col("level") * F.get(F.lit(factors.tolist()), F.pmod("day", WEEK)),
    )


def _weekday_factors(history: DataFrame, weekday_shares: np.ndarray) -> np.ndarray:
    daily = history.groupBy("day").agg(F.sum("orders").alias("orders"))
    order_cap = daily.agg(F.percentile_approx("orders", BUSY_DAY_QUANTILE)).first()[0]
    weekday_totals = dict(
        daily.groupBy(F.pmod("day", WEEK))
        .agg(F.sum(F.least("orders", F.lit(order_cap))))
        .collect()
    )
    orders = np.array([weekday_totals.get(weekday, 0) for weekday in range(WEEK)])
    return (orders + PRIOR_ORDERS) / (orders.sum() * weekday_shares + PRIOR_ORDERS)
