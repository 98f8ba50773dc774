"""Forecast daily orders per customer state, several weeks ahead.

A small state's history is mostly noise, so the forecast is top-down: trend and weekly seasonality
are fitted on the whole marketplace, then allocated by each state's recent share of orders.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero, safe_divide
from marketmile.functions.times import calendar_days_between
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import PURCHASED_AT
from marketmile.sources.scratch import checkpoint

FORECAST_START = date(2023, 12, 4)
FORECAST_DAYS = 28

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 91
# Days above this multiple of their baseline, plus a noise margin, are excluded as sale-day outliers.
SALE_DAY_FACTOR = 2.0


def forecast_orders(
    orders: DataFrame,
    customers: DataFrame,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return predicted and actual orders per state and day from ``start``, fit on earlier orders."""
    daily_orders = checkpoint(
        orders.withColumn("day", calendar_days_between(F.lit(start), PURCHASED_AT))
        .where(F.col("day") < days)
        .join(customers.where(F.isnotnull("customer_state")), "customer_id")
        .groupBy("customer_state", "day")
        .agg(F.count("*").alias("orders"))
    )
    history = daily_orders.where(F.col("day") < 0)
    # Safe to collect: one row per calendar day.
    totals = dict(history.groupBy("day").agg(F.sum("orders")).collect())
    total_forecast = F.lit(_forecast_daily_totals(totals, days).tolist())

    last_day = max(totals, default=0)
    weighted_orders = F.sum(
        F.col("orders") * _compute_decay_weight(last_day - F.col("day"))
    )
    weighted_total = sum(
        count * _compute_decay_weight(last_day - day) for day, count in totals.items()
    )
    return (
        history.groupBy("customer_state")
        .agg(safe_divide(weighted_orders, F.lit(weighted_total)).alias("share"))
        .select("*", F.posexplode(total_forecast).alias("day", "expected"))
        .join(daily_orders, ["customer_state", "day"], "left")
        .select(
            "customer_state",
            F.date_add(F.lit(start), F.col("day")).alias("forecast_date"),
            null_to_zero("orders").alias("actual_orders"),
            (F.col("share") * F.col("expected")).alias("predicted_orders"),
        )
    )


def _compute_decay_weight(age_in_days):
    """Return the exponential decay weight for a scalar, NumPy array or Spark column."""
    return 0.5 ** (age_in_days / HALF_LIFE_DAYS)


def _forecast_daily_totals(totals: dict[int, int], days: int) -> np.ndarray:
    """Forecast total orders for days 0, 1, ... from the daily totals before day 0."""
    if not totals:
        return np.zeros(days)
    past_days = np.arange(min(totals), 0)
    orders = np.array([totals.get(day, 0) for day in past_days], dtype=float)
    if len(past_days) < 14:
        return np.full(days, orders.mean())

    def fit_predict(weights: np.ndarray, target_days: np.ndarray) -> np.ndarray:
        trend = np.polynomial.Polynomial.fit(past_days, orders, 1, w=np.sqrt(weights))
        observed, fitted = (
            np.bincount(past_days % 7, weights * values, minlength=7)
            for values in (orders, trend(past_days).clip(0))
        )
        return (
            trend(target_days).clip(0)
            * ((observed + 1) / (fitted + 1))[target_days % 7]
        )

    baseline = fit_predict(_compute_decay_weight(-past_days), past_days)
    is_sale_day = orders > SALE_DAY_FACTOR * baseline + 4 * np.sqrt(baseline + 1)
    return fit_predict(
        _compute_decay_weight(-past_days) * ~is_sale_day, np.arange(days)
    )


def state_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return predicted and actual daily orders per customer state over the forecast horizon."""
    raw = read_exports(spark, data_dir)
    return forecast_orders(raw.market_orders, raw.customers, start, days)
