"""Delivery times, order backlog and the effect of delays on review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import percent
from marketmile.functions.times import (
    calendar_days_between,
    day_of,
    days_between,
    month_of,
    seconds_between,
)
from marketmile.operators.ordering import exact_medians, latest_per_key
from marketmile.plans.cleaning.orders import kept_orders, last_purchase_date
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)

LOW_SCORE_THRESHOLD = 2


def filter_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return orders with status ``delivered`` and a non-null delivery timestamp."""
    return orders.where(
        (F.col("order_status") == "delivered") & F.isnotnull(DELIVERED_AT)
    )


def delay_days() -> Column:
    """Return calendar days from estimated to actual delivery; negative if early."""
    return calendar_days_between(ESTIMATED_AT, DELIVERED_AT)


def compute_monthly_delivery_stats(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute delivery counts, late rate and mean delivery days per customer state and purchase month."""
    late_count = F.count_if(delay_days() > 0)
    return (
        filter_delivered_orders(orders)
        .join(customers, "customer_id")
        .groupBy("customer_state", month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(
            F.count("*").alias("delivered_count"),
            late_count.alias("late_count"),
            percent(late_count, F.count("*")).alias("late_percent"),
            F.avg(days_between(PURCHASED_AT, DELIVERED_AT)).alias("avg_delivery_days"),
        )
    )


def compute_median_step_hours(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the exact median hours that delivered orders spent in each step, per customer state.

    A duration is included only if both timestamps are non-null and in chronological order.
    """

    def duration_hours(start: str, end: str) -> Column:
        return F.when(F.col(end) >= F.col(start), seconds_between(start, end) / 3600)

    steps = {
        "approval_hours": duration_hours(PURCHASED_AT, APPROVED_AT),
        "handling_hours": duration_hours(APPROVED_AT, HANDED_OVER_AT),
        "transit_hours": duration_hours(HANDED_OVER_AT, DELIVERED_AT),
    }
    durations = (
        filter_delivered_orders(orders)
        .withColumns(steps)
        .join(customers, "customer_id")
    )
    durations = durations.select("order_id", "customer_state", *steps)
    return exact_medians(durations, ["customer_state"], list(steps))


def compute_daily_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open orders per customer state and day, up to the last purchase date.

    Each order contributes +1 on purchase and -1 on delivery. The running total of the daily deltas
    is forward-filled, which avoids exploding each order into one row per open day.
    """
    end_date_exclusive = F.date_add(last_purchase_date(orders), 1)
    open_intervals = (
        kept_orders(orders)
        .where(F.col("order_status") != "canceled")
        .join(customers, "customer_id")
        .select(
            "customer_state",
            day_of(PURCHASED_AT).alias("opened"),
            F.least(day_of(DELIVERED_AT), end_date_exclusive).alias("closed"),
        )
        .where(F.col("opened") < F.col("closed"))
    )
    events = [
        F.struct(F.col(date_column).alias("day"), F.lit(delta).alias("change"))
        for date_column, delta in (("opened", 1), ("closed", -1))
    ]
    state_window = Window.partitionBy("customer_state").orderBy("day")
    fill_dates = F.sequence("day", F.date_sub("next_day", 1))
    return (
        open_intervals.select("customer_state", F.inline(F.array(*events)))
        .groupBy("customer_state", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("open_orders", F.sum("change").over(state_window))
        .withColumn("next_day", F.lead("day").over(state_window))
        .where(F.col("open_orders") > 0)
        .select(
            "customer_state", F.explode(fill_dates).alias("backlog_date"), "open_orders"
        )
    )


def aggregate_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by days of delay, using each order's latest scored review."""
    version_columns = ("review_answer_timestamp", "review_id")
    scored_reviews = reviews.where(F.isnotnull("review_score")).select(
        "order_id", "review_score", *version_columns
    )
    return (
        filter_delivered_orders(orders)
        .where(F.isnotnull(ESTIMATED_AT))
        .join(latest_per_key(scored_reviews, "order_id", version_columns), "order_id")
        .groupBy(delay_days().alias("delay_days"))
        .agg(
            F.count("*").alias("order_count"),
            F.avg("review_score").alias("avg_score"),
            F.count_if(F.col("review_score") <= LOW_SCORE_THRESHOLD).alias(
                "low_score_count"
            ),
        )
    )


def late_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and the percentage of late orders by customer state and month."""
    raw = read_exports(spark, data_dir)
    return compute_monthly_delivery_stats(raw.market_orders, raw.customers)


def order_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median approval, handling and transit hours by customer state."""
    raw = read_exports(spark, data_dir)
    return compute_median_step_hours(raw.market_orders, raw.customers)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day open order counts by customer state."""
    raw = read_exports(spark, data_dir)
    return compute_daily_backlog(raw.market_orders, raw.customers)


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by the number of days between estimated and actual delivery."""
    raw = read_exports(spark, data_dir)
    return aggregate_scores_by_delay(raw.market_orders, raw.order_reviews)
