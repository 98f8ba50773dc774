"""Order cleaning rules and data quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.times import day_of
from marketmile.operators.joins import skew_join
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)

FULFILMENT_TIME_COLUMNS = (APPROVED_AT, HANDED_OVER_AT, DELIVERED_AT)


def is_available() -> Column:
    """Check that the order status is non-null and not exactly ``unavailable``."""
    status = F.col("order_status")
    return status.isNotNull() & (status != "unavailable")


def is_kept() -> Column:
    """Check that the order is available and, if ``delivered``, has any fulfilment timestamp."""
    has_fulfilment_time = F.coalesce(*FULFILMENT_TIME_COLUMNS).isNotNull()
    return is_available() & (
        (F.col("order_status") != "delivered") | has_fulfilment_time
    )


def kept_orders(orders: DataFrame) -> DataFrame:
    """Return the valid orders: those that pass both cleaning rules, including canceled ones."""
    return orders.where(is_kept())


def join_valid_orders(
    df: DataFrame, orders: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Inner-join items or payments to valid orders, adding the given order columns."""
    return skew_join(
        df, kept_orders(orders).select("order_id", *order_columns), "order_id"
    )


def last_purchase_date(orders: DataFrame) -> Column:
    """Return the latest purchase date across all orders, valid or not, as a scalar subquery."""
    return orders.agg(day_of(F.max(PURCHASED_AT))).scalar()


def count_statuses(orders: DataFrame) -> DataFrame:
    """Count raw, available and valid orders per status."""
    return orders.groupBy("order_status").agg(
        F.count("*").alias("raw_count"),
        F.count_if(is_available()).alias("available_count"),
        F.count_if(is_kept()).alias("kept_count"),
    )


def count_missing_times(orders: DataFrame) -> DataFrame:
    """Count null fulfilment times per status, before and after the delivered rule, in one pass."""
    stages = F.when(is_kept(), F.lit(["before", "after"])).otherwise(F.lit(["before"]))
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"{name}_null_count")
        for name in FULFILMENT_TIME_COLUMNS
    ]
    orders_by_stage = orders.where(is_available()).withColumn(
        "stage", F.explode(stages)
    )
    return orders_by_stage.groupBy("stage", "order_status").agg(*null_counts)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop orders that are unavailable, have no status, or are delivered with no fulfilment time."""
    return kept_orders(read_exports(spark, data_dir).market_orders)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per status that pass each cleaning rule."""
    return count_statuses(read_exports(spark, data_dir).market_orders)


def order_null_counts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null fulfilment times per status, before and after the rule for delivered orders."""
    return count_missing_times(read_exports(spark, data_dir).market_orders)
