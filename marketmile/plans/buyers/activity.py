"""Buyer RFM metrics, cohort retention and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import percent, safe_divide, total
from marketmile.functions.times import calendar_days_between, month_of
from marketmile.operators.reshape import money_as_double
from marketmile.plans.cleaning.amounts import sum_payments_by_order
from marketmile.plans.cleaning.orders import kept_orders, last_purchase_date
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import BUYER, PURCHASED_AT
from marketmile.sources.stores import TableStore, publish

SKETCH_TABLE = "buyer_sketches"
# 2^14 registers: a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14


def profile_buyers(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each buyer's recency in days, order count, spend and mean days between orders."""
    first_purchase = F.min(PURCHASED_AT)
    last_purchase = F.max(PURCHASED_AT)
    buyers = (
        kept_orders(orders)
        .join(sum_payments_by_order(payments), "order_id", "left")
        .join(customers, "customer_id")
        .groupBy(BUYER)
        .agg(
            last_purchase.alias("last_purchase"),
            F.count("*").alias("order_count"),
            total("paid").alias("paid_total"),
            safe_divide(
                calendar_days_between(first_purchase, last_purchase), F.count("*") - 1
            ).alias("avg_gap_days"),
        )
    )
    recency = calendar_days_between("last_purchase", last_purchase_date(orders))
    return buyers.select(
        BUYER,
        recency.alias("recency_days"),
        "order_count",
        "paid_total",
        "avg_gap_days",
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active buyers and retention by first-purchase month and months elapsed."""
    buyer_months = (
        kept_orders(orders)
        .join(customers, "customer_id")
        .select(BUYER, month_of(PURCHASED_AT).alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER)))
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        buyer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_buyers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_percent", percent("active_buyers", "cohort_size"))
    )


def build_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per customer state and month."""
    return (
        kept_orders(orders)
        .join(customers, "customer_id")
        .groupBy("customer_state", month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg(BUYER, HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more runs into monthly and all-time (``all``) buyer estimates."""
    periods = F.array(F.date_format("purchase_month", "yyyy-MM"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("customer_state", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for each buyer."""
    raw = read_exports(spark, data_dir)
    return money_as_double(
        profile_buyers(raw.market_orders, raw.order_payments, raw.customers)
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-by-month retention for each monthly cohort of new buyers."""
    raw = read_exports(spark, data_dir)
    return compute_cohort_retention(raw.market_orders, raw.customers)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Store mergeable buyer sketches, and estimate each state's distinct buyers from them."""
    raw = read_exports(spark, data_dir)
    sketches = build_buyer_sketches(raw.market_orders, raw.customers)
    return estimate_buyers(publish(SKETCH_TABLE, sketches, store))
