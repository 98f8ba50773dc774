"""Denormalised table with one row per order, so analysts avoid item-payment join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero
from marketmile.functions.times import days_between
from marketmile.operators.reshape import money_as_double
from marketmile.plans.reports.staged import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    StagedTables,
    read_staged,
)
from marketmile.plans.reports.staging import stage_tables
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import BUYER, DELIVERED_AT, PURCHASED_AT
from marketmile.sources.stores import TableStore, publish, create_scratch_store

ORDER_SUMMARY_TABLE = "order_summary"


def summarise_orders(staged: StagedTables) -> DataFrame:
    """Summarise each staged order's buyer, items, payments, reviews and days to delivery.

    Child tables are deduplicated and aggregated to one row per order before the join. Missing
    counts and sums default to 0. The review score is the latest non-null score.
    """

    def group_by_order(table: str, *columns: str) -> GroupedData:
        return staged(table).select("order_id", *columns).distinct().groupBy("order_id")

    items = group_by_order(
        ITEMS, "order_item_id", "seller_id", "price", "freight_value"
    ).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )
    payments = group_by_order(PAYMENTS, "payment_sequential", "payment_value").agg(
        F.count("*").alias("payment_count"), F.sum("payment_value").alias("paid_total")
    )
    recency_columns = ("review_answer_timestamp", "review_id")
    recency_key = F.when(F.isnotnull("review_score"), F.struct(*recency_columns))
    reviews = group_by_order(REVIEWS, *recency_columns, "review_score").agg(
        F.count("*").alias("review_count"),
        F.max_by("review_score", recency_key).alias("review_score"),
    )

    orders = staged(ORDERS).join(staged(CUSTOMERS), "customer_id", "left")
    for aggregated in (items, payments, reviews):
        orders = orders.join(aggregated, "order_id", "left")
    metric_names = (*items.columns[1:], *payments.columns[1:], "review_count")
    return orders.select(
        "order_id",
        "order_status",
        PURCHASED_AT,
        BUYER,
        "customer_state",
        *(null_to_zero(name).alias(name) for name in metric_names),
        "review_score",
        days_between(PURCHASED_AT, DELIVERED_AT).alias("delivery_days"),
    )


def order_summary(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Stage the exports, including reviews, and publish one summary row per order."""
    store = store or create_scratch_store(spark, "staged")
    stage_tables(read_exports(spark, data_dir), store, with_reviews=True)
    return money_as_double(
        publish(ORDER_SUMMARY_TABLE, summarise_orders(read_staged(store)), store)
    )
