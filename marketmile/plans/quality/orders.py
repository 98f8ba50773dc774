"""Audits of orders and items that are inconsistent or excluded from the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero, total
from marketmile.functions.times import seconds_between
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.operators.reshape import money_as_double, union_tables
from marketmile.plans.cleaning.amounts import get_item_charges, deduplicate_payments
from marketmile.plans.cleaning.orders import is_kept
from marketmile.plans.cleaning.products import get_valid_products
from marketmile.sources.exports import Exports, read_exports
from marketmile.sources.schemas import (
    APPROVED_AT,
    CUSTOMER_ZIP,
    DELIVERED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
    SAMPLE_ZIP,
    SELLER_ZIP,
)

ORDER_STEPS = {
    "purchase": PURCHASED_AT,
    "approval": APPROVED_AT,
    "carrier": HANDED_OVER_AT,
    "delivery": DELIVERED_AT,
}


def classify_item_outcomes(raw: Exports) -> DataFrame:
    """Label each item with the first reason it is excluded from the reports, or ``reported``."""

    def join_with_flag(
        df: DataFrame, lookup: DataFrame, join_key: str, flag_column: str
    ) -> DataFrame:
        return skew_join(
            df, lookup.withColumn(flag_column, F.lit(True)), join_key, "left"
        )

    def is_false_or_null(flag_column: str) -> Column:
        return ~F.coalesce(flag_column, F.lit(False))

    zips = materialize_lookup_table(raw.geolocation.select(SAMPLE_ZIP).distinct())
    customers = join_with_flag(
        raw.customers, zips.toDF(CUSTOMER_ZIP), CUSTOMER_ZIP, "has_customer_zip"
    )
    sellers = join_with_flag(
        raw.sellers, zips.toDF(SELLER_ZIP), SELLER_ZIP, "has_seller_zip"
    )
    products = get_valid_products(raw.products, raw.category_translation).select(
        "product_id"
    )

    orders = raw.market_orders.select(
        "order_id", "customer_id", is_kept().alias("is_kept")
    )
    orders = join_with_flag(
        orders, raw.order_payments.select("order_id").distinct(), "order_id", "is_paid"
    )
    orders = join_with_flag(orders, customers, "customer_id", "has_customer")
    items = join_with_flag(raw.order_items, orders, "order_id", "has_order")
    items = join_with_flag(items, sellers, "seller_id", "has_seller")
    items = join_with_flag(items, products, "product_id", "has_product")
    outcome = (
        F.when(is_false_or_null("has_order"), "no_order")
        .when(is_false_or_null("is_kept"), "order_dropped")
        .when(is_false_or_null("has_customer"), "no_customer")
        .when(is_false_or_null("has_customer_zip"), "customer_zip_unknown")
        .when(is_false_or_null("has_seller"), "no_seller")
        .when(is_false_or_null("has_seller_zip"), "seller_zip_unknown")
        .when(is_false_or_null("is_paid"), "no_payment")
        .when(is_false_or_null("has_product"), "product_dropped")
        .otherwise("reported")
    )
    return items.select(*raw.order_items.columns, outcome.alias("outcome"))


def find_out_of_sequence_steps(orders: DataFrame) -> DataFrame:
    """Find steps timestamped before the closest preceding non-null step. Requires no shuffle."""
    comparisons, previous_events = [], []
    for step, column in ORDER_STEPS.items():
        event = F.struct(F.lit(step).alias("step"), F.col(column).alias("time"))
        if previous_events:
            comparisons.append(
                event.withField("previous", F.coalesce(*reversed(previous_events)))
            )
        previous_events.append(F.when(F.isnotnull(column), event))
    return (
        orders.select("order_id", F.inline(F.array(*comparisons)))
        .where(F.col("time") < F.col("previous.time"))
        .select(
            "order_id",
            "step",
            F.col("previous.step").alias("previous_step"),
            seconds_between("time", "previous.time").alias("seconds_early"),
        )
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders missing items or payments, or whose billed and paid totals differ by a cent or more."""
    billed_amounts = get_item_charges(items).withColumnRenamed("charge", "billed")
    paid_amounts = deduplicate_payments(payments).withColumn(
        "paid", null_to_zero("payment_value")
    )
    order_totals = (
        union_tables([billed_amounts, paid_amounts])
        .groupBy("order_id")
        .agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    )
    finding = (
        F.when(F.isnull("billed"), "no_items")
        .when(F.isnull("paid"), "no_payment")
        .when(F.col("paid") > F.col("billed"), "overpaid")
        .when(F.col("paid") < F.col("billed"), "underpaid")
    )
    difference = null_to_zero("paid") - null_to_zero("billed")
    findings = order_totals.withColumns({"difference": difference, "finding": finding})
    return findings.where(F.isnotnull("finding"))


def item_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and sales per exclusion reason, alongside the ``reported`` totals."""
    by_outcome = classify_item_outcomes(read_exports(spark, data_dir)).groupBy(
        "outcome"
    )
    return money_as_double(
        by_outcome.agg(
            F.count("*").alias("item_count"), total("price").alias("price_total")
        )
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order steps whose timestamps are out of sequence."""
    return find_out_of_sequence_steps(read_exports(spark, data_dir).market_orders)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose paid and billed amounts do not match."""
    raw = read_exports(spark, data_dir)
    return money_as_double(reconcile_payments(raw.order_items, raw.order_payments))
