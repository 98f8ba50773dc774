"""Payment allocation and payment method breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero, percent, safe_divide, total
from marketmile.operators.reshape import money_as_double, union_tables
from marketmile.plans.cleaning.amounts import (
    get_item_charges,
    deduplicate_payments,
    sum_payments_by_order,
)
from marketmile.plans.cleaning.orders import kept_orders
from marketmile.plans.cleaning.products import translate_products
from marketmile.plans.cleaning.sellers import tidy_sellers
from marketmile.plans.reports.revenue import CELL_KEYS, revenue_by_state_category
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import CATEGORY


def allocate_payments(
    items: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Allocate each valid order's payments to its items, and sum by seller state and category.

    Payments are prorated by price plus freight, or split equally if the order's total charge is 0.
    Duplicate rows count once, and items with an unknown seller or product are grouped under null.
    Items are pre-aggregated, so each window partition has at most one row per state and category.
    """
    order_subtotals = (
        get_item_charges(items, "seller_id", "product_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(products.select("product_id", CATEGORY), "product_id", "left")
        .groupBy("order_id", *CELL_KEYS)
        .agg(F.count("*").alias("items"), F.sum("charge").alias("charge"))
        .join(kept_orders(orders), "order_id", "semi")
        .join(sum_payments_by_order(deduplicate_payments(payments)), "order_id", "left")
    )
    order_window = Window.partitionBy("order_id")
    share = F.coalesce(
        *(
            safe_divide(name, F.sum(name).over(order_window))
            for name in ("charge", "items")
        )
    )
    return (
        order_subtotals.withColumn("revenue", null_to_zero("paid") * share)
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("revenue").alias("allocated_revenue"),
        )
    )


def compare_revenue(reported: DataFrame, allocated: DataFrame) -> DataFrame:
    """Return reported revenue, allocated revenue and their ratio per seller state."""
    state_totals = (
        union_tables([reported, allocated])
        .groupBy("seller_state")
        .agg(
            total("total_revenue").alias("reported_revenue"),
            total("allocated_revenue").alias("allocated_revenue"),
        )
    )
    return state_totals.withColumn(
        "factor", safe_divide("reported_revenue", "allocated_revenue")
    )


def compute_payment_mix(
    payments: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute count, amount, state share and mean installments per state and payment type."""
    order_states = (
        kept_orders(orders)
        .join(customers, "customer_id")
        .select("order_id", "customer_state")
    )
    paid_total = total("payment_value")
    state_total = F.sum(paid_total).over(Window.partitionBy("customer_state"))
    return (
        payments.join(order_states, "order_id")
        .groupBy("customer_state", "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            paid_total.alias("paid_total"),
            percent(paid_total, state_total).alias("state_percent"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )


def allocated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by seller state and category that reconciles with actual payments."""
    raw = read_exports(spark, data_dir)
    return allocate_payments(
        raw.order_items,
        raw.order_payments,
        raw.market_orders,
        tidy_sellers(raw.sellers),
        translate_products(raw.products, raw.category_translation),
    )


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor by which reported revenue overstates payments, per seller state."""
    reported = revenue_by_state_category(spark, data_dir)
    return compare_revenue(reported, allocated_revenue(spark, data_dir))


def payment_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type breakdown for each customer state."""
    raw = read_exports(spark, data_dir)
    return money_as_double(
        compute_payment_mix(raw.order_payments, raw.market_orders, raw.customers)
    )
