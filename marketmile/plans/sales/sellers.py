"""Sales and service metrics by seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero, percent, safe_divide, total
from marketmile.functions.times import day_of
from marketmile.operators.joins import skew_join
from marketmile.operators.ordering import scan_slices, sort_into_slices
from marketmile.operators.reshape import money_as_double
from marketmile.plans.cleaning.orders import kept_orders, join_valid_orders
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import HANDED_OVER_AT, PURCHASED_AT

TRAILING_DAYS = 30


def score_sellers(
    sellers: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate items, orders, sales, late handovers and order reviews for every seller."""
    order_reviews = (
        reviews.where(F.isnotnull("review_score"))
        .select("order_id", "review_id", "review_score")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("review_count"), F.sum("review_score").alias("score_sum")
        )
    )
    is_late = F.col(HANDED_OVER_AT) > F.col("shipping_limit_date")
    shipments = (
        join_valid_orders(items, orders, HANDED_OVER_AT)
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.lit(1).alias("order_count"),
            F.sum("price").alias("sales"),
            F.count_if(is_late).alias("late_handover_count"),
        )
    )
    measures = (
        "item_count",
        "order_count",
        "sales",
        "late_handover_count",
        "review_count",
    )
    seller_totals = (
        skew_join(shipments, order_reviews, "order_id", "left")
        .groupBy("seller_id")
        .agg(*(F.sum(name).alias(name) for name in (*measures, "score_sum")))
    )
    return sellers.join(seller_totals, "seller_id", "left").select(
        "seller_id",
        *(null_to_zero(name).alias(name) for name in measures),
        safe_divide("score_sum", "review_count").alias("avg_review_score"),
    )


def rank_sellers(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank sellers by descending sales and add their cumulative share, using a parallel scan."""
    sales = (
        join_valid_orders(items.where(F.isnotnull("seller_id")), orders)
        .groupBy("seller_id")
        .agg(total("price").alias("sales"))
    )
    sorted_sales = sort_into_slices(sales, F.desc("sales"), "seller_id")
    ranked = scan_slices(
        sorted_sales, running_sums={"sales_rank": F.lit(1), "so_far": F.col("sales")}
    )
    cumulative_percent = percent("so_far", sorted_sales.agg(F.sum("sales")).scalar())
    return ranked.select(
        "seller_id",
        "sales",
        "sales_rank",
        cumulative_percent.alias("cumulative_percent"),
    )


def compute_trailing_sales(
    items: DataFrame, orders: DataFrame, customers: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute trailing sales and exact distinct buyer counts per seller and day with a sale.

    A purchase enters the window on its purchase date and expires ``days`` later. Its contribution
    to the buyer count ends at expiry or at the buyer's next purchase from the seller, whichever is
    earlier. Both metrics are therefore running sums of daily deltas, and no window partition holds
    more than one row per calendar day.
    """
    purchases = (
        kept_orders(orders)
        .join(customers, "customer_id", "left")
        .select("order_id", "customer_unique_id", day_of(PURCHASED_AT).alias("day"))
    )
    seller_buyer_window = Window.partitionBy("seller_id", "customer_unique_id").orderBy(
        "day"
    )
    daily_buyer_sales = (
        items.where(F.isnotnull("seller_id"))
        .join(purchases, "order_id")
        .groupBy("seller_id", "customer_unique_id", "day")
        .agg(total("price").alias("spent"))
        .withColumn("next_visit", F.lead("day").over(seller_buyer_window))
    )

    def build_delta(day: Column, **amounts: Column) -> Column:
        fields = (amounts.get(name, F.lit(None)).alias(name) for name in measures)
        return F.struct(day.alias("purchase_date"), *fields)

    measures = ("day_sales", "sales_change", "buyer_change")
    sales = F.col("spent")
    buyer_delta = F.isnotnull("customer_unique_id").cast("int")
    expiry_date = F.date_add("day", days)
    deltas = F.array(
        build_delta(
            F.col("day"), day_sales=sales, sales_change=sales, buyer_change=buyer_delta
        ),
        build_delta(expiry_date, sales_change=-sales),
        build_delta(F.least(expiry_date, "next_visit"), buyer_change=-buyer_delta),
    )
    seller_window = Window.partitionBy("seller_id").orderBy("purchase_date")
    return (
        daily_buyer_sales.select("seller_id", F.inline(deltas))
        .groupBy("seller_id", "purchase_date")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(f"sales_{days}d", F.sum("sales_change").over(seller_window))
        .withColumn(f"buyers_{days}d", F.sum("buyer_change").over(seller_window))
        .where(F.isnotnull("day_sales"))
        .drop("sales_change", "buyer_change")
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller with sales, shipping punctuality and review metrics."""
    raw = read_exports(spark, data_dir)
    scorecards = score_sellers(
        raw.sellers, raw.market_orders, raw.order_items, raw.order_reviews
    )
    return money_as_double(scorecards)


def seller_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers ranked by sales, with their cumulative share of marketplace sales."""
    raw = read_exports(spark, data_dir)
    return money_as_double(rank_sellers(raw.order_items, raw.market_orders))


def seller_trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's trailing 30-day sales and distinct buyers for every day with a sale."""
    raw = read_exports(spark, data_dir)
    return money_as_double(
        compute_trailing_sales(raw.order_items, raw.market_orders, raw.customers)
    )
