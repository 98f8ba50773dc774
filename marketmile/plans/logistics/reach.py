"""Delivery distance metrics by seller, state pair and distance band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import nan_to_null, percent, safe_divide, total
from marketmile.operators.reshape import money_as_double
from marketmile.plans.reports.located import locate_items, filter_known_distance
from marketmile.plans.reports.staged import read_cleaned

BAND_WIDTH_KM = 250
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def compute_seller_distance_stats(located_items: DataFrame) -> DataFrame:
    """Compute each seller's item count and exact mean, median, p90 and maximum distance.

    A seller has one distance per customer zip. Pre-aggregating by distance bounds the percentile
    buffer by the number of zips, regardless of how many items the seller sold.
    """
    distance_counts = (
        filter_known_distance(located_items).groupBy("seller_id", "distance_km").count()
    )
    quantiles = F.percentile("distance_km", [0.5, 0.9], F.col("count"))
    return distance_counts.groupBy("seller_id").agg(
        F.sum("count").alias("item_count"),
        (F.sum(F.col("distance_km") * F.col("count")) / F.sum("count")).alias(
            "mean_km"
        ),
        quantiles[0].alias("median_km"),
        quantiles[1].alias("p90_km"),
        F.max("distance_km").alias("max_km"),
    )


def estimate_state_quantiles(
    located_items: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate distance quantiles per seller state using sketches that merge across tasks."""
    quantiles = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy)
    return (
        filter_known_distance(located_items)
        .groupBy("seller_state")
        .agg(
            F.count("*").alias("item_count"),
            quantiles[0].alias("p50_km"),
            quantiles[1].alias("p90_km"),
            quantiles[2].alias("p99_km"),
        )
    )


def aggregate_trade_flows(located_items: DataFrame) -> DataFrame:
    """Aggregate items, orders, sales and mean known distance by seller state and customer state."""
    return located_items.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("order_id").alias("order_count"),
        total("price").alias("sales"),
        F.avg(nan_to_null("distance_km")).alias("avg_distance_km"),
    )


def aggregate_freight_by_band(
    located_items: DataFrame, band_km: int = BAND_WIDTH_KM
) -> DataFrame:
    """Compute item count, mean freight and freight as a percentage of price per distance band."""
    band = (F.floor(nan_to_null("distance_km") / band_km) * band_km).cast("int")
    has_amounts = F.isnotnull("price") & F.isnotnull("freight_value")
    freight_total, price_total = (
        F.sum(F.when(has_amounts, F.col(name))) for name in ("freight_value", "price")
    )
    return located_items.groupBy(band.alias("band_from_km")).agg(
        F.count("*").alias("item_count"),
        safe_divide(F.sum("freight_value"), F.count("freight_value")).alias(
            "avg_freight"
        ),
        percent(freight_total, price_total).alias("freight_percent"),
    )


def seller_delivery_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery distance statistics for each seller."""
    return compute_seller_distance_stats(locate_items(read_cleaned(spark, data_dir)))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail distances per seller state, which are robust to coordinate outliers."""
    return estimate_state_quantiles(locate_items(read_cleaned(spark, data_dir)))


def state_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade volume from each seller state to each customer state."""
    return money_as_double(
        aggregate_trade_flows(locate_items(read_cleaned(spark, data_dir)))
    )


def distance_band_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight charges by 250 km distance band."""
    return aggregate_freight_by_band(locate_items(read_cleaned(spark, data_dir)))
