"""Seller-to-customer proximity. Locations are zip centroids, so spatial joins run at zip level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.operators.spatial import (
    rename_to_site_columns,
    find_nearest_sites,
    join_within_radius,
)
from marketmile.plans.cleaning.geolocation import zip_positions
from marketmile.plans.reports.located import (
    CUSTOMER_POINT,
    SELLER_POINT,
    locate_items,
    filter_known_distance,
)
from marketmile.plans.reports.staged import read_cleaned
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import CUSTOMER_ZIP, SELLER_ZIP
from marketmile.sources.scratch import checkpoint

LOCAL_RADIUS_KM = 50.0


def count_customers_by_zip(
    customers: DataFrame, positions: DataFrame, *group_columns: str
) -> DataFrame:
    """Count customers per geocoded zip and ``group_columns``, adding the zip's ``lat`` and ``lng``."""
    counts = customers.groupBy(F.col(CUSTOMER_ZIP).alias("zip"), *group_columns).count()
    return counts.withColumnRenamed("count", "customer_count").join(positions, "zip")


def match_nearest_sellers(
    customers: DataFrame, sellers: DataFrame, positions: DataFrame
) -> DataFrame:
    """Match each geocoded customer to the nearest geocoded seller, breaking ties by lowest id."""
    positions = checkpoint(positions)
    seller_per_zip = sellers.groupBy(F.col(SELLER_ZIP).alias("zip")).agg(
        F.min("seller_id").alias("seller_id")
    )
    nearest = find_nearest_sites(
        positions,
        rename_to_site_columns(seller_per_zip.join(positions, "zip")),
        "seller_id",
    )
    nearest_by_zip = nearest.select(
        F.col("zip").alias(CUSTOMER_ZIP), "seller_id", "distance_km"
    )
    matched = customers.join(materialize_lookup_table(nearest_by_zip), CUSTOMER_ZIP)
    return matched.select("customer_id", "seller_id", "distance_km")


def compute_local_supply(
    customers: DataFrame,
    sellers: DataFrame,
    positions: DataFrame,
    radius_km: float = LOCAL_RADIUS_KM,
) -> DataFrame:
    """Compute the count and mean distance of sellers within ``radius_km`` of each customer zip."""
    positions = checkpoint(positions)
    seller_zips = (
        sellers.groupBy(F.col(SELLER_ZIP).alias("zip")).count().join(positions, "zip")
    )
    seller_locations = seller_zips.groupBy("lat", "lng").agg(
        F.sum("count").alias("count")
    )
    nearby_seller_stats = (
        join_within_radius(
            positions, rename_to_site_columns(seller_locations), radius_km
        )
        .groupBy("zip")
        .agg(
            F.sum("count").alias("seller_count"),
            (F.sum(F.col("distance_km") * F.col("count")) / F.sum("count")).alias(
                "avg_seller_km"
            ),
        )
    )
    return (
        count_customers_by_zip(customers, positions)
        .join(nearby_seller_stats, "zip", "left")
        .withColumn("seller_count", null_to_zero("seller_count"))
        .select("zip", "customer_count", "seller_count", "avg_seller_km")
    )


def compute_sourcing_savings(located_items: DataFrame) -> DataFrame:
    """Compare actual and nearest-seller shipping distance for each product with multiple sellers."""
    routes = checkpoint(
        filter_known_distance(located_items)
        .where(F.isnotnull("product_id"))
        .groupBy("product_id", "seller_id", *CUSTOMER_POINT, *SELLER_POINT)
        .agg(F.count("*"), F.sum("distance_km"))
        .toDF(
            "product_id",
            "seller_id",
            "lat",
            "lng",
            "site_lat",
            "site_lng",
            "items",
            "km",
        )
    )
    product_sellers = checkpoint(
        routes.select("product_id", "seller_id", "site_lat", "site_lng").distinct()
    )
    multi_seller_products = (
        product_sellers.groupBy("product_id")
        .agg(F.count("*").alias("seller_count"))
        .where(F.col("seller_count") >= 2)
    )
    demand = (
        skew_join(routes, multi_seller_products, "product_id")
        .groupBy("product_id", "seller_count", "lat", "lng")
        .agg(F.sum("items").alias("items"), F.sum("km").alias("km"))
    )
    # Cap at the actual distance: the actual seller is a candidate, so any excess is floating-point error.
    nearest_km = F.least(F.sum(F.col("distance_km") * F.col("items")), F.sum("km"))
    return (
        find_nearest_sites(demand, product_sellers, "seller_id", ["product_id"])
        .groupBy("product_id", "seller_count")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("km").alias("actual_km"),
            nearest_km.alias("nearest_km"),
        )
    )


def nearest_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest seller for each customer."""
    raw = read_exports(spark, data_dir)
    return match_nearest_sellers(
        raw.customers, raw.sellers, zip_positions(raw.geolocation)
    )


def sellers_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = LOCAL_RADIUS_KM
) -> DataFrame:
    """Count sellers within ``radius_km`` (50 km by default) of each customer zip."""
    raw = read_exports(spark, data_dir)
    return compute_local_supply(
        raw.customers, raw.sellers, zip_positions(raw.geolocation), radius_km
    )


def nearer_seller_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's total distance if it were always shipped from the nearest seller."""
    return compute_sourcing_savings(locate_items(read_cleaned(spark, data_dir)))
