"""Reports for lookup table maintainers on missing or incorrect entries and their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.geo import great_circle_km
from marketmile.functions.numbers import is_finite, total
from marketmile.functions.text import collapse_whitespace
from marketmile.operators.reshape import money_as_double
from marketmile.plans.cleaning.geolocation import (
    mean_points,
    compute_median_points,
    zip_positions,
    get_referenced_zips,
)
from marketmile.plans.cleaning.products import ENGLISH_NAME, WEIGHT, with_english_name
from marketmile.plans.reports.located import get_paid_items
from marketmile.plans.reports.staged import cleaned
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import CATEGORY

MAX_DRIFT_KM = 10.0


def find_zips_without_position(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Find referenced zips with ``no_samples`` or ``no_coordinates``, with customer and seller counts."""
    centroids = mean_points(geolocation).toDF("zip", "lat", "lng")
    has_coordinates = F.coalesce(is_finite("lat") & is_finite("lng"), F.lit(False))
    problem = F.when(F.isnull("usable"), "no_samples").when(
        ~F.col("usable"), "no_coordinates"
    )
    return (
        get_referenced_zips(customers, sellers)
        .groupBy("zip")
        .agg(
            F.count_if(F.col("role") == "customer").alias("customer_count"),
            F.count_if(F.col("role") == "seller").alias("seller_count"),
        )
        .join(centroids.select("zip", has_coordinates.alias("usable")), "zip", "left")
        .select("zip", problem.alias("problem"), "customer_count", "seller_count")
        .where(F.isnotnull("problem"))
    )


def find_drifted_centroids(
    geolocation: DataFrame, max_drift_km: float = MAX_DRIFT_KM
) -> DataFrame:
    """Find zips whose centroid, which the reports use, is over ``max_drift_km`` from their median point."""
    drift_km = great_circle_km("lat", "lng", "median_lat", "median_lng")
    return (
        zip_positions(geolocation)
        .join(compute_median_points(geolocation), "zip")
        .select("zip", drift_km.alias("drift_km"), "point_count", "stray_count")
        .where(F.col("drift_km") > max_drift_km)
    )


def find_untranslated_categories(
    products: DataFrame, translation: DataFrame, paid_items: DataFrame
) -> DataFrame:
    """Find categories with no English name, with their excluded totals and a suggested translation.

    Totals cover only items excluded solely by the missing translation: ``paid_items`` whose product
    has a weight. ``sales`` is their total price, and ``revenue`` is what the revenue reports would
    gain. The suggestion comes from a lookup entry that differs only in case or whitespace.
    """
    normalized_category = F.lower(collapse_whitespace(CATEGORY, trim=True)).alias(
        "spelling"
    )
    suggestions = translation.groupBy(normalized_category).agg(
        F.min(ENGLISH_NAME).alias("suggested_name")
    )
    sales = paid_items.groupBy("product_id").agg(
        F.sum("price").alias("sales"), F.sum("paid").alias("revenue")
    )
    excluded_totals = [
        total(F.when(F.isnotnull(WEIGHT), sales[name])).alias(name)
        for name in ("sales", "revenue")
    ]
    return (
        with_english_name(products, translation)
        .where(F.isnotnull(CATEGORY) & F.isnull(ENGLISH_NAME))
        .join(sales, "product_id", "left")
        .groupBy(CATEGORY, normalized_category)
        .agg(F.count("*").alias("product_count"), *excluded_totals)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def unlocated_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zips with missing coordinates and the number of customers and sellers affected."""
    raw = read_exports(spark, data_dir)
    return find_zips_without_position(raw.customers, raw.sellers, raw.geolocation)


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zips where outliers shift the centroid by more than 10 km, distorting their distances."""
    return find_drifted_centroids(read_exports(spark, data_dir).geolocation)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories missing from the translation lookup and the sales excluded as a result."""
    raw = read_exports(spark, data_dir)
    paid_items = get_paid_items(cleaned(raw))
    return money_as_double(
        find_untranslated_categories(raw.products, raw.category_translation, paid_items)
    )
