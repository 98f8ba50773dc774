"""Aggregate noisy geolocation samples into one position and one city name per zip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.geo import great_circle_km
from marketmile.functions.numbers import is_finite
from marketmile.functions.text import normalise_name
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.operators.ordering import exact_medians, scan_slices, sort_into_slices
from marketmile.operators.reshape import union_with_labels
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import (
    CUSTOMER_ZIP,
    SAMPLE_LAT,
    SAMPLE_LNG,
    SAMPLE_ZIP,
    SELLER_ZIP,
)
from marketmile.sources.scratch import checkpoint
from marketmile.sources.stores import TableStore, publish

OUTLIER_THRESHOLD_KM = 50.0


def summarise_zips(samples: DataFrame) -> DataFrame:
    """Compute each zip's centroid, ``row_count`` and ``point_count`` (finite only) in one pass."""
    means = [F.avg(name).alias(name) for name in (SAMPLE_LAT, SAMPLE_LNG)]
    point_count = F.count_if(is_finite(SAMPLE_LAT) & is_finite(SAMPLE_LNG)).alias(
        "point_count"
    )
    return samples.groupBy(SAMPLE_ZIP).agg(
        *means, F.count("*").alias("row_count"), point_count
    )


def mean_points(samples: DataFrame) -> DataFrame:
    """Compute zip centroids, ignoring nulls per coordinate but keeping duplicates and outliers."""
    return summarise_zips(samples).drop("row_count", "point_count")


def zip_positions(samples: DataFrame) -> DataFrame:
    """Return ``zip``, ``lat`` and ``lng`` for non-null zips with a finite centroid."""
    centroids = mean_points(samples).toDF("zip", "lat", "lng")
    return centroids.where(
        F.col("zip").isNotNull() & is_finite("lat") & is_finite("lng")
    )


def count_samples(samples: DataFrame) -> DataFrame:
    """Count samples per zip. As with ``COUNT(zip)``, the null group reports 0."""
    count = F.when(F.isnotnull(SAMPLE_ZIP), F.col("row_count")).otherwise(0)
    return summarise_zips(samples).select(SAMPLE_ZIP, count.alias("sample_count"))


def compute_median_points(
    samples: DataFrame, outlier_threshold_km: float = OUTLIER_THRESHOLD_KM
) -> DataFrame:
    """Compute the median of each zip's distinct valid points and count the outliers."""
    is_valid = F.col("zip").isNotNull() & (F.abs("lat") <= 90) & (F.abs("lng") <= 180)
    points = samples.select(SAMPLE_ZIP, SAMPLE_LAT, SAMPLE_LNG).toDF(
        "zip", "lat", "lng"
    )
    points = checkpoint(points.where(is_valid).distinct())
    medians = exact_medians(points, ["zip"], ["lat", "lng"]).toDF(
        "zip", "median_lat", "median_lng"
    )
    is_outlier = (
        great_circle_km("lat", "lng", "median_lat", "median_lng") > outlier_threshold_km
    )
    return (
        skew_join(points, materialize_lookup_table(medians), "zip")
        .groupBy("zip", "median_lat", "median_lng")
        .agg(
            F.count("*").alias("point_count"),
            F.count_if(is_outlier).alias("stray_count"),
        )
        .select("zip", "point_count", "median_lat", "median_lng", "stray_count")
    )


def get_most_frequent_cities(samples: DataFrame) -> DataFrame:
    """Return each zip's most frequent normalised city name, breaking ties alphabetically.

    Spellings are counted first, so each is normalised once per zip rather than once per sample.
    """
    spelling_counts = (
        samples.where(
            F.col(SAMPLE_ZIP).isNotNull() & F.col("geolocation_city").isNotNull()
        )
        .groupBy(F.col(SAMPLE_ZIP).alias("zip"), "geolocation_city")
        .count()
    )
    city_counts = (
        spelling_counts.withColumn("city", normalise_name("geolocation_city"))
        .where(F.col("city") != "")
        .groupBy("zip", "city")
        .agg(F.sum("count").alias("rows"))
    )
    return city_counts.groupBy("zip").agg(
        F.min_by("city", F.struct(-F.col("rows"), "city")).alias("city"),
        F.max("rows").alias("city_rows"),
        F.sum("rows").alias("named_rows"),
        F.count("*").alias("name_count"),
    )


def get_referenced_zips(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return every non-null customer and seller ``zip``, labelled with its ``role``."""
    zips_by_role = {
        "customer": customers.select(CUSTOMER_ZIP),
        "seller": sellers.select(SELLER_ZIP),
    }
    return union_with_labels(
        "role", {role: zips.toDF("zip") for role, zips in zips_by_role.items()}
    ).dropna()


def impute_zip_positions(zips: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each distinct zip's position, imputing missing ones from the numerically nearest zip.

    Numerically close zips are also geographically close. Ties go to the lower zip.
    """
    requested_zips = zips.select("zip", F.lit(True).alias("wanted"))
    known_positions = positions.select(
        "zip", F.struct("zip", "lat", "lng").alias("own")
    )
    sorted_zips = sort_into_slices(
        requested_zips.distinct().join(known_positions, "zip", "full"), "zip"
    )
    with_neighbours = scan_slices(
        sorted_zips, previous={"below": F.col("own")}, following={"above": F.col("own")}
    )
    zip_number = F.col("zip").cast("long")
    next_is_closer = F.col("above.zip") - zip_number < zip_number - F.col("below.zip")
    source = F.coalesce("own", F.when(next_is_closer, F.col("above")), "below", "above")
    return with_neighbours.where("wanted").select(
        "zip",
        source["zip"].alias("source_zip"),
        source["lat"].alias("lat"),
        source["lng"].alias("lng"),
    )


def zip_centroids(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish one centroid per zip as ``geolocation_df``, sorted by zip."""
    centroids = mean_points(read_exports(spark, data_dir).geolocation)
    return publish("geolocation_df", centroids.orderBy(SAMPLE_ZIP), store)


def zip_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per zip, which is the fan-out of a join on the raw table."""
    return count_samples(read_exports(spark, data_dir).geolocation)


def robust_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a median point per zip that is robust to duplicate samples and outliers."""
    return compute_median_points(read_exports(spark, data_dir).geolocation)


def zip_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent normalised city name for each zip."""
    return get_most_frequent_cities(read_exports(spark, data_dir).geolocation)


def fill_missing_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a position for every customer and seller zip, imputed where missing."""
    raw = read_exports(spark, data_dir)
    return impute_zip_positions(
        get_referenced_zips(raw.customers, raw.sellers), zip_positions(raw.geolocation)
    )
