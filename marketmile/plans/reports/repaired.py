"""Staged tables with missing values imputed instead of dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.plans.cleaning.geolocation import (
    impute_zip_positions,
    compute_median_points,
    get_referenced_zips,
)
from marketmile.plans.cleaning.products import impute_measures, translate_products
from marketmile.plans.reports.distance import (
    compute_mean_distance_by_state,
    sum_distances_by_state,
)
from marketmile.plans.reports.located import locate_items
from marketmile.plans.reports.staged import CENTROIDS, PRODUCTS, StagedTables, cleaned
from marketmile.sources.exports import Exports, read_exports
from marketmile.sources.schemas import CATEGORY, SAMPLE_LAT, SAMPLE_LNG, SAMPLE_ZIP


def repaired(raw: Exports) -> StagedTables:
    """Build staged tables with imputed values, so the reports drop as few items as possible.

    Seller strings are trimmed. Each zip uses its median coordinates, or those of the numerically
    nearest zip if it has none. Missing measures are imputed for products that have a category.
    """
    get_cleaned_table = cleaned(raw, trim=True)

    def build_centroids() -> DataFrame:
        medians = compute_median_points(raw.geolocation).select(
            "zip", "median_lat", "median_lng"
        )
        zips = get_referenced_zips(raw.customers, raw.sellers)
        imputed = impute_zip_positions(zips, medians.toDF("zip", "lat", "lng"))
        return imputed.select("zip", "lat", "lng").toDF(
            SAMPLE_ZIP, SAMPLE_LAT, SAMPLE_LNG
        )

    def build_products() -> DataFrame:
        translated = translate_products(raw.products, raw.category_translation)
        categories = translated.where(F.isnotnull(CATEGORY)).select(
            "product_id", CATEGORY
        )
        return impute_measures(raw.products).join(categories, "product_id")

    overrides = {CENTROIDS: build_centroids, PRODUCTS: build_products}
    return lambda name: (
        overrides[name]() if name in overrides else get_cleaned_table(name)
    )


def repaired_state_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean distance by state, correcting for outliers, missing zips and untrimmed states."""
    located = locate_items(repaired(read_exports(spark, data_dir)))
    return compute_mean_distance_by_state(sum_distances_by_state(located))
