"""Approximate frequent products (heavy hitters) in the order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmile.operators.sketches import find_frequent_values
from marketmile.sources.exports import read_exports

MIN_FREQUENT_SHARE = 0.002
COUNT_ERROR_SHARE = 0.0005


def find_frequent_products(
    items: DataFrame,
    min_share: float = MIN_FREQUENT_SHARE,
    error: float = COUNT_ERROR_SHARE,
) -> DataFrame:
    """Return all products with at least ``min_share`` of the items.

    The result is approximate and may include products just below the threshold.
    """
    frequent_products = find_frequent_values(items, "product_id", min_share, error)
    return frequent_products.withColumnRenamed("estimate", "item_estimate")


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.2% of all items in one pass, without counting every product."""
    return find_frequent_products(read_exports(spark, data_dir).order_items)
