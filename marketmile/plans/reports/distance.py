"""Seller-to-customer distance reports, per item and per seller state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import nan_to_null, safe_divide, total
from marketmile.plans.reports.located import locate_items, filter_known_distance
from marketmile.plans.reports.staged import read_cleaned
from marketmile.sources.scratch import checkpoint
from marketmile.sources.stores import TableStore, publish

ITEM_DISTANCE_TABLE = "seller_customer_distance"
STATE_DISTANCE_TABLE = "seller_average_distance"
ITEM_DISTANCE_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "seller_id",
    "distance_km",
)

# This state's mean distance is used to impute the mean for states that have none.
FALLBACK_STATE = "SP"
PREVIEW_ROWS = 20


def sum_distances_by_state(located: DataFrame) -> DataFrame:
    """Aggregate distance sums and counts by seller state. Results are additive across batches."""
    return located.groupBy("seller_state").agg(
        F.count("product_id").alias("product_count"),
        total("distance_km").alias("km_sum"),
        F.count("distance_km").alias("km_count"),
        total(_fallback_contribution_km()).alias("anchor_km_sum"),
        F.count(_fallback_contribution_km()).alias("anchor_km_count"),
    )


def compute_mean_distance_by_state(
    sums: DataFrame, fallback_state: str = FALLBACK_STATE
) -> DataFrame:
    """Compute each state's mean distance, replacing a null or NaN mean with the fallback mean."""
    sums = checkpoint(sums)
    fallback_row = sums.where(F.col("seller_state") == fallback_state)
    fallback_mean = fallback_row.select(
        safe_divide("anchor_km_sum", "anchor_km_count")
    ).scalar()
    mean = F.coalesce(nan_to_null(safe_divide("km_sum", "km_count")), fallback_mean)
    return sums.select("seller_state", mean.alias("avg_distance_km"), "product_count")


def compute_fallback_mean(
    located: DataFrame, fallback_state: str = FALLBACK_STATE
) -> DataFrame:
    """Return the count and mean of the fallback state's positive distances, floored to whole km."""
    return located.where(F.col("seller_state") == fallback_state).agg(
        F.count(_fallback_contribution_km()).alias("item_count"),
        F.avg(_fallback_contribution_km()).alias("avg_distance_km"),
    )


def get_top_items_by_distance(
    located: DataFrame, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top items by distance, ranked deterministically by nearest metre, then by ids."""
    sort_keys = [
        F.round("distance_km", 3).desc(),
        "order_id",
        "product_id",
        "seller_id",
    ]
    top_items = (
        filter_known_distance(located)
        .select(*ITEM_DISTANCE_COLUMNS)
        .orderBy(*sort_keys)
        .limit(count)
    )
    return top_items.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )


def _fallback_contribution_km() -> Column:
    """Return the floored distance for the fallback mean. A 0 maps to null and NaN maps to 0."""
    distance = F.col("distance_km")
    return F.when(distance > 0, F.floor(F.nanvl(distance, F.lit(0.0))))


def seller_customer_distance(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish the seller-to-customer distance of every sold item."""
    located = locate_items(read_cleaned(spark, data_dir))
    return publish(ITEM_DISTANCE_TABLE, located.select(*ITEM_DISTANCE_COLUMNS), store)


def seller_state_distance(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    fallback_state: str = FALLBACK_STATE,
) -> DataFrame:
    """Publish the mean delivery distance and item count per seller state."""
    sums = sum_distances_by_state(locate_items(read_cleaned(spark, data_dir)))
    return publish(
        STATE_DISTANCE_TABLE,
        compute_mean_distance_by_state(sums, fallback_state),
        store,
    )


def anchor_mean_distance(
    spark: SparkSession, data_dir: str, fallback_state: str = FALLBACK_STATE
) -> DataFrame:
    """Return the state report's fallback mean distance and the number of items it is based on."""
    return compute_fallback_mean(
        locate_items(read_cleaned(spark, data_dir)), fallback_state
    )


def longest_deliveries(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the longest-distance deliveries (20 by default), to help spot bad coordinates."""
    return get_top_items_by_distance(locate_items(read_cleaned(spark, data_dir)), count)
