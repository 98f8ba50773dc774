"""Delivery network planning: hubs, warehouses and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.operators.clustering import fit_k_means, nearest_centre
from marketmile.operators.geomedian import compute_geometric_medians
from marketmile.operators.graph import connected_components, describe_components
from marketmile.operators.spatial import (
    rename_to_site_columns,
    fine_grid_cell_id,
    join_within_radius,
)
from marketmile.plans.cleaning.geolocation import zip_positions
from marketmile.plans.logistics.supply import count_customers_by_zip
from marketmile.sources.exports import read_exports
from marketmile.sources.scratch import checkpoint

WAREHOUSE_COUNT = 8
SITE_TOLERANCE_DEGREES = 0.005
NEIGHBOUR_RADIUS_KM = 5.0


def locate_hubs(customers: DataFrame, positions: DataFrame) -> DataFrame:
    """Find the point that minimizes the mean distance to each state's geocoded customers.

    Customers are pre-aggregated by zip. Zips have five digits, which bounds the input size per
    state regardless of the customer count.
    """
    customers_with_state = customers.where(F.isnotnull("customer_state"))
    demand = count_customers_by_zip(customers_with_state, positions, "customer_state")
    hubs = compute_geometric_medians(demand, "customer_state", "customer_count")
    return hubs.withColumnsRenamed({"lat": "hub_lat", "lng": "hub_lng"})


def place_warehouses(
    customers: DataFrame, positions: DataFrame, count: int = WAREHOUSE_COUNT
) -> DataFrame:
    """Fit ``count`` sites with customer-weighted k-means and assign each customer zip to the nearest."""
    demand = checkpoint(count_customers_by_zip(customers, positions))
    feature_columns = ("lat", "lng")
    sites = fit_k_means(
        demand, feature_columns, count, SITE_TOLERANCE_DEGREES, weight="customer_count"
    )
    coordinates = [
        F.element_at(F.lit(values.tolist()).cast("array<double>"), F.col("site")).alias(
            name
        )
        for name, values in zip(("site_lat", "site_lng"), sites.T)
    ]
    assigned = demand.withColumn("site", nearest_centre(feature_columns, sites))
    return assigned.select("zip", "customer_count", "site", *coordinates)


def cluster_zips_into_zones(
    positions: DataFrame, neighbour_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group neighbouring zips into zones by connected components and count each zip's neighbours.

    Grid cells are small enough that all zips in a cell are neighbours. The graph therefore uses
    cells as nodes, with a few dozen edges per cell regardless of zip density.
    """
    zips = checkpoint(
        positions.withColumn("cell", fine_grid_cell_id("lat", "lng", neighbour_km))
    )
    location_counts = zips.groupBy(
        "lat", "lng", F.col("cell").alias("other_cell")
    ).count()
    neighbour_counts = checkpoint(
        join_within_radius(zips, rename_to_site_columns(location_counts), neighbour_km)
        .groupBy("zip", "cell", "other_cell")
        .agg(F.sum("count").alias("count"))
    )
    # Every zip matches itself, so self-loops keep isolated cells in the graph.
    edges = neighbour_counts.where(F.col("cell") <= F.col("other_cell")).select(
        "cell", "other_cell"
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "cell"
    )
    members = (
        neighbour_counts.groupBy("zip", "cell")
        .agg((F.sum("count") - 1).alias("neighbour_count"))
        .join(components, "cell")
    )
    zones = describe_components(members, "zip", "zone_id", "zone_size")
    return zones.select("zip", "zone_id", "zone_size", "neighbour_count")


def state_hub_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's hub location, the geometric median of its customers."""
    raw = read_exports(spark, data_dir)
    return locate_hubs(raw.customers, zip_positions(raw.geolocation))


def warehouse_placement(
    spark: SparkSession, data_dir: str, count: int = WAREHOUSE_COUNT
) -> DataFrame:
    """Choose warehouse sites near customers (eight by default) and assign each zip to one."""
    raw = read_exports(spark, data_dir)
    return place_warehouses(raw.customers, zip_positions(raw.geolocation), count)


def delivery_zones(
    spark: SparkSession, data_dir: str, neighbour_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Build contiguous zones by linking zips within ``neighbour_km`` (5 km by default)."""
    return cluster_zips_into_zones(
        zip_positions(read_exports(spark, data_dir).geolocation), neighbour_km
    )
