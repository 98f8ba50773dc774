"""Estimate the freight tariff from observed charges."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.plans.cleaning.products import WEIGHT
from marketmile.plans.reports.located import locate_items, filter_known_distance
from marketmile.plans.reports.staged import cleaned
from marketmile.sources.exports import read_exports

# Relative tolerances for treating features as constant or collinear despite numerical noise.
_VARIANCE_TOLERANCE = 1e-18
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariff(located_items: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of freight on distance (km) and weight (kg); return one row.

    The fit is solved from covariances in a single pass. It is null if there is no unique solution,
    that is, if distance or weight is constant or the two are collinear.
    """
    charges = (
        filter_known_distance(located_items)
        .where(F.isnotnull("freight_value"))
        .join(products.where(F.isnotnull(WEIGHT)), "product_id")
        .select(
            "distance_km", F.col(WEIGHT) / 1000, F.col("freight_value").cast("double")
        )
        .toDF("km", "kg", "fee")
    )
    column_pairs = combinations_with_replacement(charges.columns, 2)
    moments = charges.agg(
        F.count("*").alias("item_count"),
        *(F.avg(name).alias(name) for name in charges.columns),
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in column_pairs),
    )

    def cov(a: str, b: str) -> Column:
        return F.col(f"{a}_{b}")

    km, kg, per_km, per_kg = map(F.col, ("km", "kg", "per_km", "per_kg"))
    variance_product = cov("km", "km") * cov("kg", "kg")
    determinant = variance_product - cov("km", "kg") ** 2
    has_unique_solution = (
        (cov("km", "km") > _VARIANCE_TOLERANCE * km**2)
        & (cov("kg", "kg") > _VARIANCE_TOLERANCE * kg**2)
        & (determinant > _COLLINEARITY_TOLERANCE * variance_product)
    )

    def solve_slope(feature: str, other: str) -> Column:
        numerator = cov(feature, "fee") * cov(other, other) - cov(other, "fee") * cov(
            "km", "kg"
        )
        return F.when(has_unique_solution, numerator / determinant)

    residual_variance = (
        cov("fee", "fee") - per_km * cov("km", "fee") - per_kg * cov("kg", "fee")
    )
    return moments.withColumns(
        {"per_km": solve_slope("km", "kg"), "per_kg": solve_slope("kg", "km")}
    ).select(
        "item_count",
        (F.col("fee") - per_km * km - per_kg * kg).alias("intercept"),
        per_km,
        per_kg,
        F.sqrt(F.abs(residual_variance)).alias("rmse"),
    )


def freight_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base freight charge and the rates per kilometre and per kilogram."""
    raw = read_exports(spark, data_dir)
    return fit_tariff(locate_items(cleaned(raw)), raw.products)
