"""Geometric median on the sphere: the point minimising the mean distance to a set of locations."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmile.functions.geo import EARTH_RADIUS_KM, to_unit_vector

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The job fails if the solver has not converged after this many iterations.
MAX_STEPS = 100_000
_NUM_TOP_WEIGHT_STARTS = 16
# Every point on the sphere is within _COVER_GAP radians of one of the evenly spaced global starts.
_COVER_GAP, _GLOBAL_STARTS = 0.125, 512
# In radians. Points within a few millimetres of each other are treated as identical.
_SAME_POINT_TOLERANCE = 1e-9
# Gradient norm at which to stop. The relative error in mean distance is then about as small.
_FLATNESS_TOLERANCE = 1e-6


def compute_geometric_medians(locations: DataFrame, key: str, weight: str) -> DataFrame:
    """Compute each key's total ``weight``, geometric median (``lat``, ``lng``) and ``mean_km``.

    ``mean_km`` is the weighted mean distance to the median. ``locations`` must have finite ``lat``
    and ``lng`` and an integer weight. Each key is solved in a single task, so its locations must be
    a bounded set, such as zip codes weighted by customer count.
    """
    key_type = locations.schema[key].dataType.simpleString()
    vectors = locations.select(key, weight, *to_unit_vector("lat", "lng")).toDF(
        "key", "weight", *"xyz"
    )
    medians = vectors.groupBy("key").applyInPandas(
        _solve_group,
        f"key {key_type}, weight long, x double, y double, z double, arc double",
    )
    return medians.select(
        F.col("key").alias(key),
        F.col("weight").alias(weight),
        F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("lat"),
        F.degrees(F.atan2("y", "x")).alias("lng"),
        (F.col("arc") * EARTH_RADIUS_KM).alias("mean_km"),
    )


def _solve_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["weight", "x", "y", "z"], ascending=False)
    locations = group[["x", "y", "z"]].to_numpy()
    weights = (group["weight"] / group["weight"].sum()).to_numpy()

    def mean_angle(point: np.ndarray) -> float:
        return weights @ _compute_angles_and_headings(locations, point)[0]

    # The optimum is often a heavily weighted location, to which the solver converges slowly.
    initial_points = list(locations[:_NUM_TOP_WEIGHT_STARTS])
    centroid = weights @ locations
    if np.linalg.norm(centroid) > _SAME_POINT_TOLERANCE:
        initial_points.append(centroid / np.linalg.norm(centroid))
    best = _run_weiszfeld(locations, weights, min(initial_points, key=mean_angle))

    # The minimum is unique if all locations are within 45 degrees of some point. Otherwise a better
    # one may exist, but only near starts that are almost as good: the gradient norm is at most 1.
    if _compute_angles_and_headings(locations, best)[0].max() >= np.pi / 4:
        for start in sorted(
            [*initial_points, *_generate_fibonacci_sphere(_GLOBAL_STARTS)],
            key=mean_angle,
        ):
            if mean_angle(start) < mean_angle(best) + _COVER_GAP:
                best = min(
                    best, _run_weiszfeld(locations, weights, start), key=mean_angle
                )
    return pd.DataFrame(
        [(group["key"].iloc[0], group["weight"].sum(), *best, mean_angle(best))]
    )


def _run_weiszfeld(
    locations: np.ndarray, weights: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Run Weiszfeld's algorithm, with the Vardi-Zhang rule for iterates on an input location."""
    for _ in range(MAX_STEPS):
        angles, headings = _compute_angles_and_headings(locations, point)
        non_coincident = angles > _SAME_POINT_TOLERANCE
        neg_gradient = weights[non_coincident] @ headings[non_coincident]
        slope = np.linalg.norm(neg_gradient) - weights[~non_coincident].sum()
        if slope <= _FLATNESS_TOLERANCE:
            return point
        heading = neg_gradient / np.linalg.norm(neg_gradient)
        step_size = slope / (weights[non_coincident] / angles[non_coincident]).sum()
        # The step is far too small near an input location, so double it while the cost decreases.
        origin, best_cost = point, weights @ angles
        while step_size < np.pi:
            candidate = origin * np.cos(step_size) + heading * np.sin(step_size)
            candidate /= np.linalg.norm(candidate)
            cost = weights @ _compute_angles_and_headings(locations, candidate)[0]
            if cost >= best_cost:
                break
            point = candidate
            best_cost = cost
            step_size = 2 * step_size
        if point is origin:
            return point
    raise RuntimeError(f"the search for a hub did not converge in {MAX_STEPS} steps")


def _compute_angles_and_headings(
    locations: np.ndarray, point: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the angular distance and unit heading from ``point`` to each location."""
    cosines = locations @ point
    tangents = locations - cosines[:, None] * point
    norms = np.linalg.norm(tangents, axis=1)
    return (
        np.arctan2(norms, cosines),
        tangents / np.maximum(norms, _SAME_POINT_TOLERANCE)[:, None],
    )


def _generate_fibonacci_sphere(count: int) -> np.ndarray:
    """Generate unit vectors evenly spaced over the sphere along a golden-angle spiral."""
    z = 1 - (2 * np.arange(count) + 1) / count
    azimuth = np.pi * (3 - np.sqrt(5)) * np.arange(count)
    radius = np.sqrt(1 - z * z)
    return np.column_stack([radius * np.cos(azimuth), radius * np.sin(azimuth), z])
