"""Weighted k-means that needs only a few passes over the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in the grid summary used to initialise the centres.
SUMMARY_CELLS = 262_144
RESTARTS = 12
MAX_PASSES = 300


def standardise_features(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and variance 1, or to 0 if it is constant. Takes one pass."""
    statistics = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in features
    ]
    scaled = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, points.agg(*statistics).first())
    }
    return points.withColumns(scaled)


def fit_k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float,
    weight: str | None = None,
    seed: int = 0,
) -> np.ndarray:
    """Fit ``k`` centres, each within ``tolerance`` of the weighted mean of its cluster.

    Fewer are returned only if there are fewer distinct points. Features must be finite, and
    ``points`` must be cheap to rescan. Restarts are key to a good fit but expensive on a large
    table, so they run on a small grid summary of all points. Lloyd's iterations over the full
    data then start close to convergence.
    """
    weight_expr = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    points = points.select(*features, weight_expr.alias("_mass"))
    summary = _build_grid_summary(points, features)
    if len(summary) == 0:
        return np.empty((0, len(features)))
    centres = _fit_with_restarts(
        summary[:, 1:], summary[:, 0], k, np.random.default_rng(seed)
    )

    for _ in range(MAX_PASSES):
        clusters = points.groupBy(nearest_centre(features, centres).alias("_cluster"))
        means = np.array(sorted(clusters.agg(*_weighted_means(features)).collect()))[
            :, 1:
        ]
        converged = (
            len(means) == len(centres)
            and _max_centre_shift(means, centres) <= tolerance
        )
        new_centre = (
            _find_farthest_point(points, features, means) if len(means) < k else None
        )
        if new_centre is not None:
            means = np.vstack([means, new_centre])
        elif converged:
            return centres
        centres = means
    raise RuntimeError(
        f"k-means did not settle to {tolerance} within {MAX_PASSES} passes"
    )


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 1-based index of the row's nearest centre, breaking ties by lowest index."""
    if len(centres) == 0:
        return F.lit(None).cast("int")
    costs = _centre_costs(features, centres)
    return F.array_position(costs, F.array_min(costs)).cast("int")


def _centre_costs(features: Sequence[str], centres: np.ndarray) -> Column:
    # Build one SQL string: the Column API would make hundreds of JVM calls on every iteration.
    costs = [
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)" for name, value in zip(features, centre)
        )
        for centre in centres.tolist()
    ]
    return F.expr(f"array({', '.join(costs)})")


def _weighted_means(features: Sequence[str]) -> list[Column]:
    return [F.sum(F.col(name) * F.col("_mass")) / F.sum("_mass") for name in features]


def _max_centre_shift(new_centres: np.ndarray, old_centres: np.ndarray) -> float:
    return np.linalg.norm(new_centres - old_centres, axis=1).max()


def _build_grid_summary(points: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Bin the points into a grid and return the total weight and mean of each non-empty cell."""
    bounds = points.agg(
        F.array(*map(F.min, features)), F.array(*map(F.max, features))
    ).first()
    if bounds[0][0] is None:
        return np.empty((0, len(features) + 1))
    max_bin = int(SUMMARY_CELLS ** (1 / len(features))) - 1
    bin_cols = [
        F.floor((F.col(name) - low) / ((high - low) or 1.0) * max_bin).alias(
            f"_step_{name}"
        )
        for name, low, high in zip(features, *bounds)
    ]
    cells = points.groupBy(*bin_cols).agg(F.sum("_mass"), *_weighted_means(features))
    return np.array(sorted(cells.collect()))[:, len(features) :]


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> list | None:
    """Return the point farthest from its nearest centre, or None if all points lie on a centre."""
    cost = F.array_min(_centre_costs(features, centres))
    farthest = points.agg(F.max(F.struct(cost, *features))).first()[0]
    return (
        list(farthest[1:])
        if farthest[0] > 1e-24 * (1 + np.square(centres).max())
        else None
    )


def _fit_with_restarts(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(
            np.square(coords[:, None] - centre_coords)
            for coords, centre_coords in zip(cells.T, centres.T)
        )

    def init_k_means_plus_plus() -> np.ndarray:
        initial_centres, sampling_weights = [], weights
        while len(initial_centres) < k and sampling_weights.sum() > 0:
            initial_centres.append(
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ]
            )
            sampling_weights = weights * squared_distances(
                np.array(initial_centres)
            ).min(axis=1)
        return np.array(initial_centres)

    def run_lloyd(centres: np.ndarray) -> np.ndarray:
        for _ in range(MAX_PASSES):
            labels = squared_distances(centres).argmin(axis=1)
            cluster_weights = np.bincount(labels, weights)
            sums = np.column_stack(
                [np.bincount(labels, weights * coords) for coords in cells.T]
            )
            means = (
                sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
            )
            if np.array_equal(means, centres):
                break
            centres = means
        return centres

    trials = [run_lloyd(init_k_means_plus_plus()) for _ in range(RESTARTS)]
    best_centres = min(
        trials, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return np.array(sorted(best_centres.tolist()))
