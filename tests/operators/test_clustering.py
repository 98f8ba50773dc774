import numpy as np
import pytest

from marketmile.operators.clustering import fit_k_means, standardise_features
from marketmile.operators.geomedian import compute_geometric_medians
from tests.support import assert_rows_equal, pairwise_distances_km


def test_k_means_finds_weighted_centroids_of_separated_clusters(spark):
    cluster_origins = [(0.0, 0.0), (50.0, 0.0), (0.0, 50.0)]
    rows = [
        (x + dx, y, w) for x, y in cluster_origins for dx, w in ((0.0, 3), (4.0, 1))
    ]
    points_df = spark.createDataFrame(rows, "x double, y double, w int")
    centroids = fit_k_means(points_df, ["x", "y"], 3, 1e-9, weight="w")
    assert_rows_equal(centroids.tolist(), [(1.0, 0.0), (51.0, 0.0), (1.0, 50.0)])


def test_k_means_returns_k_centroids_despite_extreme_outlier(spark):
    points_df = spark.createDataFrame(
        [(float(x),) for x in (0, 1, 10, 11, 20, 21, 1e9)], "x double"
    )
    assert len(np.unique(fit_k_means(points_df, ["x"], 4, 1e-9))) == 4


def test_k_means_caps_centroids_at_distinct_point_count(spark):
    points_df = spark.createDataFrame([(0.1,), (0.1,), (0.1,), (0.7,)], "x double")
    assert_rows_equal(fit_k_means(points_df, ["x"], 5, 1e-9).tolist(), [(0.1,), (0.7,)])


def test_constant_feature_is_standardised_to_zero(spark):
    points_df = spark.createDataFrame([(1, 0.1), (3, 0.1)], "x int, y double")
    assert_rows_equal(
        standardise_features(points_df, ["x", "y"]), [(-1.0, 0.0), (1.0, 0.0)]
    )


def test_geometric_median_is_no_worse_than_grid_search(spark):
    rng = np.random.default_rng(2)
    cases = {
        "one place": [(10.0, 20.0, 5)],
        "a majority place": [(0.0, 0.0, 11), (5.0, 5.0, 5), (-3.0, 9.0, 5)],
        "nearly a majority": [(0.0, 0.0, 1400), (5.0, 5.0, 1000), (-5.0, 5.0, 1000)],
        "date line": [(1.0, 179.0, 1), (-1.0, -179.0, 1), (3.0, -178.0, 1)],
        "antipodes": [(0.0, 0.0, 1), (0.0, 180.0, 1)],
        "ring about the pole": [(40.0, lng, 1) for lng in (0.0, 90.0, 180.0, -90.0)],
    }
    for index in range(10):
        points = rng.uniform([-90, -180], [90, 180], (25, 2)).tolist()
        cases[f"whole globe {index}"] = [
            (*point, int(rng.integers(1, 9))) for point in points
        ]
    rows = [(name, *point) for name, points in cases.items() for point in points]
    df = spark.createDataFrame(rows, "name string, lat double, lng double, w long")
    grid = [(lat, lng) for lat in range(-90, 91) for lng in range(-180, 180)]

    for median in compute_geometric_medians(df, "name", "w").collect():
        points, weights = [p[:2] for p in cases[median.name]], [
            p[2] for p in cases[median.name]
        ]
        mean_distances = np.average(
            pairwise_distances_km([(median.lat, median.lng), *points, *grid], points),
            1,
            weights,
        )
        assert median.w == sum(weights)
        assert median.mean_km == pytest.approx(mean_distances[0], abs=1e-6)
        assert median.mean_km <= mean_distances.min() + 1e-4, median.name
