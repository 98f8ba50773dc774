import numpy as np
import pandas as pd
import pytest

from marketmile.operators import geomedian
from tests.support import pairwise_distances_km

RANDOM = np.random.default_rng(0)


def random_sphere_points(count):
    latitudes = np.degrees(np.arcsin(RANDOM.uniform(-1, 1, count)))
    return np.column_stack([latitudes, RANDOM.uniform(-180, 180, count)])


def hubs_of(spark, groups):
    points_pdf = pd.concat(
        pd.DataFrame(points, columns=["lat", "lng"]).assign(key=key, weight=1)
        for key, points in enumerate(groups)
    )
    return geomedian.compute_geometric_medians(
        spark.createDataFrame(points_pdf), "key", "weight"
    ).collect()


def test_finds_global_minimum_for_points_across_the_sphere(spark):
    groups = [random_sphere_points(n) for n in (2, 5, 12, 40)]
    candidates = random_sphere_points(20_000)
    for median in hubs_of(spark, groups):
        points = groups[median.key]
        assert (
            median.mean_km
            <= pairwise_distances_km([*candidates, *points], points).mean(axis=1).min()
            + 0.01
        )


def test_raises_when_descent_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(geomedian, "MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not converge"):
        hubs_of(spark, [[(0.0, 0.0), (0.0, 10.0), (7.0, 3.0)]])
