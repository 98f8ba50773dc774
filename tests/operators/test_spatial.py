from random import Random

import numpy as np
import pytest

from marketmile.operators import spatial
from marketmile.operators.spatial import (
    fine_grid_cell_id,
    find_nearest_sites,
    join_within_radius,
)
from tests.support import assert_rows_equal, get_final_plan, pairwise_distances_km

POINT_SCHEMA = "point int, lat double, lng double"
SITE_SCHEMA = "site int, site_lat double, site_lng double"


def random_points(seed, count):
    """Sample points from a dense city, the whole globe, a pole and both sides of the date line."""
    rng = Random(seed)
    region_samplers = [
        lambda: (rng.gauss(-23.5, 0.1), rng.gauss(-46.6, 0.1)),
        lambda: (rng.gauss(-23.5, 0.001), rng.gauss(-46.6, 0.001)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(89.7, 90), rng.uniform(-180, 180)),
        lambda: (rng.gauss(0, 0.2), rng.choice([-1, 1]) * rng.uniform(179.7, 180)),
    ]
    return [rng.choice(region_samplers)() for _ in range(count)]


def make_indexed_df(spark, points, schema):
    return spark.createDataFrame(
        [(index, *point) for index, point in enumerate(points)], schema
    )


@pytest.mark.parametrize("radius_km", [0.0, 5.0, 50.0, 21_000.0])
def test_radius_join_matches_brute_force(spark, radius_km):
    points = random_points(1, 120)
    sites = random_points(2, 80) + points[:5]
    distances_km = pairwise_distances_km(points, sites)
    pairs_df = join_within_radius(
        make_indexed_df(spark, points, POINT_SCHEMA),
        make_indexed_df(spark, sites, SITE_SCHEMA),
        radius_km,
    )
    expected = [
        (a, b, distances_km[a, b].item())
        for a, b in np.argwhere(distances_km <= radius_km).tolist()
    ]
    assert_rows_equal(pairs_df.select("point", "site", "distance_km"), expected)


@pytest.mark.parametrize("site_count", [0, 1, 900])
def test_nearest_site_matches_brute_force(spark, site_count):
    points = random_points(3, 300)
    sites = random_points(4, site_count) * 2
    nearest_df = find_nearest_sites(
        make_indexed_df(spark, points, POINT_SCHEMA),
        make_indexed_df(spark, sites, SITE_SCHEMA),
        "site",
    )
    expected = [
        (point_id, distances_km.argmin().item(), distances_km.min().item())
        for point_id, distances_km in enumerate(pairwise_distances_km(points, sites))
        if sites
    ]
    assert_rows_equal(nearest_df.select("point", "site", "distance_km"), expected)
    assert "NestedLoop" not in get_final_plan(
        nearest_df
    ) and "Cartesian" not in get_final_plan(nearest_df)


def test_nearest_site_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(spatial, "SITES_PER_LEAF", 1)
    for sites in ([(0.0, 1.0), (0.0, -1.0)], [(0.0, -1.0), (0.0, 1.0)]):
        nearest_df = find_nearest_sites(
            make_indexed_df(spark, [(0.0, 0.0)], POINT_SCHEMA),
            make_indexed_df(spark, sites, SITE_SCHEMA),
            "site",
        )
        assert nearest_df.first().site == 0


def test_nearest_site_respects_join_key_for_dense_and_sparse_groups(spark):
    sites_by_key = {"crowded": random_points(5, 600), "sparse": random_points(6, 3)}
    coords = random_points(7, 60)
    point_rows = [
        (key, index, *coord)
        for key in (*sites_by_key, "none")
        for index, coord in enumerate(coords)
    ]
    site_rows = [
        (key, index, *coord)
        for key in sites_by_key
        for index, coord in enumerate(sites_by_key[key])
    ]
    nearest_df = find_nearest_sites(
        spark.createDataFrame(point_rows, f"key string, {POINT_SCHEMA}"),
        spark.createDataFrame(site_rows, f"key string, {SITE_SCHEMA}"),
        "site",
        ["key"],
    )
    expected = [
        (key, point_id, distances_km.argmin().item())
        for key in sites_by_key
        for point_id, distances_km in enumerate(
            pairwise_distances_km(coords, sites_by_key[key])
        )
    ]
    assert_rows_equal(nearest_df.select("key", "point", "site"), expected)


def test_points_in_same_fine_grid_cell_are_within_radius(spark):
    points = random_points(8, 800)
    rows = (
        make_indexed_df(spark, points, POINT_SCHEMA)
        .select(fine_grid_cell_id("lat", "lng", 5.0))
        .collect()
    )
    cell_ids = np.array([row[0] for row in rows])
    assert (
        2.5
        < pairwise_distances_km(points, points)[cell_ids[:, None] == cell_ids].max()
        <= 5.0
    )
