import math
from random import Random

import pytest

from marketmile.functions.geo import great_circle_km
from tests.support import pairwise_distances_km


def compute_distances(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    return [row[0] for row in df.select(great_circle_km(*"abcd")).collect()]


def test_identical_points_have_zero_distance_at_any_latitude(spark):
    rows = [(step / 11, -46.6, step / 11, -46.6) for step in range(-990, 991)]
    assert set(compute_distances(spark, rows)) == {0.0}


def test_antipodes_are_half_the_circumference_apart(spark):
    rows = [(step / 7, 10.0, -step / 7, -170.0) for step in range(-630, 631)]
    for km in compute_distances(spark, rows):
        assert math.pi * 6371 - 0.001 < km <= math.pi * 6371


def test_distance_is_accurate_and_symmetric(spark):
    rng = Random(1)
    rows = [
        tuple(rng.uniform(-90, 90) * scale for scale in (1, 2, 1, 2))
        for _ in range(200)
    ]
    rows.append((-23.5, -46.6, -23.50001, -46.6))
    expected = [pairwise_distances_km(row[:2], row[2:]).item() for row in rows]
    assert compute_distances(spark, rows) == pytest.approx(expected, rel=1e-8)
    assert compute_distances(spark, rows) == compute_distances(
        spark, [row[2:] + row[:2] for row in rows]
    )


def test_invalid_coordinates_return_null_or_nan(spark):
    rows = [(None, 0.0, 0.0, 0.0), (math.nan, 0.0, 0.0, None)]
    assert compute_distances(spark, rows) == [None, None]
    rows = [(math.nan, 0.0, 0.0, 0.0), (0.0, math.inf, 0.0, -math.inf)]
    assert all(map(math.isnan, compute_distances(spark, rows)))
