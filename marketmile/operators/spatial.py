"""Exact distance joins, implemented as equi-joins on grid cells.

Points have the columns ``lat`` and ``lng``, and sites have ``site_lat`` and ``site_lng``; all must
be finite. The grid is a 3D Cartesian grid over the unit sphere, so the joins remain correct at the
poles and across the date line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmile.functions.geo import (
    chord_to_km,
    great_circle_km,
    km_to_chord,
    to_unit_vector,
)
from marketmile.operators.joins import (
    broadcast_if_small,
    materialize_lookup_table,
    skew_join,
)
from marketmile.operators.reshape import union_tables
from marketmile.session import shuffle_partitions
from marketmile.sources.scratch import checkpoint

_POINT_AXES = ("_x", "_y", "_z")
_SITE_AXES = ("_site_x", "_site_y", "_site_z")

# A cell's three indices are packed into one long.
_AXIS_BITS = 21
_MIN_CELL_EDGE = 4 / 2**_AXIS_BITS

# The nearest-site search subdivides cells 8 x 8 x 8 until they hold few sites or are metres wide.
_SPLITS_PER_AXIS = 8
_MAX_DEPTH = 6
SITES_PER_LEAF = 64

# Exceeds any floating-point error in a chord length, so that ties are never pruned.
_EPSILON = 1e-9


def rename_to_site_columns(points: DataFrame) -> DataFrame:
    """Rename ``lat`` and ``lng`` to ``site_lat`` and ``site_lng``."""
    return points.withColumnsRenamed({"lat": "site_lat", "lng": "site_lng"})


def join_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every site at most ``radius_km`` away, adding ``distance_km``.

    Cells are one radius wide, so a point is compared only with sites in the 27 cells around it.
    Partitioning by point rather than by cell avoids skew from dense cities.
    """
    max_chord = km_to_chord(radius_km)
    cell_size = max(max_chord + _EPSILON, _MIN_CELL_EDGE)
    neighbour_offsets = F.lit(
        [_pack_cell_id(*offset) for offset in product((-1, 0, 1), repeat=3)]
    )

    site_index = _with_site_vector(sites).withColumn(
        "_cell", _cell(_SITE_AXES, cell_size)
    )
    probes = _with_point_vector(_repartition_points(points)).withColumn(
        "_step", F.explode(neighbour_offsets)
    )
    chord = _chord_length()
    return (
        probes.withColumn("_cell", _cell(_POINT_AXES, cell_size) + F.col("_step"))
        .join(materialize_lookup_table(site_index), "_cell")
        .where(chord <= max_chord)
        .select(
            *points.columns, *sites.columns, chord_to_km(chord).alias("distance_km")
        )
    )


def fine_grid_cell_id(lat: str, lng: str, radius_km: float) -> Column:
    """Return the cell id on a grid where any two points in a cell are within ``radius_km``."""
    cell_size = km_to_chord(radius_km) / math.sqrt(3) - _EPSILON
    if cell_size < _MIN_CELL_EDGE:
        raise ValueError(f"a radius of {radius_km} km is finer than the grid")
    return _pack_cell_id(
        *(F.floor(axis / cell_size) for axis in to_unit_vector(lat, lng))
    )


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, site_id: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct point with the ``site_id`` and ``distance_km`` of its nearest site.

    There is no distance limit, and ties go to the smallest id. Small sets of sites are compared
    directly; larger sets are searched through a tree of grid cells, pruning cells that cannot
    contain the nearest site. With ``keys``, points match only sites with the same key values,
    unmatched points are dropped, and ``sites`` is read several times.
    """
    if keys:
        keys = list(keys)
        site_counts = sites.groupBy(*keys).count()
        hot_keys = materialize_lookup_table(
            site_counts.where(F.col("count") > SITES_PER_LEAF).select(*keys)
        )
        candidates = skew_join(points, sites.join(hot_keys, keys, "anti"), keys)
        if not hot_keys.isEmpty():
            hot_key_dfs = (df.join(hot_keys, keys, "semi") for df in (points, sites))
            candidates = union_tables(
                [candidates, _find_candidate_sites(*hot_key_dfs, site_id, keys)]
            )
    else:
        candidates = _find_candidate_sites(points, sites, site_id, keys)

    distance = great_circle_km("lat", "lng", "site_lat", "site_lng").alias(
        "distance_km"
    )
    best_match = F.min(F.struct(distance, site_id)).alias("_best")
    nearest = candidates.groupBy(*points.columns).agg(best_match)
    return nearest.select(*points.columns, f"_best.{site_id}", "_best.distance_km")


def _choose_tree_depth(locations: DataFrame, keys: Sequence[str]) -> int:
    """Return the first level in 1..``_MAX_DEPTH`` with no cell over capacity, else the maximum."""
    cells = F.array(*(_tree_cell_id(_SITE_AXES, level) for level in range(_MAX_DEPTH)))
    site_cells = locations.select(*keys, F.posexplode(cells).alias("_level", "_cell"))
    site_counts = site_cells.groupBy(*keys, "_level", "_cell").count()
    max_split_level = (
        site_counts.where(F.col("count") > SITES_PER_LEAF)
        .agg(F.max("_level"))
        .first()[0]
    )
    return (max_split_level or 0) + 1


def _find_candidate_sites(
    points: DataFrame, sites: DataFrame, site_id: str, keys: Sequence[str]
) -> DataFrame:
    """Join each point to the sites in the leaf cells that may contain its nearest site.

    Each cell has a bounding sphere around its sites. A cell is pruned when the lower bound on its
    distance from the point exceeds another cell's upper bound.
    """
    locations = sites.groupBy(*keys, "site_lat", "site_lng").agg(
        F.min(site_id).alias(site_id)
    )
    locations = checkpoint(_with_site_vector(locations))
    depth = _choose_tree_depth(locations, keys)
    tree = materialize_lookup_table(_build_cell_tree(locations, keys, depth))
    point_window = Window.partitionBy("_point", *points.columns)
    frontier = _with_point_vector(_repartition_points(points)).withColumn(
        "_cell", _tree_cell_id(_POINT_AXES, 0)
    )
    for level in range(1, depth + 1):
        children = tree.where(F.col("_level") == level)
        frontier = (
            frontier.join(children, [*keys, "_cell"])
            .withColumn("_gap", _chord_length())
            .withColumn(
                "_bound", F.min(F.col("_gap") + F.col("_radius")).over(point_window)
            )
            .where(F.col("_gap") - F.col("_radius") <= F.col("_bound") + _EPSILON)
            .select(
                "_point", *points.columns, *_POINT_AXES, F.col("_child").alias("_cell")
            )
        )
    leaves = broadcast_if_small(
        locations.withColumn("_cell", _tree_cell_id(_SITE_AXES, depth))
    )
    return frontier.join(leaves, [*keys, "_cell"])


def _build_cell_tree(
    locations: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Return each non-empty cell with its parent and its bounding sphere's centre and radius."""
    tree_edges = [
        F.struct(
            F.lit(level).alias("_level"),
            _tree_cell_id(_SITE_AXES, level - 1).alias("_cell"),
            _tree_cell_id(_SITE_AXES, level).alias("_child"),
        )
        for level in range(1, depth + 1)
    ]
    diagonal = F.sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in _SITE_AXES))
    return (
        locations.select(*keys, *_SITE_AXES, F.inline(F.array(*tree_edges)))
        .groupBy(*keys, "_level", "_cell", "_child")
        .agg(
            *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in _SITE_AXES),
            (diagonal / 2).alias("_radius"),
        )
    )


def _repartition_points(points: DataFrame) -> DataFrame:
    """Spread points over all shuffle partitions, since even a small input fans out in the join."""
    return points.withColumn("_point", F.hash(*points.columns)).repartition(
        shuffle_partitions(points.sparkSession), "_point"
    )


def _with_point_vector(points: DataFrame) -> DataFrame:
    return points.withColumns(dict(zip(_POINT_AXES, to_unit_vector("lat", "lng"))))


def _with_site_vector(sites: DataFrame) -> DataFrame:
    return sites.withColumns(
        dict(zip(_SITE_AXES, to_unit_vector("site_lat", "site_lng")))
    )


def _chord_length() -> Column:
    deltas = [
        F.col(point) - F.col(site) for point, site in zip(_POINT_AXES, _SITE_AXES)
    ]
    return F.sqrt(sum(delta * delta for delta in deltas))


def _cell(axes: Sequence[str], cell_size: float) -> Column:
    return _pack_cell_id(*(F.floor((F.col(axis) + 1) / cell_size) for axis in axes))


def _tree_cell_id(axes: Sequence[str], level: int) -> Column:
    return _cell(axes, (2 + _EPSILON) / _SPLITS_PER_AXIS**level)


def _pack_cell_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    return (x * 2**_AXIS_BITS + y) * 2**_AXIS_BITS + z
