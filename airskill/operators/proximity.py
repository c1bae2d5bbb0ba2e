"""Fixed-radius neighbour search over stations, without enumerating every pair.

Stations are converted to 3D Cartesian coordinates, so the grid needs no special handling at the poles or the
date line, and scaled so that the search radius is 1. When all stations in a grid cell are within range of a
station, the match is stored as a single row regardless of cell size. A cell that is only partly in range is
subdivided until it is small enough to compare its stations individually. The row count for a dense cluster
therefore scales with its station count and boundary rather than with its number of pairs.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
)

from airskill.operators.relational import lookup_join
from airskill.session import materialize

EARTH_RADIUS_KM = 6371.0
SMALL_CELL_SIZE = 64

AXES = ("x", "y", "z")
_POINT_COLUMNS = ["station_id", *AXES, "clique"]
_REACH_COLUMNS = ["station_id", "clique", "part", "part_clique", "size"]


@dataclass(frozen=True)
class Proximity:
    """Each station's neighbourhood, including itself, as disjoint parts: grid cells or single stations.

    ``reach`` has one row per ``station_id`` and ``part`` in range, with the part's ``size``.
    ``members`` lists the ``station_id`` values in each ``part``.
    A clique is a cell small enough that all its stations are within range of each other. ``reach`` includes
    the station's own ``clique`` and the ``part_clique`` that contains the part.
    """

    reach: DataFrame
    members: DataFrame


def _cell_id(level: int, offsets: tuple = (0, 0, 0)) -> Column:
    """Return the id of a point's cell, shifted by ``offsets``, in the grid with side length ``2 ** -level``."""
    indexes = (
        floor(col(axis) * 2.0**level) + offset for axis, offset in zip(AXES, offsets)
    )
    return concat_ws("/", lit(level), *indexes)


def to_scaled_cartesian(stations: DataFrame, km: float) -> DataFrame:
    """Convert stations to Cartesian coordinates, scaled so a great-circle distance of ``km`` has chord length 1."""
    if km <= 0:
        raise ValueError("the distance must be positive")
    chord = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
    lat, lon = radians("lat"), radians("lon")
    return stations.select(
        "station_id",
        (cos(lat) * cos(lon) / chord).alias("x"),
        (cos(lat) * sin(lon) / chord).alias("y"),
        (sin(lat) / chord).alias("z"),
    )


def _aggregate_parts(
    points: DataFrame, parent_id: Column, part_id: Column
) -> DataFrame:
    return points.groupBy(
        parent_id.alias("parent"),
        part_id.alias("part"),
        col("clique").alias("part_clique"),
    ).agg(
        count("*").alias("size"),
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
    )


def _find_parts_in_range(queries: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the parts of each queried ``parent`` whose bounding box is in range, flagging those fully in range."""
    min_dist_sq = max_dist_sq = lit(0.0)
    for axis in AXES:
        below_min = col(f"min_{axis}") - col(axis)
        above_max = col(axis) - col(f"max_{axis}")
        min_dist_sq += greatest(below_min, above_max, lit(0.0)) ** 2
        max_dist_sq += least(below_min, above_max) ** 2
    candidates = lookup_join(queries, parts, ["parent"], "station_id")
    return candidates.filter(min_dist_sq <= 1).select(
        *AXES, *_REACH_COLUMNS, (max_dist_sq <= 1).alias("whole")
    )


def compute_proximity(
    stations: DataFrame, km: float, small_cell: int = SMALL_CELL_SIZE
) -> Proximity:
    """Compute the exact neighbourhood within great-circle distance ``km`` of each station with ``lat`` and ``lon``."""
    points = to_scaled_cartesian(stations, km).withColumn("clique", _cell_id(1))
    singleton_id = col("station_id").cast("string")
    offset_index = col("step")
    adjacent_cell_id = _cell_id(
        0, tuple(floor(offset_index / stride) % 3 - 1 for stride in (1, 3, 9))
    )
    queries = points.withColumn("step", explode(sequence(lit(0), lit(26)))).select(
        *_POINT_COLUMNS, adjacent_cell_id.alias("parent")
    )

    matches = []
    for level in itertools.count(1):
        cells = materialize(
            _find_parts_in_range(
                queries, _aggregate_parts(points, _cell_id(level - 1), _cell_id(level))
            )
        )
        partial_matches = cells.filter(~col("whole")).select(
            *_POINT_COLUMNS, col("part").alias("parent"), "size"
        )
        is_small = col("size") <= small_cell
        small_cells = partial_matches.filter(is_small).select("parent").distinct()
        points_with_cell = points.withColumn("parent", _cell_id(level))
        small_cell_points = lookup_join(
            points_with_cell, small_cells, ["parent"], "station_id", "left_semi"
        )
        point_matches = _find_parts_in_range(
            partial_matches.filter(is_small).drop("size"),
            _aggregate_parts(small_cell_points, col("parent"), singleton_id),
        )
        matches += [cells.filter("whole"), point_matches]
        queries = partial_matches.filter(~is_small).drop("size")
        if queries.isEmpty():
            break

    part_ids = array(singleton_id, *map(_cell_id, range(1, level + 1)))
    return Proximity(
        reach=materialize(
            reduce(DataFrame.unionByName, matches).select(_REACH_COLUMNS)
        ),
        members=points.select(explode(part_ids).alias("part"), "station_id"),
    )
