"""Spatial clustering of stations and consistency checks against neighbouring sensors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    sequence,
)

from airskill.functions.times import to_epoch_hour
from airskill.operators.components import connected_components
from airskill.operators.proximity import AXES, compute_proximity, to_scaled_cartesian
from airskill.operators.relational import lookup_join
from airskill.operators.series import measurements
from airskill.schemas import SERIES_KEY
from airskill.session import materialize, register_pickle_by_value

# Side length of a cubic tile, as a multiple of the neighbour radius.
TILE_SIDE = 8
VALUES_PER_TASK = 500_000

_DEVIATIONS_SCHEMA = (
    "station_id bigint, indicator_id bigint, n bigint, total double, total_abs double"
)


def station_site_groups(dim_station: DataFrame, km: float = 5.0) -> DataFrame:
    """Group stations into connected components, linking any two that are at most ``km`` apart.

    Returns each station's ``group_id`` (the lowest station id in its group), the ``group_size`` and its
    number of direct links.
    """
    proximity = compute_proximity(dim_station, km)
    components = connected_components(
        proximity.reach.select("clique", "part_clique")
    ).toDF("clique", "component")
    link_counts = proximity.reach.groupBy("station_id", "clique").agg(
        (F.sum("size") - 1).alias("n_links")
    )
    stations = lookup_join(link_counts, components, ["clique"], "station_id", "left")
    stations = stations.withColumn("component", coalesce("component", "clique"))
    groups = stations.groupBy("component").agg(
        F.min("station_id").alias("group_id"), count("*").alias("group_size")
    )
    station_groups = lookup_join(stations, groups, ["component"], "station_id")
    return station_groups.select("station_id", "group_id", "group_size", "n_links")


def neighbour_consistency(
    facts: DataFrame,
    dim_station: DataFrame,
    km: float = 10.0,
    min_neighbours: int = 2,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute each series' mean deviation from the hourly median of the other stations within ``km``.

    Each value is replicated to its own spatial tile and the bordering ones, so the shuffle size scales with the
    number of values rather than station pairs. Tiles with more stations are split into shorter time blocks.
    """
    register_pickle_by_value(__name__)
    groups = replicate_values_to_tiles(facts, dim_station, km, values_per_task).groupBy(
        "tile", "indicator_id", "block"
    )
    partial_sums = groups.applyInArrow(
        lambda table: _compute_tile_deviations(table, min_neighbours),
        _DEVIATIONS_SCHEMA,
    )
    return partial_sums.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("n_hours"),
        (F.sum("total") / F.sum("n")).alias("mean_deviation"),
        (F.sum("total_abs") / F.sum("n")).alias("mean_abs_deviation"),
    )


def replicate_values_to_tiles(
    facts: DataFrame,
    dim_station: DataFrame,
    km: float,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Replicate each measured value to every ``tile`` within ``km`` that contains a station (at most eight)."""
    points = to_scaled_cartesian(dim_station, km)
    for axis in AXES:
        tile_bounds = (floor((col(axis) + offset) / TILE_SIDE) for offset in (-1, 1))
        points = points.withColumn(f"tile_{axis}", explode(sequence(*tile_bounds)))
    tile_id = concat_ws("/", *(f"tile_{axis}" for axis in AXES))
    own_tile_id = concat_ws("/", *(floor(col(axis) / TILE_SIDE) for axis in AXES))
    station_tiles = points.select(
        "station_id",
        *AXES,
        tile_id.alias("tile"),
        (tile_id == own_tile_id).alias("at_home"),
    )
    tiles = station_tiles.groupBy("tile").agg(
        ceil(values_per_task / count("*")).alias("hours"), bool_or("at_home")
    )
    tiles = (
        tiles.toDF("tile", "hours", "inhabited").filter("inhabited").drop("inhabited")
    )
    station_tiles = materialize(
        lookup_join(station_tiles, tiles, ["tile"], "station_id")
    )
    hour = to_epoch_hour("ts_hour")
    values = lookup_join(measurements(facts), station_tiles, ["station_id"], "ts_hour")
    return values.withColumns({"hour": hour, "block": floor(hour / col("hours"))}).drop(
        "ts_hour", "hours"
    )


def _compute_tile_deviations(tile: pa.Table, min_neighbours: int) -> pa.Table:
    """Sum the deviations from the neighbours' hourly median for each station located inside the tile."""
    station_ids, first_idx, row_idx = np.unique(
        tile["station_id"], return_index=True, return_inverse=True
    )
    hours, col_idx = np.unique(tile["hour"], return_inverse=True)
    values = np.full((len(station_ids), len(hours)), np.nan)
    values[row_idx, col_idx] = tile["value"]
    points = np.column_stack([tile[axis].take(first_idx) for axis in AXES])

    counts = np.zeros(len(station_ids), np.int64)
    totals = np.zeros((2, len(station_ids)))
    for i in np.flatnonzero(tile["at_home"].take(first_idx)):
        is_neighbour = ((points - points[i]) ** 2).sum(axis=1) <= 1
        is_neighbour[i] = False
        sorted_values = np.sort(values[is_neighbour], axis=0)
        n = np.count_nonzero(~np.isnan(sorted_values), axis=0)
        valid_idx = np.flatnonzero((n >= max(min_neighbours, 1)) & ~np.isnan(values[i]))
        medians = (
            sorted_values[(n[valid_idx] - 1) // 2, valid_idx]
            + sorted_values[n[valid_idx] // 2, valid_idx]
        ) / 2
        deviations = values[i, valid_idx] - medians
        counts[i], totals[:, i] = len(valid_idx), (
            deviations.sum(),
            np.abs(deviations).sum(),
        )
    result_columns = [
        station_ids,
        tile["indicator_id"].take(first_idx),
        counts,
        *totals,
    ]
    return pa.table(result_columns, [*SERIES_KEY, "n", "total", "total_abs"]).filter(
        counts > 0
    )
