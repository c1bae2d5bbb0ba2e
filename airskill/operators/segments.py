"""Compute threshold crossings and line segments for charts coloured by index level."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from airskill.domain import BREAKPOINTS, FORECAST, MEASURED, Breakpoints
from airskill.functions.levels import get_breakpoints, classify_by_boundaries
from airskill.operators.index import grade_facts
from airskill.operators.relational import drop_null_rows, lookup_join
from airskill.operators.sequences import by_hour, with_next, with_successor
from airskill.schemas import FACT_KEY, PAIR_KEY, SERIES_KEY
from airskill.session import materialize

# Offset that places the two points of a crossing just below and just above the boundary.
BOUNDARY_EPSILON = 1e-9


def _summarize_levels(facts: DataFrame, breakpoints: Breakpoints) -> DataFrame:
    by_level = grade_facts(facts, breakpoints).groupBy(
        "indicator_id", col("pollutant_index").alias("level")
    )
    return by_level.agg(
        F.min("value").alias("lower_bound"),
        F.max("value").alias("upper_bound"),
        count("*").alias("n"),
    )


def observed_level_ranges(
    facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Return the min and max value per pollutant and level, across all stations and both observation types."""
    return _summarize_levels(facts, breakpoints).drop("n")


def observed_boundaries(
    facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Derive chart ``boundaries`` per pollutant from the minimum observed value of each level from 2 up.

    If a level is absent from the data, these boundaries assign too low a number to the levels above it.
    ``n_renumbered`` counts the affected values, using the per-level summary to avoid rescanning the facts.
    """
    boundary = when(col("level") >= 2, col("lower_bound"))
    chart_level = 1 + count(boundary).over(
        Window.partitionBy("indicator_id").orderBy("level")
    )
    levels = _summarize_levels(facts, breakpoints).withColumn(
        "renumbered", chart_level != col("level")
    )
    return levels.groupBy("indicator_id").agg(
        sort_array(collect_list(boundary)).alias("boundaries"),
        F.sum("n").alias("n_values"),
        F.sum(when(col("renumbered"), col("n")).otherwise(0)).alias("n_renumbered"),
    )


def _with_boundaries(df: DataFrame, boundaries: DataFrame | Breakpoints) -> DataFrame:
    """Add a ``boundaries`` column, which is null for indicators without boundaries."""
    if isinstance(boundaries, DataFrame):
        boundary_lookup = materialize(boundaries.select("indicator_id", "boundaries"))
        return lookup_join(df, boundary_lookup, ["indicator_id"], "ts_hour", "left")
    return df.withColumn("boundaries", get_breakpoints(col("indicator_id"), boundaries))


def _seconds_to_reach(value: Column) -> Column:
    """Interpolate the offset in seconds at which a line from ``start`` to ``end`` reaches ``value``."""
    return col("duration") * (value - col("start")) / (col("end") - col("start"))


def _duration() -> Column:
    return (
        (unix_seconds("next.ts_hour") - unix_seconds("ts_hour"))
        .cast("double")
        .alias("duration")
    )


def _with_crossing_counts(lines: DataFrame) -> DataFrame:
    """Add the level of each line's lower endpoint and the number of boundaries strictly between its endpoints."""
    max_value = greatest("start", "end")
    n_below_max = array_size(
        F.filter("boundaries", lambda boundary: boundary < max_value)
    )
    lines = lines.withColumn(
        "low_level", classify_by_boundaries(least("start", "end"), col("boundaries"))
    )
    return lines.withColumn(
        "n_cuts", greatest(n_below_max + 1 - col("low_level"), lit(0))
    )


def _level_after_crossings(n_crossings: Column) -> Column:
    """Return a line's level after it has crossed ``n_crossings`` boundaries."""
    return col("low_level") + when(_is_rising(), n_crossings).otherwise(
        col("n_cuts") - n_crossings
    )


def _crossed_boundary(crossing_number: Column) -> Column:
    """Return the boundary at a line's nth crossing (1-based): the lower bound of the higher of the two levels."""
    upper_level = _level_after_crossings(
        when(_is_rising(), crossing_number).otherwise(crossing_number - 1)
    )
    return get("boundaries", upper_level - 2)


def _is_rising() -> Column:
    return col("start") < col("end")


def threshold_crossings(
    facts: DataFrame, boundaries: DataFrame | Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Return each fact as ``point`` 0, plus two points per boundary crossed by the line to the next fact.

    The two points lie just below and just above the boundary, ``offset_seconds`` after the fact's hour.
    Lines span missing hours, and a line with a null endpoint adds no points. ``boundaries`` accepts index
    breakpoints or the result of :func:`observed_boundaries`.
    """
    ordering = by_hour([*SERIES_KEY, "observation_type"])
    facts_with_next = with_next(
        facts.select(*FACT_KEY, "value"), ordering, ["ts_hour", "value"], "next"
    )
    lines = facts_with_next.select(
        *FACT_KEY,
        col("value").alias("start"),
        col("next.value").alias("end"),
        _duration(),
    )
    points = _with_crossing_counts(_with_boundaries(lines, boundaries)).withColumn(
        "point", explode(sequence(lit(0), 2 * col("n_cuts")))
    )

    point = col("point")
    boundary = _crossed_boundary(shiftright(point + 1, 1))
    crossing_value = when(point % 2 == 1, boundary - BOUNDARY_EPSILON).otherwise(
        boundary + BOUNDARY_EPSILON
    )
    return points.select(
        *FACT_KEY,
        "point",
        when(point == 0, 0.0)
        .otherwise(_seconds_to_reach(boundary))
        .alias("offset_seconds"),
        when(point == 0, col("start")).otherwise(crossing_value).alias("value"),
    )


def level_segments(
    pairs: DataFrame, boundaries: DataFrame | Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Split the measured and forecast lines of ``pairs`` into segments that each lie within one level.

    A line connects two consecutive pairs unless either value is null. Its segments are numbered from 0 in
    ``piece``, run from ``start_seconds`` to ``end_seconds`` after ``ts_hour``, and have a ``segment_level``.
    Indicators without ``boundaries`` produce no rows.
    """
    value_cols = ["measured_value", "forecast_value"]
    pairs_with_next = with_successor(
        pairs.select(*PAIR_KEY, *value_cols),
        by_hour(SERIES_KEY),
        ["ts_hour", *value_cols],
        "next",
    )
    line_structs = [
        struct(
            lit(observation_type).alias("observation_type"),
            col(f"{observation_type}_value").alias("start"),
            col(f"next.{observation_type}_value").alias("end"),
        )
        for observation_type in (MEASURED, FORECAST)
    ]
    lines = _with_boundaries(pairs_with_next, boundaries).select(
        *PAIR_KEY, "boundaries", _duration(), inline(array(*line_structs))
    )
    segments = _with_crossing_counts(
        drop_null_rows(lines, ["boundaries", "start", "end"])
    ).withColumn("piece", explode(sequence(lit(0), col("n_cuts"))))

    segment_idx = col("piece")
    start_seconds = when(segment_idx == 0, 0.0).otherwise(
        _seconds_to_reach(_crossed_boundary(segment_idx))
    )
    end_seconds = when(segment_idx == col("n_cuts"), col("duration")).otherwise(
        _seconds_to_reach(_crossed_boundary(segment_idx + 1))
    )
    return segments.select(
        *FACT_KEY,
        "piece",
        start_seconds.alias("start_seconds"),
        end_seconds.alias("end_seconds"),
        _level_after_crossings(segment_idx).alias("segment_level"),
    )
