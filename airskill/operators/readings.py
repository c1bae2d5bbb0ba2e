"""Hourly aggregation of readings and detection of poor air quality episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    lit,
    make_interval,
    max_by,
    session_window,
    when,
)

from airskill.domain import BREAKPOINTS, MEASURED, POOR_LEVEL, Breakpoints
from airskill.functions.numbers import clamp_noise
from airskill.functions.text import decode_labels
from airskill.functions.times import truncate_to_hour, to_epoch_hour
from airskill.operators.index import grade_facts
from airskill.operators.relational import keep_last
from airskill.operators.sequences import BLOCK_HOURS, hour_block
from airskill.operators.series import select_series
from airskill.schemas import PAIR_KEY, READING_KEY, SERIES_KEY


def get_latest_readings(staged: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the value from the highest ``run_id`` even if it is null."""
    return keep_last(
        staged.select(*READING_KEY, "run_id", "value"), READING_KEY, col("run_id")
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate :func:`get_latest_readings` to hourly counts, mean, range and latest value, after clamping noise."""
    value = clamp_noise(col("value"))
    return readings.groupBy(
        *SERIES_KEY, truncate_to_hour("measured_at").alias("ts_hour")
    ).agg(
        count("*").alias("n_readings"),
        count(value).alias("n_values"),
        avg(value).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        max_by(value, "measured_at").alias("latest_value"),
    )


def filter_poor_air_measurements(
    facts: DataFrame,
    poor_level: int = POOR_LEVEL,
    breakpoints: Breakpoints = BREAKPOINTS,
) -> DataFrame:
    """Return the station, indicator, hour and ``pollutant_index`` of measurements at ``poor_level`` or worse."""
    graded = grade_facts(select_series(facts, observation_type=MEASURED), breakpoints)
    return graded.filter(col("pollutant_index") >= poor_level).select(
        *PAIR_KEY, "pollutant_index"
    )


def poor_air_episodes(
    poor_measurements: DataFrame,
    max_step_hours: int = 3,
    breakpoints: Breakpoints = BREAKPOINTS,
) -> DataFrame:
    """Sessionise :func:`filter_poor_air_measurements` per station into episodes of hours at most ``max_step_hours`` apart.

    Episodes are first built within each time block, then merged across adjacent blocks.
    """
    indicator_bits = {indicator: 1 << i for i, indicator in enumerate(breakpoints)}
    hourly_spans = poor_measurements.groupBy(
        "station_id", col("ts_hour").alias("first_hour")
    ).agg(
        F.max("ts_hour").alias("last_hour"),
        lit(1).alias("poor_hours"),
        F.max("pollutant_index").alias("peak_index"),
        bit_or(decode_labels(col("indicator_id"), indicator_bits)).alias("pollutants"),
    )
    block_episodes = _merge_spans(
        hourly_spans,
        ["station_id", hour_block("first_hour").alias("block")],
        max_step_hours,
    )
    # Only episodes near a block boundary can continue into another block; the rest stay grouped by their own block.
    is_near_boundary = (
        to_epoch_hour("first_hour") - max_step_hours < col("block") * BLOCK_HOURS
    ) | (
        to_epoch_hour("last_hour") + max_step_hours >= (col("block") + 1) * BLOCK_HOURS
    )
    interior_block = when(~is_near_boundary, col("block")).alias("home")
    return _merge_spans(
        block_episodes, ["station_id", interior_block], max_step_hours
    ).select(
        "station_id",
        "first_hour",
        "last_hour",
        "poor_hours",
        "peak_index",
        bit_count("pollutants").cast("bigint").alias("n_pollutants"),
    )


def _merge_spans(
    spans: DataFrame, keys: Sequence[Column | str], max_step_hours: int
) -> DataFrame:
    gap_hours = (
        to_epoch_hour("last_hour") - to_epoch_hour("first_hour") + max_step_hours
    )
    gap_duration = make_interval(hours=gap_hours.cast("int"), mins=lit(1))
    merged = spans.groupBy(*keys, session_window("first_hour", gap_duration)).agg(
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        F.sum("poor_hours").alias("poor_hours"),
        F.max("peak_index").alias("peak_index"),
        bit_or("pollutants").alias("pollutants"),
    )
    return merged.drop("session_window")
