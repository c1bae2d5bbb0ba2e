"""Data quality of measured series: coverage, outages, outliers, stuck sensors and gap filling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from airskill.domain import MEASURED
from airskill.functions.numbers import percentage
from airskill.functions.times import to_epoch_hour, from_epoch_hour
from airskill.operators.quantiles import classify_iqr_outlier, quartiles
from airskill.operators.relational import drop_null_rows, lookup_join
from airskill.operators.sequences import (
    BLOCK_HOURS,
    by_hour,
    hour_block,
    with_block_overlap,
    with_next,
)
from airskill.operators.series import (
    measurements,
    pivot_observations,
    select_values_by_type,
)
from airskill.schemas import SERIES_KEY

_BLOCK_KEY = [*SERIES_KEY, "block"]


def series_coverage(facts: DataFrame) -> DataFrame:
    """Compute, per series, the percentage of its time span with no measurement and the percentage with both values."""
    span_hours = to_epoch_hour(F.max("ts_hour")) - to_epoch_hour(F.min("ts_hour")) + 1
    shared_hours = count_if(isnotnull("measured_value") & isnotnull("forecast_value"))
    return (
        pivot_observations(facts)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("ts_hour").alias("first_hour"),
            F.max("ts_hour").alias("last_hour"),
            span_hours.alias("span_hours"),
            count("measured_value").alias("measured_hours"),
            count("forecast_value").alias("forecast_hours"),
            shared_hours.alias("shared_hours"),
            percentage(span_hours - count("measured_value"), span_hours).alias(
                "missing_pct"
            ),
            percentage(shared_hours, span_hours).alias("shared_pct"),
        )
    )


def measurement_outages(facts: DataFrame) -> DataFrame:
    """Find runs of hours with missing or null measurements after a sensor's first non-null value.

    Outages extend at most to the network's latest measured hour; those that reach it are ``ongoing``.
    ``n_null_rows`` counts the hours in which the sensor reported a null value.
    """
    measured = select_values_by_type(facts, MEASURED)
    latest_hour = measured.agg(to_epoch_hour(F.max("ts_hour"))).scalar()
    has_value = col("value").isNotNull()
    hour = to_epoch_hour("ts_hour")

    # Grouping by the hour of the next non-null value collects an outage's null rows and the last value before it.
    measured_with_next = with_next(
        measured, by_hour(SERIES_KEY), ["ts_hour"], "next", where=has_value
    )
    measured_with_next = measured_with_next.withColumn(
        "resumed", to_epoch_hour("next.ts_hour")
    )
    gap_rows = measured_with_next.filter(
        ~has_value | ~col("resumed").eqNullSafe(hour + 1)
    )
    outages = gap_rows.groupBy(*SERIES_KEY, "resumed").agg(
        (F.max(when(has_value, hour)) + 1).alias("first"),
        count_if(~has_value).alias("n_null_rows"),
    )
    outages = outages.withColumn("last", coalesce(col("resumed") - 1, latest_hour))
    first_hour = col("first")
    last_hour = col("last")
    return outages.filter(first_hour <= last_hour).select(
        *SERIES_KEY,
        from_epoch_hour(first_hour).alias("first_hour"),
        from_epoch_hour(last_hour).alias("last_hour"),
        (last_hour - first_hour + 1).alias("n_hours"),
        "n_null_rows",
        col("resumed").isNull().alias("ongoing"),
    )


def outlier_flags(facts: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return measurements more than ``iqr_multiplier`` IQRs outside the exact quartiles of their series."""
    measured = measurements(facts)
    with_quartiles = lookup_join(
        measured, quartiles(measured, SERIES_KEY, "value"), SERIES_KEY, "ts_hour"
    )
    return drop_null_rows(
        with_quartiles.withColumn(
            "direction", classify_iqr_outlier(col("value"), iqr_multiplier)
        ),
        ["direction"],
    )


def stuck_sensor_spells(facts: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with a constant measured value.

    ``forecast_range`` indicates how much the value was expected to vary during the run. Runs are detected
    within each block, then merged across block boundaries.
    """
    hourly = drop_null_rows(pivot_observations(facts), ["measured_value"]).withColumns(
        {
            "block": hour_block(),
            "hour": to_epoch_hour("ts_hour"),
            "value": col("measured_value"),
        }
    )
    # Gaps and islands: among rows with the same value, hour minus row number is constant within a consecutive run.
    island_id = col("hour") - row_number().over(
        Window.partitionBy(*_BLOCK_KEY, "value").orderBy("hour")
    )
    block_runs = (
        hourly.withColumn("streak", island_id)
        .groupBy(*_BLOCK_KEY, "value", "streak")
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.min("forecast_value").alias("lowest"),
            F.max("forecast_value").alias("highest"),
        )
    )

    first_hour = col("first")
    last_hour = col("last")
    run_length = last_hour - first_hour + 1
    at_block_edge = (first_hour % BLOCK_HOURS == 0) | (
        (last_hour + 1) % BLOCK_HOURS == 0
    )
    # Interior runs are already complete and get their own partition key, so the window sees at most two rows per block.
    candidates = block_runs.filter(
        at_block_edge | (run_length >= min_hours)
    ).withColumn("alone", when(~at_block_edge, first_hour))
    run_key = [*SERIES_KEY, "value", "alone"]
    run_id = last_hour - F.sum(run_length).over(
        Window.partitionBy(*run_key).orderBy("first")
    )
    merged_runs = (
        candidates.withColumn("spell", run_id)
        .groupBy(*run_key, "spell")
        .agg(
            from_epoch_hour(F.min(first_hour)).alias("first_hour"),
            from_epoch_hour(F.max(last_hour)).alias("last_hour"),
            F.sum(run_length).alias("n_hours"),
            (F.max("highest") - F.min("lowest")).alias("forecast_range"),
        )
    )
    return merged_runs.filter(col("n_hours") >= min_hours).select(
        *SERIES_KEY, "first_hour", "last_hour", "n_hours", "value", "forecast_range"
    )


def fill_short_gaps(facts: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return all measurements, plus linearly interpolated rows (``is_filled``) for gaps of up to ``max_gap_hours``."""
    padded, block_window = with_block_overlap(
        measurements(facts), SERIES_KEY, before=0, after=max_gap_hours + 1
    )
    measured_with_next = padded.withColumns(
        {
            "distance": lead("hour").over(block_window) - col("hour"),
            "next_value": lead("value").over(block_window),
        }
    ).filter(~col("in_margin"))

    distance = col("distance")
    step = col("step")
    value = col("value")
    n_filled = when(distance <= max_gap_hours + 1, distance - 1).otherwise(0)
    interpolated = value + (col("next_value") - value) * step / distance
    return measured_with_next.withColumn(
        "step", explode(sequence(lit(0), n_filled))
    ).select(
        *SERIES_KEY,
        from_epoch_hour(col("hour") + step).alias("ts_hour"),
        when(step == 0, value).otherwise(interpolated).alias("value"),
        (step > 0).alias("is_filled"),
    )
