"""Forecast verification plans: accuracy metrics computed against measurements."""

from pyspark.sql import DataFrame, SparkSession

from airskill.operators import verification
from airskill.operators.series import SELECT_ALL, Selection
from airskill.plans.common import (
    count_max_pairs,
    read_complete_pairs,
    read_facts,
    read_pairs,
    read_stations,
)


def forecast_comparison(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the measured value, forecast value and their difference for every hour that has both."""
    return read_pairs(spark, data_dir, selection)


def forecast_metrics(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute mean absolute error, bias and correlation per station and indicator."""
    return verification.forecast_metrics(
        read_complete_pairs(spark, data_dir, selection)
    )


def hourly_error(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the mean signed error per series and local hour of day."""
    return verification.hourly_error(read_complete_pairs(spark, data_dir, selection))


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute approximate quantiles of the absolute error per indicator and local hour of day."""
    return verification.approx_error_quantiles(
        read_complete_pairs(spark, data_dir, selection)
    )


def screened_metrics(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute error metrics, excluding outlier measurements and series with too few observations."""
    return verification.screened_metrics(
        read_complete_pairs(spark, data_dir, selection)
    )


def metrics_by_station_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per indicator for each station type and for the whole network."""
    return verification.metrics_by_station_type(
        read_complete_pairs(spark, data_dir), read_stations(spark, data_dir)
    )


def grid_cell_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model grid cell, against the mean of the cell's stations."""
    pairs_df = read_complete_pairs(spark, data_dir)
    stations_df = read_stations(spark, data_dir)
    return verification.grid_cell_metrics(
        pairs_df, stations_df, n_pairs=count_max_pairs(spark, data_dir)
    )


def calendar_trends(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Aggregate concentrations and errors by local day, month and year, including the previous period's error."""
    return verification.calendar_trends(read_complete_pairs(spark, data_dir, selection))


def rolling_error(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute mean absolute error and bias over a trailing 24-hour window for each pair."""
    pairs_df = read_complete_pairs(spark, data_dir, selection)
    return verification.rolling_error(
        pairs_df, n_pairs=count_max_pairs(spark, data_dir, selection)
    )


def worst_forecast_misses(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top ``k`` absolute errors per indicator across the network."""
    return verification.worst_forecast_misses(
        read_complete_pairs(spark, data_dir), read_stations(spark, data_dir), k
    )


def persistence_skill(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the model's skill score against a persistence baseline (the measurement 24 hours earlier)."""
    return verification.persistence_skill(read_facts(spark, data_dir, selection))


def time_shift_scan(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Score the forecast at time shifts of up to three hours to detect clock offsets."""
    return verification.time_shift_scan(read_facts(spark, data_dir, selection))
