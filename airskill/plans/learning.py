"""Queries for forecast bias correction, calibration and error clustering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airskill.operators import calibration, clusters, corrections, models
from airskill.plans.common import TEST_FROM, read_facts, read_pairs, read_stations


def linear_bias_correction(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit a least-squares correction per series and evaluate it on the held-out test period."""
    return corrections.linear_bias_correction(read_pairs(spark, data_dir), test_from)


def adaptive_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each forecast using an exponentially weighted moving average of prior errors."""
    return corrections.adaptive_bias_correction(read_pairs(spark, data_dir))


def robust_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear correction per series that minimises the mean absolute error."""
    return calibration.robust_calibration(read_pairs(spark, data_dir))


def learned_forecast_correction(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict station-level values from the gridded forecast using a model trained on all stations."""
    return models.learned_forecast_correction(
        read_facts(spark, data_dir), read_stations(spark, data_dir), test_from
    )


def index_level_probabilities(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Estimate the probability of each measured index level, given the forecast level and the station."""
    return models.index_level_probabilities(
        read_facts(spark, data_dir), read_stations(spark, data_dir), test_from
    )


def daily_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster the series by their hour-of-day error profile."""
    return clusters.daily_profile_clusters(read_pairs(spark, data_dir), k)
