"""Query plans for monitoring load runs and profiling staged data."""

from pyspark.sql import DataFrame, SparkSession

from airskill.operators import loads, profiling
from airskill.plans.common import STAGING_TABLES
from airskill.sources.layers import read_layer, read_tables


def load_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run statuses, the latest successful run and staged rows without a successful run, per feed."""
    return loads.load_run_health(
        *read_tables(spark, data_dir, "load_runs", *STAGING_TABLES)
    )


def run_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, unchanged and revised rows in each successful run."""
    return loads.run_change_report(
        *read_tables(spark, data_dir, *STAGING_TABLES, "load_runs")
    )


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of readings that the provider revised between loads."""
    return loads.reading_revision_history(
        *read_tables(spark, data_dir, "stg_measurements", "load_runs")
    )


def reading_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency per station, to help size the lookback window."""
    return loads.reading_arrival_delay(
        *read_tables(spark, data_dir, "stg_measurements", "load_runs")
    )


def forecast_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each staged forecast run, by indicator and forecast age."""
    tables = read_tables(
        spark, data_dir, "stg_forecasts", "load_runs", "dim_indicator", "hourly_facts"
    )
    return loads.forecast_run_scores(*tables)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and exact distinct count for each column of the staged readings."""
    return profiling.profile_table(read_layer(spark, data_dir, "stg_measurements"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of staged readings and stations, per day and overall."""
    return loads.approx_distinct_readings(
        read_layer(spark, data_dir, "stg_measurements")
    )
