"""Reports pinned to fixed date ranges, so their results stay stable as the warehouse grows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airskill.operators.series import Selection
from airskill.plans import index, reports, warehouse

YEAR_2025_TO_WINTER_TIME = Selection(start=date(2025, 1, 1), end=date(2025, 10, 26))
WEEK_43_OF_2025 = Selection(start=date(2025, 10, 20), end=date(2025, 10, 26))


def pollutant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly pollutant series for 2025 through the end of daylight saving time."""
    return reports.pollutant_series(spark, data_dir, YEAR_2025_TO_WINTER_TIME)


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's overall index series for 2025 through the end of daylight saving time."""
    return index.index_series(spark, data_dir, YEAR_2025_TO_WINTER_TIME)


def index_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's index KPIs for 2025 through the end of daylight saving time."""
    return index.index_kpis(spark, data_dir, YEAR_2025_TO_WINTER_TIME)


def station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full station report for the last week of daylight saving time in 2025."""
    return reports.station_report(spark, data_dir, WEEK_43_OF_2025)


def network_hours_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly forecast accuracy across all stations for the last week of daylight saving time in 2025."""
    return warehouse.network_hours_sql(spark, data_dir, WEEK_43_OF_2025)
