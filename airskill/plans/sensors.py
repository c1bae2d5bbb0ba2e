"""Query plans for sensor data quality: coverage, outages, outliers and spatial consistency."""

from pyspark.sql import DataFrame, SparkSession

from airskill.operators import neighbours, sensors
from airskill.plans.common import read_facts, read_stations


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per series, the percentage of hours with no measurement and with both a measurement and a forecast."""
    return sensors.series_coverage(read_facts(spark, data_dir))


def measurement_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a sensor reported no value, including ongoing outages."""
    return sensors.measurement_outages(read_facts(spark, data_dir))


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that are outliers within their series, based on the interquartile range."""
    return sensors.outlier_flags(read_facts(spark, data_dir))


def stuck_sensor_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of at least six consecutive hours in which a sensor reported a constant value."""
    return sensors.stuck_sensor_spells(read_facts(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured series with gaps of up to three hours filled by linear interpolation."""
    return sensors.fill_short_gaps(read_facts(spark, data_dir))


def neighbour_consistency(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Compute each series' deviation from the median of the other stations within ``radius_km``."""
    return neighbours.neighbour_consistency(
        read_facts(spark, data_dir), read_stations(spark, data_dir), radius_km
    )


def station_site_groups(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Cluster stations into sites: the connected components formed by linking stations within ``radius_km``."""
    return neighbours.station_site_groups(read_stations(spark, data_dir), radius_km)
