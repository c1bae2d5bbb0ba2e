"""Measured and forecast air quality index queries. The overall index is always computed from all pollutants."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airskill.domain import BREAKPOINTS, Breakpoints
from airskill.operators import index
from airskill.operators.series import SELECT_ALL, Selection
from airskill.plans.common import read_facts, read_stations

INDEX_VERSIONS = {"current": BREAKPOINTS, "strict": index.scale_breakpoints(0.75)}


def pollutant_index(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the index level of each fact row."""
    return index.pollutant_index(read_facts(spark, data_dir, selection))


def overall_index(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the maximum pollutant index level per station, hour and observation type."""
    return index.overall_index(
        read_facts(spark, data_dir, selection.with_all_indicators())
    )


def index_match(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Flag whether the measured and forecast overall index match, per station and hour."""
    return index.index_match(
        read_facts(spark, data_dir, selection.with_all_indicators())
    )


def index_series(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each station's hourly measured and forecast overall index in local time, with a match flag."""
    return index.index_series(
        read_facts(spark, data_dir, selection.with_all_indicators())
    )


def index_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the latest index, mean index and match rate per station."""
    return index.index_kpis(
        read_facts(spark, data_dir, selection.with_all_indicators())
    )


def station_map_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's coordinates, latest measured index, label and colour for display on a map."""
    return index.station_map_snapshot(
        read_facts(spark, data_dir), read_stations(spark, data_dir)
    )


def five_pollutant_index_match(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute the index match rate per station over hours where all five pollutants are both measured and forecast."""
    return index.full_index_match(
        read_facts(spark, data_dir, selection.with_all_indicators())
    )


def index_confusion_matrix(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count station-hours across the network by measured and forecast index level."""
    return index.index_confusion_matrix(index_match(spark, data_dir, selection))


def poor_air_warning_skill(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count hits, misses and false alarms per station, treating the forecast as a daily poor air quality warning."""
    return index.poor_air_warning_skill(index_match(spark, data_dir, selection))


def dominant_pollutant(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count how often each pollutant determines a station's overall index."""
    return index.dominant_pollutant(
        read_facts(spark, data_dir, selection.with_all_indicators())
    )


def index_version_change(
    spark: SparkSession,
    data_dir: str,
    versions: Mapping[str, Breakpoints] = INDEX_VERSIONS,
    baseline: str = "current",
) -> DataFrame:
    """Compare each station's index metrics across breakpoint versions (current and strict by default)."""
    return index.index_version_change(read_facts(spark, data_dir), versions, baseline)
