"""Query plans for the tables and chart data in a forecast report."""

from pyspark.sql import DataFrame, SparkSession

from airskill.domain import MEASURED, POLLUTANTS
from airskill.jobs import report
from airskill.operators import reports, segments
from airskill.operators.relational import filter_by_values
from airskill.operators.series import SELECT_ALL, Selection, build_pairs
from airskill.operators.verification import forecast_metrics
from airskill.plans.common import (
    read_complete_pairs,
    read_facts,
    read_pairs,
    read_stations,
)
from airskill.schemas import DIMENSIONS
from airskill.session import new_scratch_path
from airskill.sources.layers import read_tables


def station_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SELECT_ALL,
    folder: str | None = None,
) -> DataFrame:
    """Write all report sections and return summary metrics per station and indicator."""
    return report.write_station_report(
        spark, data_dir, folder or new_scratch_path(spark, "report"), selection
    )


def dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display labels and sort positions for the station and indicator selectors."""
    return reports.dimension_labels(*read_tables(spark, data_dir, *DIMENSIONS))


def series_extent(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the pair count and the first and last local date of each series."""
    return reports.series_extent(read_pairs(spark, data_dir, selection))


def pollutant_series(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return hourly values, forecast errors and index levels in local time."""
    return reports.pollutant_series(read_pairs(spark, data_dir, selection))


def forecast_scorecard(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return forecast error metrics with station and indicator names, units and qualitative ratings."""
    metrics = forecast_metrics(read_complete_pairs(spark, data_dir, selection))
    return reports.forecast_scorecard(
        metrics, *read_tables(spark, data_dir, *DIMENSIONS)
    )


def station_series_lookup(
    spark: SparkSession,
    data_dir: str,
    station: int | str = "K12",
    indicator_id: int | None = 23,
    observation_type: str | None = MEASURED,
) -> DataFrame:
    """Return one station's time series. Indicator and type columns are included only when their filter is ``None``."""
    facts = read_facts(spark, data_dir)
    stations = read_stations(spark, data_dir)
    series = reports.station_series(
        facts, stations, station, indicator_id, observation_type
    )
    filters = {"indicator_id": indicator_id, "observation_type": observation_type}
    unfiltered_columns = [column for column, value in filters.items() if value is None]
    return series.select(
        "station_id", *unfiltered_columns, "ts_hour", "ts_local", "value", "position"
    )


def observed_level_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum observed concentration per pollutant and index level."""
    return segments.observed_level_ranges(read_facts(spark, data_dir))


def observed_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive chart level boundaries from the data and count the values they would reclassify."""
    return segments.observed_boundaries(read_facts(spark, data_dir))


def threshold_crossings(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each series with interpolated points added where it crosses an index breakpoint."""
    return segments.threshold_crossings(read_facts(spark, data_dir, selection))


def level_segments(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Split measured and forecast series into single-level segments, using boundaries derived from all facts."""
    pollutant_facts = filter_by_values(
        read_facts(spark, data_dir, selection), "indicator_id", POLLUTANTS
    )
    return segments.level_segments(
        build_pairs(pollutant_facts), observed_boundaries(spark, data_dir)
    )
