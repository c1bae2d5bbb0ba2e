"""Queries over the station and indicator catalogues: dimension seeding, exports and change tracking."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airskill.domain import POLLUTANTS
from airskill.jobs.export import export_catalog, to_typed_indicators, to_typed_stations
from airskill.jobs.seed import seed_indicators, seed_stations
from airskill.operators import dimensions
from airskill.operators.profiling import value_counts
from airskill.plans.common import REFRESH_TIME, create_warehouse, read_stations
from airskill.session import materialize, new_scratch_path
from airskill.sources import catalogs
from airskill.sources.exchange import (
    bundle_csv_files,
    export_csv,
    read_catalog_csv,
    build_string_schema,
)
from airskill.sources.flatten import profile_fields
from airskill.sources.layers import read_layer, read_payloads

log = logging.getLogger(__name__)


def _read_station_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payloads(spark, data_dir, "station_payloads")


def _read_indicator_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_layer(spark, data_dir, "indicator_payloads")


def seed_station_dimension(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REFRESH_TIME,
    station_codes: Collection[str] | None = None,
) -> DataFrame:
    """Update the station dimension from the raw catalogue payloads and return the stored table."""
    warehouse = create_warehouse(spark, data_dir, "dim_station")
    seed_stations(
        warehouse, _read_station_payloads(spark, data_dir), as_of, station_codes
    )
    return warehouse.dim_station.read()


def seed_indicator_dimension(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REFRESH_TIME,
    indicator_ids: Collection[int] = POLLUTANTS,
) -> DataFrame:
    """Update the indicator dimension from the raw catalogue payloads and return the stored table."""
    warehouse = create_warehouse(spark, data_dir, "dim_indicator")
    seed_indicators(
        warehouse, _read_indicator_payloads(spark, data_dir), as_of, indicator_ids
    )
    return warehouse.dim_indicator.read()


def export_station_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the station catalogues, export their features to CSV, and read the export back."""
    output_dir = output_dir or new_scratch_path(spark, "stations")
    return to_typed_stations(
        export_catalog(
            _read_station_payloads(spark, data_dir), output_dir, record_path="features"
        )
    )


def export_indicator_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the indicator catalogues, export their records to CSV, and read the export back."""
    output_dir = output_dir or new_scratch_path(spark, "indicators")
    return to_typed_indicators(
        export_catalog(_read_indicator_payloads(spark, data_dir), output_dir)
    )


def read_station_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV exports to a scratch directory and read them as a cleaned station list."""
    scratch_dir = new_scratch_path(spark, "station-exports")
    bundle_csv_files(
        read_layer(spark, data_dir, "station_csv_files"),
        catalogs.STATION_CSV_COLUMNS,
        scratch_dir,
    )
    return catalogs.build_station_catalog(
        read_catalog_csv(
            spark, scratch_dir, build_string_schema(catalogs.STATION_CSV_COLUMNS)
        )
    )


def catalog_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in both catalogues, reporting how often and since when it is populated."""
    return profile_fields(
        {
            "stations": _read_station_payloads(spark, data_dir),
            "indicators": _read_indicator_payloads(spark, data_dir),
        }
    )


def indicator_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each version of the indicator catalogue lists the pollutants in micrograms per cubic metre."""
    return catalogs.check_indicator_units(_read_indicator_payloads(spark, data_dir))


def station_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name, location, type and code history as versions with validity periods (SCD Type 2)."""
    return dimensions.build_station_history(
        catalogs.parse_stations(_read_station_payloads(spark, data_dir))
    )


def station_indicator_pairs(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return the indicators each station currently advertises, writing stations with malformed lists to a CSV report."""
    advertised = materialize(
        dimensions.advertised_indicators(
            catalogs.parse_stations(_read_station_payloads(spark, data_dir))
        )
    )
    invalid = dimensions.invalid_indicator_lists(advertised)
    if n_invalid := invalid.count():
        report_dir = report_dir or new_scratch_path(spark, "invalid-indicator-lists")
        export_csv(invalid, report_dir)
        log.warning(
            "%d stations have an unreadable indicator list; see %s",
            n_invalid,
            report_dir,
        )
    return dimensions.station_indicator_pairs(advertised)


def station_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations of each type and rank the types by count."""
    counts = value_counts(read_stations(spark, data_dir), "station_type", "n_stations")
    return counts.withColumn("position", col("position").cast("int"))
