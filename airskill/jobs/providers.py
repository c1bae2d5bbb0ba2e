"""Payload providers for a refresh, backed by recorded tables or live web services."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from airskill.domain import (
    FORECAST_SOURCE,
    LOOKBACK_DAYS,
    MONITORING_SOURCE,
    POLLUTANTS,
)
from airskill.functions.times import timestamp_lit
from airskill.jobs.fetch import fetch_and_load
from airskill.jobs.load import get_feed, load_and_log_failures
from airskill.operators.relational import filter_by_values
from airskill.operators.series import select_stations
from airskill.session import create_literal_df, run_concurrently
from airskill.sources import transports
from airskill.sources.layers import read_payloads
from airskill.sources.requests import REQUEST_TYPE, Transport, fetch_payloads
from airskill.sources.tables import Table
from airskill.sources.warehouse import Warehouse

URL_CONFIG_KEYS = (
    "spark.airskill.url.stations",
    "spark.airskill.url.indicators",
    "spark.airskill.url.measurements",
    "spark.airskill.url.forecasts",
)


class PayloadProvider(Protocol):
    """Supplies the payloads for one refresh."""

    def catalogs(
        self, warehouse: Warehouse, as_of: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pages of the station and indicator catalogs."""

    def load(
        self,
        warehouse: Warehouse,
        as_of: datetime,
        station_codes: Collection[str] | None,
        indicator_ids: Collection[int] | None,
    ) -> None:
        """Load both feeds into staging, after the dimensions are seeded. Failed runs remain in the audit log."""


@dataclass(frozen=True)
class Recordings:
    """Provides previously fetched payloads. Loads every run, filtered to the selected stations and indicators."""

    station_payloads: DataFrame
    indicator_payloads: DataFrame
    measurement_payloads: DataFrame
    forecast_payloads: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Recordings":
        feeds = ("station", "indicator", "measurement", "forecast")
        return cls(
            *(read_payloads(spark, data_dir, f"{feed}_payloads") for feed in feeds)
        )

    def catalogs(
        self, warehouse: Warehouse, as_of: datetime
    ) -> tuple[DataFrame, DataFrame]:
        return self.station_payloads, self.indicator_payloads

    def load(self, warehouse, as_of, station_codes, indicator_ids) -> None:
        def load_feed(source: str, payloads: DataFrame) -> None:
            selected_df = select_stations(
                payloads, warehouse.dim_station.read(), station_codes
            )
            load_and_log_failures(
                warehouse,
                get_feed(source, indicator_ids or POLLUTANTS),
                selected_df,
                as_of,
            )

        measurements_df = filter_by_values(
            self.measurement_payloads, "indicator_id", indicator_ids
        )
        feeds = (MONITORING_SOURCE, measurements_df), (
            FORECAST_SOURCE,
            self.forecast_payloads,
        )
        run_concurrently(warehouse.spark, [partial(load_feed, *feed) for feed in feeds])


@dataclass(frozen=True)
class WebServices:
    """Fetches payloads and writes them to the warehouse's raw layer before they are parsed."""

    stations: Transport
    indicators: Transport
    measurements: Transport
    forecasts: Transport
    days: int = LOOKBACK_DAYS
    max_in_flight: int = 8

    @classmethod
    def at(
        cls,
        stations_url: str,
        indicators_url: str,
        measurements_url: str,
        forecasts_url: str,
        **settings,
    ) -> "WebServices":
        """Create a provider from the four service URLs."""
        return cls(
            transports.HttpTransport(
                stations_url, transports.CATALOG_PARAMETERS, timeout_seconds=30
            ),
            transports.HttpTransport(
                indicators_url, transports.CATALOG_PARAMETERS, timeout_seconds=30
            ),
            transports.HttpTransport(
                measurements_url, transports.MEASUREMENT_PARAMETERS
            ),
            transports.HttpTransport(forecasts_url, transports.FORECAST_PARAMETERS),
            **settings,
        )

    @staticmethod
    def are_named(spark: SparkSession) -> bool:
        """Return whether every key in ``URL_CONFIG_KEYS`` is set in the session config."""
        return all(spark.conf.get(key, None) for key in URL_CONFIG_KEYS)

    @classmethod
    def from_settings(cls, spark: SparkSession, **settings) -> "WebServices":
        """Create a provider from the URLs set under ``URL_CONFIG_KEYS`` in the session config."""
        if not cls.are_named(spark):
            raise ValueError(
                f"set the addresses of the services in {', '.join(URL_CONFIG_KEYS)}"
            )
        return cls.at(*map(spark.conf.get, URL_CONFIG_KEYS), **settings)

    def catalogs(
        self, warehouse: Warehouse, as_of: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch both catalogs, raising an error if either is unavailable."""
        return (
            self._record_catalog(warehouse.station_payloads, self.stations, as_of),
            self._record_catalog(warehouse.indicator_payloads, self.indicators, as_of),
        )

    def transport(self, source: str) -> Transport:
        """Return the transport for a feed."""
        return {MONITORING_SOURCE: self.measurements, FORECAST_SOURCE: self.forecasts}[
            source
        ]

    def load(self, warehouse, as_of, station_codes, indicator_ids) -> None:
        """Fetch and load each feed as a new run. Failed requests are recorded too, and fail their run."""
        selection = self.days, station_codes, indicator_ids or POLLUTANTS
        for source in (MONITORING_SOURCE, FORECAST_SOURCE):
            fetch_and_load(
                warehouse,
                source,
                as_of,
                self.transport(source),
                *selection,
                self.max_in_flight,
            )

    def _record_catalog(
        self, raw_table: Table, transport: Transport, as_of: datetime
    ) -> DataFrame:
        is_current = col("loaded_at") == timestamp_lit(as_of)
        if raw_table.read().filter(is_current).isEmpty():
            request_df = create_literal_df(
                raw_table.spark, "request_type string", [{"request_type": REQUEST_TYPE}]
            )
            page_df = fetch_payloads(
                request_df, transport, max_in_flight=1, strict=True
            ).select(
                unix_micros(timestamp_lit(as_of)).alias("payload_id"),
                timestamp_lit(as_of).alias("loaded_at"),
                col("body").alias("payload"),
            )
            raw_table.append(page_df)
        return raw_table.read().filter(is_current)
