"""Build the API requests for a load and fetch their responses as a DataFrame."""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from typing import Protocol
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    lit,
    raise_error,
    sort_array,
    struct,
    to_json,
    when,
)

from airskill.domain import LOCAL_ZONE, LOOKBACK_DAYS, POLLUTANTS
from airskill.functions.times import as_utc
from airskill.operators.relational import filter_by_values
from airskill.schemas import SERIES_KEY
from airskill.sources.responses import OK, classify_http_status

# Fixed request parameters for the measurement and forecast APIs.
REQUEST_TYPE = "INDICATOR"
MODEL_DOMAIN = "cams_europe"


def _lookback_date_range(
    as_of: datetime, days: int, time_zone: str
) -> tuple[date, date]:
    end_date = as_utc(as_of).astimezone(ZoneInfo(time_zone)).date()
    return end_date - timedelta(days=days), end_date


def build_series_requests(
    series: DataFrame, as_of: datetime, days: int, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build one measurement request per ``series`` row, looking back ``days`` days from the local date of ``as_of``."""
    date_range = ",".join(
        day.strftime("%d.%m.%Y") for day in _lookback_date_range(as_of, days, time_zone)
    )
    return series.select(
        *SERIES_KEY,
        lit(REQUEST_TYPE).alias("request_type"),
        lit(date_range).alias("date_range")
    )


def build_measurement_requests(
    dim_station: DataFrame,
    as_of: datetime,
    station_codes: Collection[str] | None = None,
    indicator_ids: Collection[int] = POLLUTANTS,
    days: int = LOOKBACK_DAYS,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build a request for each selected station and indicator pair using :func:`build_series_requests`."""
    indicator_id = explode(lit(sorted(set(indicator_ids))).cast("array<bigint>"))
    series = filter_by_values(dim_station, "station_code", station_codes).withColumn(
        "indicator_id", indicator_id
    )
    return build_series_requests(series, as_of, days, time_zone)


def build_forecast_requests(
    dim_station: DataFrame,
    dim_indicator: DataFrame,
    as_of: datetime,
    station_codes: Collection[str] | None = None,
    indicator_ids: Collection[int] = POLLUTANTS,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build one forecast request per selected station for all selected pollutants, up to the UTC date of ``as_of``."""
    start_date, end_date = _lookback_date_range(as_of, days, "UTC")
    sorted_indicators = sort_array(
        collect_list(struct("indicator_id", "forecast_code"))
    )
    forecast_codes = filter_by_values(dim_indicator, "indicator_id", indicator_ids).agg(
        array_join(sorted_indicators["forecast_code"], ",")
    )
    return filter_by_values(dim_station, "station_code", station_codes).select(
        "station_id",
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
        forecast_codes.scalar().alias("hourly"),
        lit(start_date.isoformat()).alias("start_date"),
        lit(end_date.isoformat()).alias("end_date"),
        lit("UTC").alias("timezone"),
        lit(MODEL_DOMAIN).alias("domains"),
    )


class Transport(Protocol):
    """Interface for executing requests. Implementations that make no network calls set ``replays = True``."""

    def __call__(self, requests: DataFrame, max_in_flight: int) -> DataFrame:
        """Return one row per request, with ``http_status``, ``error_text`` and ``body`` columns added."""


def fetch_payloads(
    requests: DataFrame,
    transport: Transport,
    max_in_flight: int = 8,
    strict: bool = False,
) -> DataFrame:
    """Execute all requests through ``transport``, with at most ``max_in_flight`` running concurrently.

    ``outcome`` is ``ok``, ``http_error`` or ``no_answer``, and ``body`` is null unless the outcome is ``ok``. In
    ``strict`` mode, any other outcome fails the query.
    """
    responses = transport(requests, max_in_flight).withColumn(
        "outcome", classify_http_status()
    )
    is_success = col("outcome") == OK
    if strict:
        request_json = to_json(struct(*requests.columns, "http_status", "error_text"))
        error_expr = raise_error(concat("outcome", lit(" for request "), request_json))
        responses = responses.filter(when(is_success, True).otherwise(error_expr))
    return responses.withColumn("body", when(is_success, col("body")))
