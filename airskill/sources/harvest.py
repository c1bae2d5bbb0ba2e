"""Permissive parsing of measurement responses, intended for feed exploration rather than ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
    when,
    xxhash64,
)

from airskill.functions.numbers import parse_finite_double, parse_long
from airskill.functions.times import parse_timestamp_ntz
from airskill.operators.relational import lookup_join
from airskill.operators.series import select_station
from airskill.session import materialize
from airskill.sources.requests import Transport, fetch_payloads
from airskill.sources.responses import decode_measurements, deduplicate_payloads

_ITEM_FIELDS = ("id", "indicator", "measured", "value")


def coerce_readings(items: DataFrame) -> DataFrame:
    """Parse ``measured`` as a local timestamp and ``value`` as a double. Invalid values become null."""
    return items.withColumns(
        {
            "measured": parse_timestamp_ntz(col("measured")),
            "value": parse_finite_double(col("value")),
        }
    )


def _extract_readings(decoded_df: DataFrame) -> DataFrame:
    is_failed = col("items").isNull()
    status = col("http_status")
    error_status = coalesce(
        when(status != 200, status.cast("string")), "error_text", lit("unreadable")
    )
    responses = decoded_df.filter(is_failed | (array_size("items") > 0))
    items = responses.withColumn("error_status", when(is_failed, error_status)).select(
        "payload_id",
        "station_id",
        "indicator_id",
        "error_status",
        posexplode_outer("items").alias("position", "item"),
    )
    item_indicator_id = when(
        col("error_status").isNull(), parse_long(col("item.indicator"))
    )
    return coerce_readings(
        items.select(
            "payload_id",
            coalesce("position", lit(0)).alias("position"),
            "station_id",
            item_indicator_id.otherwise(col("indicator_id")).alias("indicator_id"),
            parse_long(col("item.id")).alias("monitoring_id"),
            "item.measured",
            "item.value",
            "error_status",
        )
    )


def _join_stations(readings: DataFrame, dim_station: DataFrame) -> DataFrame:
    stations = dim_station.select(
        "station_id", "station_name", "station_type", "station_code"
    )
    return lookup_join(readings, stations, ["station_id"], "payload_id", "left").select(
        "payload_id",
        "position",
        "station_id",
        "station_name",
        "station_type",
        "station_code",
        "indicator_id",
        "monitoring_id",
        "measured",
        "value",
        "error_status",
    )


def harvest_readings(payloads: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Return one row per item of each valid response, and one ``error_status`` row per failed or malformed response."""
    return _join_stations(
        _extract_readings(
            deduplicate_payloads(decode_measurements(payloads, _ITEM_FIELDS))
        ),
        dim_station,
    )


def harvest_requests(
    requests: DataFrame, transport: Transport, dim_station: DataFrame
) -> DataFrame:
    """Send measurement requests and parse the responses as in :func:`harvest_readings`."""
    responses = fetch_payloads(requests, transport)
    if "payload_id" not in responses.columns:
        responses = responses.withColumn("payload_id", xxhash64(*requests.columns))
    return _join_stations(
        _extract_readings(decode_measurements(responses, _ITEM_FIELDS)), dim_station
    )


def get_latest_snapshot(
    readings: DataFrame, time_column: str = "measured"
) -> DataFrame:
    """Return the rows at the table's latest timestamp. Stations with only older readings are excluded."""
    return readings.filter(
        col(time_column) == readings.agg(F.max(time_column)).scalar()
    )


def station_last_hour(
    payloads: DataFrame,
    dim_station: DataFrame,
    dim_indicator: DataFrame,
    station: int | str | None = None,
) -> DataFrame:
    """Return readings at the network's latest timestamp with names and units, optionally for one station ID or code."""
    readings = materialize(
        _extract_readings(decode_measurements(payloads, _ITEM_FIELDS)).drop(
            "error_status"
        )
    )
    snapshot = get_latest_snapshot(readings).distinct()
    enriched_df = select_station(snapshot, dim_station, station).join(
        dim_station, "station_id", "left"
    )
    return enriched_df.join(dim_indicator, "indicator_id", "left").select(
        "payload_id",
        "position",
        "station_id",
        "station_name",
        "station_code",
        "station_type",
        "indicator_id",
        "indicator_name",
        "formula",
        "unit",
        "description",
        "value",
        "measured",
        "monitoring_id",
    )
