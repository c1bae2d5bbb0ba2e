"""Builders for small test tables. All stations, readings and documents built by the tests are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airskill.domain import FORECAST_CODES
from airskill.schemas import TABLE_SCHEMAS
from airskill.session import create_literal_df

START = datetime(2025, 10, 20, tzinfo=UTC)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on 2025-10-20."""
    return START + timedelta(hours=hours)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame from rows and a table name or DDL schema. Omitted trailing columns are null."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, schema, [dict(zip(column_names, row)) for row in rows]
    )


def make_hourly_series(
    values: Sequence[float | None],
    observation_type: str = "measured",
    station: int = 1,
    indicator: int = 23,
    first_hour: int = 0,
) -> list[tuple]:
    """Build fact rows for consecutive hours."""
    return [
        (station, indicator, at(first_hour + offset), observation_type, value)
        for offset, value in enumerate(values)
    ]


def station(
    station_id: int,
    lat: float = 59.0,
    lon: float = 24.0,
    station_type: str | None = "URBAN",
) -> tuple:
    return (
        station_id,
        f"Station {station_id}",
        f"K{station_id}",
        station_type,
        lat,
        lon,
        True,
        START,
    )


def indicators() -> list[tuple]:
    return [
        (indicator_id, code, code.upper(), "µg/m3", code, None, START)
        for indicator_id, code in FORECAST_CODES.items()
    ]


def make_station_feature(
    station_id, name="Somewhere", coordinates=(24.0, 59.0), **properties
) -> dict:
    return {
        "id": station_id,
        "type": "Feature",
        "geometry": {"coordinates": coordinates, "type": "Point"},
        "properties": {
            "type": "URBAN",
            "name": name,
            "station_code": f"K{station_id}",
            **properties,
        },
    }


def make_station_page(*features) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "features": features, "bbox": [1, 2]},
        ensure_ascii=False,
    )


def compact(document) -> str:
    return json.dumps(document, separators=(",", ":"), ensure_ascii=False)


def make_measurement_response(
    payload_id: int, run_id: int, body, status: int | None = 200, station_id: int = 1
) -> tuple:
    """Build a measurement payload row for indicator 23. ``body`` is raw text or a list of (local time, value)."""
    if isinstance(body, list):
        body = compact(
            [
                {"id": 2**40 + i, "indicator": 23, "measured": t, "value": v}
                for i, (t, v) in enumerate(body)
            ]
        )
    return (
        payload_id,
        run_id,
        station_id,
        23,
        "30.10.2025,30.10.2025",
        at(payload_id),
        status,
        None,
        body,
    )


def make_forecast_response(
    payload_id: int, run_id: int, times, values, station_id: int = 1, **overrides
) -> tuple:
    """Build a forecast payload row using ``values`` for all five pollutants. ``overrides`` replaces or adds arrays."""
    hourly = {
        "time": times,
        **dict.fromkeys(FORECAST_CODES.values(), values),
        **overrides,
    }
    body = compact({"hourly": hourly})
    return (
        payload_id,
        run_id,
        station_id,
        START.date(),
        START.date(),
        at(payload_id),
        200,
        None,
        body,
    )
