"""Parsers for the monitoring network's station (GeoJSON) and indicator (JSON array) catalogs.

Only the top-level structure has a declared schema. Entries are parsed as variants, so a malformed field
becomes null without invalidating the whole page. For duplicate JSON keys, the last value is used.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, posexplode, transform, when

from airskill.domain import FAILED, FORECAST_CODES, PASSED, POLLUTANTS
from airskill.functions.documents import (
    json_elements,
    json_field,
    json_integer,
    json_number,
    json_text,
    parse_json_strict,
    allow_duplicate_json_keys,
)
from airskill.functions.numbers import parse_coordinates, parse_id_list, parse_long
from airskill.functions.text import decode_labels, quoted_col, normal_unit
from airskill.operators.relational import filter_by_values
from airskill.sources.responses import deduplicate_payloads

STATION_DOCUMENT_SCHEMA = "struct<features:array<variant>>"
INDICATOR_DOCUMENT_SCHEMA = "array<variant>"

# Header columns of a station catalog CSV export.
STATION_CSV_COLUMNS = (
    "id",
    "type",
    "geometry.coordinates",
    "geometry.type",
    "properties.type",
    "properties.name",
    "properties.description",
    "properties.image",
    "properties.station_code",
    "properties.indicators",
)

POLLUTANT_UNIT = "ug/m3"

_LINEAGE_COLUMNS = ["payload_id", "loaded_at", "position"]


def _entries(payloads: DataFrame, entries: Column) -> DataFrame:
    pages = allow_duplicate_json_keys(payloads)
    return pages.select(
        "payload_id", "loaded_at", posexplode(entries).alias("position", "entry")
    )


def _entry_field(path: str) -> Column:
    return json_field(col("entry"), path)


def _parse_advertised_ids(raw_ids: Column) -> Column:
    """Parse IDs from a JSON integer array or a comma-separated string. Return null if any ID is invalid."""
    ids = transform(json_elements(raw_ids), json_integer)
    validated_ids = when(
        forall(ids, lambda indicator_id: indicator_id.isNotNull()), ids
    )
    return when(ids.isNotNull(), validated_ids).otherwise(
        parse_id_list(json_text(raw_ids), strict=False)
    )


def parse_stations(payloads: DataFrame) -> DataFrame:
    """Parse valid catalog pages into one row per feature. Missing or incorrectly typed fields become null."""
    return _entries(
        payloads, parse_json_strict(col("payload"), STATION_DOCUMENT_SCHEMA)["features"]
    ).select(
        *_LINEAGE_COLUMNS,
        json_integer(_entry_field("id")).alias("station_id"),
        json_text(_entry_field("properties.name")).alias("station_name"),
        json_text(_entry_field("properties.station_code")).alias("station_code"),
        json_text(_entry_field("properties.type")).alias("station_type"),
        json_number(_entry_field("geometry.coordinates[1]")).alias("lat"),
        json_number(_entry_field("geometry.coordinates[0]")).alias("lon"),
        json_text(_entry_field("properties.indicators")).alias("indicators"),
        _parse_advertised_ids(_entry_field("properties.indicators")).alias(
            "indicator_ids"
        ),
    )


def explode_indicator_items(
    payloads: DataFrame, indicator_ids: Collection[int] | None = None
) -> DataFrame:
    """Explode each catalog that is a JSON array into one row per item, optionally filtered by indicator ID."""
    items = _entries(
        payloads, parse_json_strict(col("payload"), INDICATOR_DOCUMENT_SCHEMA)
    ).select(
        *_LINEAGE_COLUMNS,
        json_integer(_entry_field("id")).alias("indicator_id"),
        json_text(_entry_field("name")).alias("indicator_name"),
        *(
            json_text(_entry_field(name)).alias(name)
            for name in ("formula", "unit", "description")
        ),
    )
    return filter_by_values(items, "indicator_id", indicator_ids)


def parse_indicators(
    payloads: DataFrame,
    indicator_ids: Collection[int] = POLLUTANTS,
    codes: Mapping[int, str] = FORECAST_CODES,
) -> DataFrame:
    """Parse the selected indicators and add ``forecast_code``. Raise ``ValueError`` if any has no code."""
    if unmapped_ids := sorted(set(indicator_ids) - set(codes)):
        raise ValueError(f"no forecast code is known for the indicators {unmapped_ids}")
    items = explode_indicator_items(payloads, indicator_ids)
    return items.withColumn("forecast_code", decode_labels(col("indicator_id"), codes))


def check_indicator_units(
    payloads: DataFrame,
    indicator_ids: Collection[int] = POLLUTANTS,
    expected_unit: str = POLLUTANT_UNIT,
) -> DataFrame:
    """Check each pollutant's normalized unit against the unit the index assumes, for every catalog version."""
    normalized_unit = normal_unit(col("unit"))
    return explode_indicator_items(
        deduplicate_payloads(payloads), indicator_ids
    ).select(
        "payload_id",
        "position",
        "indicator_id",
        "unit",
        normalized_unit.alias("normal_unit"),
        when(normalized_unit == expected_unit, PASSED)
        .otherwise(FAILED)
        .alias("status"),
    )


def build_station_catalog(flat_stations: DataFrame) -> DataFrame:
    """Build a station table from the flattened, dot-named string columns of a catalog export."""
    coordinates = parse_coordinates(quoted_col("geometry.coordinates"))
    return flat_stations.select(
        parse_long(col("id")).alias("station_id"),
        quoted_col("properties.name").alias("station_name"),
        quoted_col("properties.type").alias("station_type"),
        quoted_col("properties.station_code").alias("station_code"),
        quoted_col("properties.indicators").alias("indicator_ids"),
        quoted_col("geometry.coordinates").alias("coordinates"),
        coordinates["lon"].alias("lon"),
        coordinates["lat"].alias("lat"),
    )
