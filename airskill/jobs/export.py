"""Archive a catalog and export it as flattened CSV."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, transform

from airskill.functions.documents import json_field, json_number, parse_json_strict
from airskill.functions.numbers import parse_long
from airskill.functions.text import quoted_col
from airskill.sources.exchange import (
    archive_json,
    export_csv,
    read_catalog_csv,
    build_string_schema,
)
from airskill.sources.flatten import flatten_json, find_unreadable_documents
from airskill.sources.responses import deduplicate_payloads


def export_catalog(
    payloads: DataFrame, output_dir: str, record_path: str | None = None
) -> DataFrame:
    """Write a catalog to a new ``output_dir`` and return its records as read back from the CSV files.

    ``raw`` contains the original documents, ``unreadable`` a report of those that are scalars or invalid
    JSON, and ``csv`` the flattened records with their column list.
    """
    archive_json(deduplicate_payloads(payloads), f"{output_dir}/raw")
    archive_json(find_unreadable_documents(payloads), f"{output_dir}/unreadable")
    records = flatten_json(payloads, record_path)
    export_csv(records, f"{output_dir}/csv")
    return read_catalog_csv(
        payloads.sparkSession, f"{output_dir}/csv", build_string_schema(records.columns)
    )


def _col_or_null(df: DataFrame, name: str) -> Column:
    """Return the named column, or a null literal if it is missing. Exports omit fields that no record populates."""
    return quoted_col(name) if name in df.columns else lit(None).cast("string")


def _record_key_columns() -> list[Column]:
    return [col("payload_id").cast("bigint"), col("position").cast("int")]


def to_typed_stations(catalog_df: DataFrame) -> DataFrame:
    """Select, rename and cast the known fields of an exported station catalog."""
    string_fields = {
        "station_type": "type",
        "station_name": "name",
        "description": "description",
        "image": "image",
        "station_code": "station_code",
        "indicators": "indicators",
    }
    coordinates = parse_json_strict(
        _col_or_null(catalog_df, "geometry.coordinates"), "array<variant>"
    )
    return catalog_df.select(
        *_record_key_columns(),
        parse_long(_col_or_null(catalog_df, "id")).alias("station_id"),
        transform(coordinates, json_number).alias("coordinates"),
        *(
            _col_or_null(catalog_df, f"properties.{field}").alias(name)
            for name, field in string_fields.items()
        ),
    )


def to_typed_indicators(catalog_df: DataFrame) -> DataFrame:
    """Select and cast the known fields of an exported indicator catalog, including the provider's level limits."""
    levels = parse_json_strict(_col_or_null(catalog_df, "levels"), "array<variant>")
    return catalog_df.select(
        *_record_key_columns(),
        parse_long(_col_or_null(catalog_df, "id")).alias("indicator_id"),
        _col_or_null(catalog_df, "name").alias("indicator_name"),
        *(
            _col_or_null(catalog_df, field).alias(field)
            for field in ("formula", "unit", "description")
        ),
        transform(levels, lambda level: json_number(json_field(level, "limit"))).alias(
            "level_limits"
        ),
    )
