"""Seed the station and indicator dimension tables from recorded catalogue payloads."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from airskill.domain import FORECAST_CODES, POLLUTANTS
from airskill.operators.dimensions import (
    get_latest_entries,
    upsert_dimension,
    filter_valid_stations,
)
from airskill.operators.relational import drop_null_rows, filter_by_values
from airskill.sources.catalogs import parse_indicators, parse_stations
from airskill.sources.warehouse import Warehouse


def seed_stations(
    warehouse: Warehouse,
    payloads: DataFrame,
    as_of: datetime,
    station_codes: Collection[str] | None = None,
) -> None:
    """Upsert the latest valid record of each station whose code is in ``station_codes`` (None for all)."""
    latest_df = get_latest_entries(
        filter_valid_stations(parse_stations(payloads)), "station_id"
    )
    updates_df = filter_by_values(latest_df, "station_code", station_codes)
    defaults = {"is_active": True}
    warehouse.recover()
    warehouse.dim_station.rewrite(
        lambda existing_df: upsert_dimension(
            existing_df, updates_df, "station_id", as_of, defaults
        )
    )


def seed_indicators(
    warehouse: Warehouse,
    payloads: DataFrame,
    as_of: datetime,
    indicator_ids: Collection[int] = POLLUTANTS,
    codes: Mapping[int, str] = FORECAST_CODES,
) -> None:
    """Upsert the latest record with a non-null name for each selected indicator. Fails if one has no forecast code."""
    named_df = drop_null_rows(
        parse_indicators(payloads, indicator_ids, codes), ["indicator_name"]
    )
    updates_df = get_latest_entries(named_df, "indicator_id")
    warehouse.recover()
    warehouse.dim_indicator.rewrite(
        lambda existing_df: upsert_dimension(
            existing_df, updates_df, "indicator_id", as_of
        )
    )
