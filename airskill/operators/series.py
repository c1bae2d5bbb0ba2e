"""Filter the fact table and pivot its measured and forecast values into pairs."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airskill.domain import LOCAL_ZONE, MEASURED
from airskill.functions.scores import varies
from airskill.functions.times import timestamp_lit, utc_date
from airskill.operators.relational import (
    drop_null_rows,
    repartition_by_keys,
    filter_by_values,
)
from airskill.operators.sequences import hour_block
from airskill.schemas import PAIR_KEY, SERIES_KEY
from airskill.session import create_literal_df

MAX_LISTED_IDS = 1000


def select_series(
    df: DataFrame,
    station_id: int | None = None,
    indicator_id: int | None = None,
    observation_type: str | None = None,
) -> DataFrame:
    """Filter by station, indicator and observation type, skipping any filter that is None."""
    filters = {
        "station_id": station_id,
        "indicator_id": indicator_id,
        "observation_type": observation_type,
    }
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def select_stations(
    df: DataFrame, dim_station: DataFrame, stations: Collection[int | str] | None
) -> DataFrame:
    """Filter to all stations matching the given ids or codes; None keeps every station.

    Codes are resolved to ids eagerly, so that a short id list can be pushed down to the scan as literals.
    """
    if not (
        codes := [station for station in stations or () if isinstance(station, str)]
    ):
        return filter_by_values(df, "station_id", stations)
    explicit_id_rows = [
        {"station_id": station} for station in stations if not isinstance(station, str)
    ]
    ids_df = filter_by_values(dim_station, "station_code", codes).select("station_id")
    ids_df = ids_df.union(
        create_literal_df(df.sparkSession, "station_id bigint", explicit_id_rows)
    )
    ids = [row.station_id for row in ids_df.take(MAX_LISTED_IDS + 1)]
    return filter_by_values(
        df, "station_id", ids if len(ids) <= MAX_LISTED_IDS else ids_df
    )


def select_station(
    df: DataFrame, dim_station: DataFrame, station: int | str | None
) -> DataFrame:
    """Apply :func:`select_stations` to a single id or code."""
    return select_stations(df, dim_station, None if station is None else [station])


def filter_local_dates(
    df: DataFrame, start: date | None, end: date | None, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Filter to local dates from ``start`` to ``end`` inclusive; None leaves that side unbounded.

    Converting the bounds instead of the column allows predicate pushdown to the Parquet scan. Tables
    partitioned by ``day`` are also filtered on that column for partition pruning.
    """

    def local_midnight(day: date):
        return timestamp_lit(datetime.combine(day, time(), ZoneInfo(zone)))

    has_day_column = "day" in df.columns
    if start is not None:
        df = df.filter(col("ts_hour") >= local_midnight(start))
        df = (
            df.filter(col("day") >= utc_date(local_midnight(start)))
            if has_day_column
            else df
        )
    if end is not None:
        df = df.filter(
            col("ts_hour") < (end_exclusive := local_midnight(end + timedelta(days=1)))
        )
        df = df.filter(col("day") <= utc_date(end_exclusive)) if has_day_column else df
    return df


@dataclass(frozen=True)
class Selection:
    """Report filters: stations by id or code, indicators, and a local date range. None disables a filter."""

    stations: Collection[int | str] | None = None
    indicator_ids: Collection[int] | None = None
    start: date | None = None
    end: date | None = None

    def in_period(self, df: DataFrame) -> DataFrame:
        return filter_local_dates(df, self.start, self.end)

    def with_all_indicators(self) -> "Selection":
        """Return a copy without the indicator filter, since the overall index always depends on all pollutants."""
        return replace(self, indicator_ids=None)


SELECT_ALL = Selection()


def select_values_by_type(
    facts: DataFrame, observation_type: str, output_col: str = "value"
) -> DataFrame:
    """Select station, indicator, hour and value for one observation type, including null values."""
    return select_series(facts, observation_type=observation_type).select(
        *PAIR_KEY, col("value").alias(output_col)
    )


def measurements(facts: DataFrame) -> DataFrame:
    """Select station, indicator, hour and ``value`` for non-null measurements."""
    return drop_null_rows(select_values_by_type(facts, MEASURED), ["value"])


def with_errors(pairs: DataFrame) -> DataFrame:
    """Add ``diff``, the forecast minus the measured value, and its absolute value ``abs_error``."""
    diff = col("forecast_value") - col("measured_value")
    return pairs.withColumns({"diff": diff, "abs_error": F.abs(diff)})


def pivot_observations(facts: DataFrame, as_view: bool = False) -> DataFrame:
    """Pivot to one row per series and hour: ``measured_value``, ``forecast_value`` and ``is_pair`` (both facts exist).

    A single shuffle partitions by series and hour block. Per-series partial aggregation therefore reduces
    the rows about a thousandfold before the next shuffle, and windows within a block need no shuffle. A
    self-join would scan twice and spread every series across all partitions.

    Triggers an eager count to bound the partition size. With ``as_view``, the plan stays lazy and Spark sizes
    the partitions, which suits results that will be filtered to a small subset.
    """
    is_measured = col("is_measured")
    value = col("value")
    flagged = facts.select(
        *PAIR_KEY, "value", (col("observation_type") == MEASURED).alias("is_measured")
    )
    block_key = [*SERIES_KEY, hour_block()]
    partitioned = (
        flagged.repartition(*block_key)
        if as_view
        else repartition_by_keys(flagged, *block_key)
    )
    grouped = partitioned.groupBy(*PAIR_KEY, hour_block().alias("block"))
    return grouped.agg(
        F.max(when(is_measured, value)).alias("measured_value"),
        F.max(when(~is_measured, value)).alias("forecast_value"),
        varies(is_measured).alias("is_pair"),
    ).drop("block")


def build_pairs(facts: DataFrame, as_view: bool = False) -> DataFrame:
    """Return one row per series and hour with both a measured and a forecast fact, even if their values are null."""
    return with_errors(
        pivot_observations(facts, as_view).filter("is_pair").drop("is_pair")
    )


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the rows from :func:`build_pairs` that can be scored because both values are non-null."""
    return drop_null_rows(pairs, ["measured_value", "forecast_value"])
