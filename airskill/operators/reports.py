"""Datasets for the forecast report: selection lists, time series and scorecard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from airskill.domain import BREAKPOINTS, FORECAST, LOCAL_ZONE, MEASURED, Breakpoints
from airskill.functions.levels import index_level
from airskill.functions.text import format_with_detail, strip_subscript_tags
from airskill.functions.times import local_date, utc_to_local
from airskill.operators.relational import drop_null_rows
from airskill.operators.sequences import (
    BlockOrdering,
    hour_block,
    number_rows,
    with_row_number,
)
from airskill.operators.series import select_series, select_station
from airskill.schemas import FACT_KEY, PAIR_KEY, SERIES_KEY

# Round metrics before comparing them with thresholds, so floating-point summation order cannot change a verdict.
_VERDICT_DECIMALS = 9


def correlation_verdict(correlation: Column) -> Column:
    """``very good`` above 0.8, ``moderate`` above 0.5, else ``weak``; ``not computable`` for null."""
    r = F.round(correlation, _VERDICT_DECIMALS)
    return (
        when(r.isNull(), "not computable")
        .when(r > 0.8, "very good")
        .when(r > 0.5, "moderate")
        .otherwise("weak")
    )


def bias_verdict(bias: Column) -> Column:
    """Label a bias ``none`` if its absolute value is below 0.5, else ``overestimates`` or ``underestimates``."""
    rounded = F.round(bias, _VERDICT_DECIMALS)
    return (
        when(F.abs(rounded) < 0.5, "none")
        .when(rounded > 0, "overestimates")
        .when(rounded < 0, "underestimates")
    )


def forecast_scorecard(
    metrics: DataFrame, dim_station: DataFrame, dim_indicator: DataFrame
) -> DataFrame:
    """Return the forecast metrics of known stations and indicators, enriched with names and verdict labels."""
    enriched = metrics.join(dim_station, "station_id").join(
        dim_indicator, "indicator_id"
    )
    return enriched.select(
        *SERIES_KEY,
        "station_name",
        "indicator_name",
        "unit",
        "n_observations",
        "mae",
        "bias",
        "correlation",
        correlation_verdict(col("correlation")).alias("correlation_verdict"),
        bias_verdict(col("bias")).alias("bias_verdict"),
    )


def pollutant_series(
    pairs: DataFrame, zone: str = LOCAL_ZONE, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Prepare measured/forecast pairs for plotting by adding local time and the index level of both values."""
    return pairs.select(
        *PAIR_KEY,
        utc_to_local("ts_hour", zone).alias("ts_local"),
        "measured_value",
        "forecast_value",
        col("diff").alias("error"),
        "abs_error",
        *(
            index_level(f"{side}_value", breakpoints).alias(f"{side}_index")
            for side in (MEASURED, FORECAST)
        ),
    )


def series_extent(pairs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each series' pair count, including incomplete pairs, and its first and last local date."""
    return pairs.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_pairs"),
        local_date(F.min("ts_hour"), zone).alias("first_date"),
        local_date(F.max("ts_hour"), zone).alias("last_date"),
    )


def station_series(
    facts: DataFrame,
    dim_station: DataFrame,
    station: int | str,
    indicator_id: int | None = None,
    observation_type: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the non-null values of a station, given by id or code, with local time and chronological ``position``.

    Ties within an hour are broken by indicator and observation type.
    """
    filtered_facts = select_series(
        facts, indicator_id=indicator_id, observation_type=observation_type
    )
    values = drop_null_rows(
        select_station(filtered_facts, dim_station, station), ["value"]
    ).select(*FACT_KEY, "value")
    ordering = BlockOrdering(
        ["station_id"],
        struct("ts_hour", "indicator_id", "observation_type"),
        hour_block(),
    )
    return with_row_number(values, ordering, "position").withColumn(
        "ts_local", utc_to_local("ts_hour", zone)
    )


def station_label() -> Column:
    """Format a station dimension row as ``name (code)``."""
    return format_with_detail(col("station_name"), col("station_code"))


def indicator_label() -> Column:
    """Format an indicator dimension row as ``name (formula)``."""
    return format_with_detail(
        col("indicator_name"), strip_subscript_tags(col("formula"))
    )


def dimension_labels(dim_station: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Build selection lists: stations as ``name (code)`` ordered by name, indicators as ``name (formula)`` by id."""
    stations = dim_station.select(
        lit("station").alias("kind"),
        col("station_id").alias("member_id"),
        station_label().alias("label"),
        col("station_name").alias("sort_name"),
    )
    indicators = dim_indicator.select(
        lit("indicator").alias("kind"),
        col("indicator_id").alias("member_id"),
        indicator_label().alias("label"),
    )
    members = stations.unionByName(indicators, allowMissingColumns=True)
    return number_rows(
        members, ["sort_name", "member_id"], "position", keys=["kind"]
    ).drop("sort_name")
