"""Station, indicator and time dimensions, plus related tables derived from the archived catalogues."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    weekday,
    when,
)

from airskill.domain import FORECAST, LOCAL_ZONE, MEASURED, POLLUTANTS
from airskill.functions.times import (
    to_epoch_hour,
    from_epoch_hour,
    timestamp_lit,
    local_date,
    local_hour,
    utc_offset_hours,
)
from airskill.operators.relational import drop_null_rows, keep_last
from airskill.operators.sequences import (
    BLOCK_HOURS,
    sort_into_blocks,
    with_next,
    with_previous,
    with_row_number,
)
from airskill.session import materialize

# Sort order for catalogue entries with the same key; the last entry is the latest.
CATALOG_ORDER = ["loaded_at", "payload_id", "position"]
STATION_ATTRIBUTES = ["station_name", "station_code", "station_type", "lat", "lon"]


def filter_valid_stations(features_df: DataFrame) -> DataFrame:
    """Keep catalogue features that have the id, name and coordinates required for a dimension row."""
    valid_df = drop_null_rows(features_df, ["station_id", "station_name", "lat", "lon"])
    return valid_df.select("station_id", *STATION_ATTRIBUTES, *CATALOG_ORDER)


def get_latest_entries(entries_df: DataFrame, key: str) -> DataFrame:
    """Return the latest catalogue entry for each key."""
    return keep_last(entries_df, [key], CATALOG_ORDER).drop(*CATALOG_ORDER)


def upsert_dimension(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    as_of: datetime,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Upsert ``batch_df`` into a dimension (SCD Type 1). Nulls overwrite existing values, and no rows are deleted.

    ``batch_df`` must have one row per key. Its rows get a new ``updated_at`` even if nothing changed. Columns
    missing from the batch keep their existing values, or are filled from ``defaults`` for inserted rows.
    """
    source_df = batch_df.withColumn("updated_at", timestamp_lit(as_of))
    target_df = existing_df.select(key, struct(*existing_df.columns).alias("stored"))
    merged_df = target_df.join(
        source_df.select(key, struct(*source_df.columns).alias("fresh")), key, "full"
    )

    def resolve_column(column: str):
        if column in source_df.columns:
            return when(col("fresh").isNotNull(), col("fresh")[column]).otherwise(
                col("stored")[column]
            )
        default = lit((defaults or {}).get(column))
        return when(col("stored").isNotNull(), col("stored")[column]).otherwise(default)

    return merged_df.select(
        *(resolve_column(column).alias(column) for column in existing_df.columns)
    )


def build_station_history(features_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of station attributes, with a validity interval for each version.

    A new version starts when the name, code, type or coordinates differ from the previous snapshot. A station
    missing from a catalogue keeps its current version.
    """
    snapshots_df = keep_last(
        filter_valid_stations(features_df), ["station_id", "loaded_at"], CATALOG_ORDER
    )
    blocked_df, ordering = sort_into_blocks(
        snapshots_df.drop("payload_id", "position"), ["station_id"], ["loaded_at"]
    )
    lagged_df = with_previous(blocked_df, ordering, STATION_ATTRIBUTES, "previous")
    changes_df = materialize(
        lagged_df.filter(~struct(*STATION_ATTRIBUTES).eqNullSafe(col("previous"))).drop(
            "previous"
        )
    )
    versions_df = with_next(
        with_row_number(changes_df, ordering, "version"),
        ordering,
        ["loaded_at"],
        "next",
    )
    return versions_df.select(
        "station_id",
        col("version").cast("int"),
        *STATION_ATTRIBUTES,
        col("loaded_at").alias("valid_from"),
        col("next.loaded_at").alias("valid_to"),
    )


def advertised_indicators(features_df: DataFrame) -> DataFrame:
    """Return the raw ``indicators`` text and parsed ``indicator_ids`` from each station's latest catalogue feature."""
    valid_df = drop_null_rows(features_df, ["station_id"])
    return get_latest_entries(
        valid_df.select("station_id", "indicators", "indicator_ids", *CATALOG_ORDER),
        "station_id",
    )


def invalid_indicator_lists(advertised_df: DataFrame) -> DataFrame:
    """Return stations whose indicator list cannot be parsed, with the raw text. Ingestion would skip these stations."""
    return advertised_df.filter(col("indicator_ids").isNull()).select(
        "station_id", "indicators"
    )


def station_indicator_pairs(
    advertised_df: DataFrame, pollutants: Collection[int] = POLLUTANTS
) -> DataFrame:
    """Return one row per station and advertised indicator; ``has_all_five`` flags stations with every pollutant."""
    indicator_ids = col("indicator_ids")
    missing_pollutants = array_except(
        lit(list(pollutants)).cast("array<bigint>"), indicator_ids
    )
    occurrences = F.filter(
        indicator_ids, lambda listed_id: listed_id == col("indicator_id")
    )
    return advertised_df.withColumn(
        "indicator_id", explode(array_distinct(indicator_ids))
    ).select(
        "station_id",
        "indicator_id",
        array_size(occurrences).cast("bigint").alias("times_listed"),
        (array_size(missing_pollutants) == 0).alias("has_all_five"),
    )


def build_time_dimension(facts_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build one row per UTC hour from the earliest to the latest fact, with local calendar fields and fact counts."""
    counts_df = facts_df.groupBy("ts_hour").agg(
        *(
            count_if(col("observation_type") == obs_type).alias(f"n_{obs_type}")
            for obs_type in (MEASURED, FORECAST)
        )
    )
    bounds_df = facts_df.agg(
        to_epoch_hour(F.min("ts_hour")).alias("first"),
        to_epoch_hour(F.max("ts_hour")).alias("last"),
    )
    blocks_df = bounds_df.select(
        "last", explode(sequence("first", "last", lit(BLOCK_HOURS))).alias("start")
    )
    block_end = least(col("start") + BLOCK_HOURS - 1, "last")
    hours_df = blocks_df.select(explode(sequence("start", block_end)).alias("hour"))
    return (
        hours_df.select(from_epoch_hour(col("hour")).alias("ts_hour"))
        .join(counts_df, "ts_hour", "left")
        .select(
            "ts_hour",
            local_date("ts_hour", zone).alias("local_date"),
            local_hour("ts_hour", zone).alias("hour_local"),
            (weekday(local_date("ts_hour", zone)) + 1).alias("weekday"),
            utc_offset_hours("ts_hour", zone).alias("utc_offset_hours"),
            *(
                coalesce(f"n_{obs_type}", lit(0)).alias(f"n_{obs_type}")
                for obs_type in (MEASURED, FORECAST)
            ),
        )
    )
