"""Transform staged readings and forecasts into hourly facts.

An *observation* is a staged row in the fact schema, plus its original timestamp ``observed_at`` before
truncation to the hour. Several observations may share one fact key.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    raise_error,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from airskill.domain import (
    FORECAST,
    FORECAST_SOURCE,
    MEASURED,
    MONITORING_SOURCE,
    NOISE_TOLERANCE,
    SUCCESS,
)
from airskill.functions.numbers import clamp_noise
from airskill.functions.times import truncate_to_hour, timestamp_lit, utc_date
from airskill.operators.relational import (
    in_known_ranges,
    repartition_by_range,
    repartition_by_keys,
    keep_first,
    keep_last,
    lookup_join,
    filter_by_values,
    with_membership_flag,
)
from airskill.schemas import FACT_KEY, SERIES_KEY

OnCollision = Literal["error", "latest"]

ADDED = "added"
_CHANGES = {"value": "revised", "source_run_id": "restamped", "observed_at": "retimed"}


class UpsertSizes(NamedTuple):
    """Upsert row counts (existing plus incoming) by UTC date string, and the stations that cause skew on any day."""

    by_day: Mapping[str, int]
    hot_stations: Collection[int]


def filter_successful_runs(runs: DataFrame, source: str) -> DataFrame:
    """Return the ledger rows for a feed's successful runs."""
    return runs.filter((col("source") == source) & (col("status") == SUCCESS))


def filter_successful_rows(
    staging: DataFrame, runs: DataFrame, source: str
) -> DataFrame:
    """Return the staged rows that belong to a successful run of the feed."""
    return filter_by_values(staging, "run_id", filter_successful_runs(runs, source))


def get_latest_successful_batch(
    staging: DataFrame, runs: DataFrame, source: str
) -> DataFrame:
    """Return the staged rows of the feed's highest successful run ID, or no rows if no run succeeded.

    The run ID is collected eagerly because filtering on a literal enables partition and row group pruning.
    """
    latest_run = (
        filter_successful_runs(runs, source)
        .select("run_id")
        .orderBy(desc("run_id"))
        .first()
    )
    return staging.filter(col("run_id") == lit(latest_run and latest_run.run_id))


def append_staging(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    loaded_at: datetime,
    n_rows: int | None = None,
) -> DataFrame:
    """Deduplicate ``batch``, keeping the first row per key by ``order``, and append the keys not yet staged.

    Pass the batch size as ``n_rows``, if known, to avoid an extra scan.
    """
    deduplicated = keep_first(
        repartition_by_keys(batch, *keys, n_rows=n_rows), keys, order
    )
    new_rows = deduplicated.join(existing.select(*keys), list(keys), "left_anti")
    return existing.unionByName(
        new_rows.withColumn("loaded_at", timestamp_lit(loaded_at)).select(
            existing.columns
        )
    )


def _to_observations(
    staged: DataFrame,
    observation_type: str,
    time_column: str,
    value: Column,
    *kept: str,
) -> DataFrame:
    return staged.select(
        "station_id",
        "indicator_id",
        truncate_to_hour(time_column).alias("ts_hour"),
        lit(observation_type).alias("observation_type"),
        value.alias("value"),
        col("run_id").alias("source_run_id"),
        col(time_column).alias("observed_at"),
        *kept,
    )


def measured_observations(
    staged: DataFrame, tolerance: float = NOISE_TOLERANCE
) -> DataFrame:
    """Convert staged readings to observations, clamping slightly negative values to zero."""
    return _to_observations(
        staged, MEASURED, "measured_at", clamp_noise(col("value"), tolerance)
    )


def with_indicator_ids(staged: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Join staged forecasts to every indicator whose code matches exactly, dropping unmatched rows."""
    codes = dim_indicator.select(
        "indicator_id", col("forecast_code").alias("indicator_code")
    )
    return staged.join(codes, "indicator_code")


def forecast_observations(staged: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Convert staged forecasts to observations. Values are model output, so they are never clamped."""
    return _to_observations(
        with_indicator_ids(staged, dim_indicator), FORECAST, "forecast_at", col("value")
    )


def combine_observations(measured: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union both feeds into one long-format table, distinguished by ``observation_type``."""
    return measured.unionByName(forecast)


def staged_observations(
    measurements: DataFrame, forecasts: DataFrame, dim_indicator: DataFrame
) -> DataFrame:
    """Convert the staged rows of both feeds to observations."""
    return combine_observations(
        measured_observations(measurements),
        forecast_observations(forecasts, dim_indicator),
    )


def union_feeds(measurements: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union both feeds, batch or streaming, as observations with ``loaded_at``.

    Forecasts are still identified by ``indicator_code`` and have a null ``indicator_id``.
    """
    unmapped = forecasts.withColumn("indicator_id", lit(None))
    clamped = clamp_noise(col("value"), NOISE_TOLERANCE)
    measured = _to_observations(
        measurements, MEASURED, "measured_at", clamped, "loaded_at"
    )
    forecast = _to_observations(
        unmapped, FORECAST, "forecast_at", col("value"), "loaded_at", "indicator_code"
    )
    return measured.unionByName(forecast, allowMissingColumns=True)


def unioned_feeds_to_observations(
    unioned: DataFrame, dim_indicator: DataFrame
) -> DataFrame:
    """Convert the output of :func:`union_feeds` to that of :func:`staged_observations` in a single pass."""
    codes = dim_indicator.select(
        col("indicator_id").alias("coded"), col("forecast_code").alias("indicator_code")
    )
    joined = lookup_join(unioned, codes, ["indicator_code"], "observed_at", "left")
    valid = joined.filter(
        (col("observation_type") == MEASURED) | col("coded").isNotNull()
    )
    return valid.withColumn("indicator_id", coalesce("coded", "indicator_id")).drop(
        "coded", "indicator_code", "loaded_at"
    )


def observation_source() -> Column:
    """Return an expression that maps ``observation_type`` to its source feed."""
    return when(col("observation_type") == MEASURED, MONITORING_SOURCE).otherwise(
        FORECAST_SOURCE
    )


def deduplicate_observations(
    observations: DataFrame, on_collision: OnCollision = "latest"
) -> DataFrame:
    """Keep one observation per fact key, by highest run ID and then latest timestamp, even if its value is null.

    With ``on_collision="error"``, duplicate keys fail the query instead.
    """
    if on_collision == "latest":
        return keep_last(observations, FACT_KEY, ["source_run_id", "observed_at"])
    if on_collision != "error":
        raise ValueError(
            f"on_collision must be 'error' or 'latest', not {on_collision!r}"
        )
    non_key_aggs = [
        F.max(column).alias(column)
        for column in observations.columns
        if column not in FACT_KEY
    ]
    duplicate_error = raise_error(
        concat(lit("several readings in one hour: "), to_json(struct(*FACT_KEY)))
    )
    grouped = observations.groupBy(*FACT_KEY).agg(count("*").alias("n"), *non_key_aggs)
    return grouped.filter(when(col("n") > 1, duplicate_error).otherwise(True)).select(
        observations.columns
    )


def measured_facts(
    staging: DataFrame, runs: DataFrame, on_collision: OnCollision = "error"
) -> DataFrame:
    """Build facts from the latest successful measurement run."""
    batch = get_latest_successful_batch(staging, runs, MONITORING_SOURCE)
    return deduplicate_observations(measured_observations(batch), on_collision)


def forecast_facts(
    staging: DataFrame,
    runs: DataFrame,
    dim_indicator: DataFrame,
    on_collision: OnCollision = "error",
) -> DataFrame:
    """Build facts from the latest successful forecast run."""
    batch = get_latest_successful_batch(staging, runs, FORECAST_SOURCE)
    return deduplicate_observations(
        forecast_observations(batch, dim_indicator), on_collision
    )


def flag_unknown_members(
    rows: DataFrame,
    dim_station: DataFrame,
    dim_indicator: DataFrame,
    spread_by: str = "ts_hour",
) -> DataFrame:
    """Add ``reason``: ``unknown_indicator``, ``unknown_station``, both joined by a comma, or null."""
    flagged = with_membership_flag(
        rows, dim_indicator.select("indicator_id"), "indicator_known"
    )
    flagged = with_membership_flag(
        flagged, dim_station.select("station_id"), "station_known", spread_by
    )
    reasons = [
        when(~col(f"{dimension}_known"), f"unknown_{dimension}")
        for dimension in ("indicator", "station")
    ]
    is_known = col("indicator_known") & col("station_known")
    return flagged.select(
        *rows.columns, when(~is_known, concat_ws(",", *reasons)).alias("reason")
    )


def _repartition_by_day(
    rows: DataFrame, sizes: UpsertSizes | None
) -> tuple[DataFrame, list[Column | str]]:
    if sizes is None:
        range_keys = [utc_date("ts_hour"), *FACT_KEY]
        return repartition_by_range(rows, *range_keys), range_keys
    days = sorted(sizes.by_day)
    day_index = (
        array_position(lit(days).cast("array<date>"), utc_date("ts_hour")).cast("int")
        - 1
    )
    # A series compresses best when its hours share a partition, so only hot stations are salted by hour.
    salt = when(col("station_id").isin(sorted(sizes.hot_stations)), col("ts_hour"))
    partitioned, partition_key = in_known_ranges(
        rows, day_index, [sizes.by_day[day] for day in days], *SERIES_KEY, salt
    )
    return partitioned, [*FACT_KEY, partition_key]


def _repartition_by_day_range(
    rows: DataFrame, sizes: UpsertSizes | None
) -> tuple[DataFrame, list[Column | str]]:
    """Range-partition facts by day and series, and return them with grouping keys that avoid a second shuffle.

    ``observed_at`` is encoded as an offset from the hour during the shuffle. It is usually zero, so it compresses well.
    """
    if "observed_at" not in rows.columns:
        return _repartition_by_day(rows, sizes)
    hour_micros = coalesce(unix_micros("ts_hour"), lit(0))
    encoded = rows.withColumn(
        "past_hour", unix_micros("observed_at") - hour_micros
    ).drop("observed_at")
    partitioned, keys = _repartition_by_day(encoded, sizes)
    return (
        partitioned.withColumn(
            "observed_at", timestamp_micros(hour_micros + col("past_hour"))
        ).drop("past_hour"),
        keys,
    )


def _upsert(
    existing: DataFrame,
    batch: DataFrame,
    precedence: Column,
    with_change: bool,
    sizes: UpsertSizes | None,
) -> DataFrame:
    """Keep the row with the highest ``precedence`` per key, and detect changes in the same aggregation.

    Rows that share a key come from different files, so map-side aggregation would only widen them. They are shuffled
    unaggregated and range-partitioned by day and series, so each day can be written without another shuffle.
    """
    non_key_columns = [column for column in existing.columns if column not in FACT_KEY]
    is_new = col("is_new")
    incoming = batch.withColumn("is_new", lit(True))
    unioned = existing.withColumn("is_new", lit(False)).unionByName(
        incoming, allowMissingColumns=True
    )
    partitioned, keys = _repartition_by_day_range(unioned, sizes)
    merged = partitioned.groupBy(*keys).agg(
        *(max_by(column, precedence).alias(column) for column in non_key_columns),
        *(
            F.max(when(~is_new, col(column))).alias(f"stored_{column}")
            for column in non_key_columns
        ),
        bool_and(is_new).alias("is_new"),
    )
    change = when(is_new, ADDED)
    for column in (column for column in _CHANGES if column in non_key_columns):
        change = change.when(
            ~col(column).eqNullSafe(col(f"stored_{column}")), _CHANGES[column]
        )
    return merged.select(
        *existing.columns, *([change.alias("change")] if with_change else [])
    )


def upsert_facts(
    existing: DataFrame,
    batch: DataFrame,
    with_change: bool = False,
    sizes: UpsertSizes | None = None,
) -> DataFrame:
    """Upsert the latest observation for each fact key in ``batch`` into ``existing``.

    Null values also overwrite stored values, and facts absent from the batch are retained. ``with_change`` adds a
    ``change`` column with the first match of: ``added`` (new key), ``revised`` (different value), ``restamped``
    (different run), ``retimed`` (different ``observed_at``), or null. Passing ``sizes`` avoids two scans of
    both tables. It only balances the partitions and does not affect the result.
    """
    event_time = unix_micros(
        coalesce(
            *(
                column
                for column in ("observed_at", "ts_hour")
                if column in batch.columns
            )
        )
    )
    precedence = when(col("is_new"), event_time).otherwise(unix_micros("ts_hour") - 1)
    return _upsert(existing, batch, precedence, with_change, sizes)


def upsert_newer_facts(
    existing: DataFrame,
    observations: DataFrame,
    with_change: bool = False,
    sizes: UpsertSizes | None = None,
) -> DataFrame:
    """Upsert like :func:`upsert_facts`, but never overwrite a newer run, so batches can be applied in any order.

    A stored fact with a null ``source_run_id`` or ``observed_at`` is treated as older than any row that has one.
    """
    return _upsert(
        existing,
        observations,
        struct("source_run_id", "observed_at", "is_new"),
        with_change,
        sizes,
    )


def count_changes_by_day(upserted: DataFrame) -> DataFrame:
    """Count facts per UTC ``day`` (a string), in total (``n_facts``) and by ``change`` type (e.g. ``n_added``)."""
    counts = (
        count_if(col("change") == change).alias(f"n_{change}")
        for change in (ADDED, *_CHANGES.values())
    )
    daily_counts = upserted.groupBy(utc_date("ts_hour").alias("day")).agg(
        *counts, count("*").alias("n_facts")
    )
    return daily_counts.withColumn("day", col("day").cast("string"))


def preview_merge(
    existing: DataFrame,
    incoming: DataFrame,
    runs: DataFrame,
    dim_station: DataFrame,
    dim_indicator: DataFrame,
) -> DataFrame:
    """Report each feed's highest successful run ID and the changes that upserting ``incoming`` would make."""
    flagged = flag_unknown_members(
        deduplicate_observations(incoming), dim_station, dim_indicator
    )
    batch = flagged.select(*FACT_KEY, struct("value", "reason").alias("new"))
    joined = batch.join(
        existing.select(*FACT_KEY, struct("value").alias("old")), FACT_KEY, "full"
    )
    is_incoming = col("new").isNotNull()
    is_stored = col("old").isNotNull()
    is_unchanged = col("new.value").eqNullSafe(col("old.value"))
    is_null = col("new.value").isNull()
    conditions = {
        "n_offered": is_incoming,
        "n_unknown": col("new.reason").isNotNull(),
        "n_added": ~is_stored,
        "n_revised": is_stored & ~is_unchanged & ~is_null,
        "n_blanked": is_incoming & ~is_unchanged & is_null,
        "n_unchanged": is_incoming & is_stored & is_unchanged,
        "n_untouched": ~is_incoming,
    }
    counts = joined.groupBy(observation_source().alias("source")).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    feeds = runs.sparkSession.range(1).select(
        explode(lit([MONITORING_SOURCE, FORECAST_SOURCE])).alias("source")
    )
    latest_runs = (
        runs.filter(col("status") == SUCCESS)
        .groupBy("source")
        .agg(F.max("run_id").alias("run_id"))
    )
    previews = (
        feeds.join(latest_runs, "source", "left")
        .join(counts, "source", "left")
        .fillna(0, list(conditions))
    )
    return previews.select(
        "source", "run_id", (col("n_unknown") > 0).alias("rejected"), *conditions
    )
