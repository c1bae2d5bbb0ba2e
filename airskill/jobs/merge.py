"""Merge staged runs into the fact table.

A merge reads only the day partitions its batch affects, rewrites only those that change, and records them in the
``fact_changes`` log. Merging the same batch again therefore writes nothing. A merge retries on a write conflict.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when

from airskill.domain import FORECAST_SOURCE, MONITORING_SOURCE
from airskill.functions.times import as_utc, timestamp_lit, utc_date
from airskill.operators import facts
from airskill.operators.constraints import (
    ForeignKey,
    NotNull,
    UniqueKey,
    check_constraints,
)
from airskill.operators.relational import (
    collect_hot_keys,
    upsert_rows,
    filter_by_values,
)
from airskill.schemas import (
    DIMENSIONS,
    FACT_KEY,
    OBSERVATION_KEY,
    REJECTED_BATCHES_SCHEMA,
)
from airskill.session import cached, create_literal_df
from airskill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHANGE_COUNT_COLUMNS = ("n_added", "n_revised", "n_restamped")


@dataclass(frozen=True)
class BatchRejection:
    """A constraint violation that caused a feed's entire batch to be rejected."""

    observation_type: str
    run_id: int
    rule: str
    rows_failing: int


class Staging(NamedTuple):
    """Both staging tables and their run audit log."""

    measurements: DataFrame
    forecasts: DataFrame
    runs: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Staging":
        return cls(
            warehouse.stg_measurements.read(),
            warehouse.stg_forecasts.read(),
            warehouse.load_runs.read(),
        )

    def as_known_at(self, cutoff: datetime) -> "Staging":
        """Return a copy with the audit log filtered to runs that started before ``cutoff``."""
        return self._replace(
            runs=self.runs.filter(col("started_at") < timestamp_lit(cutoff))
        )


def write_changed_partitions(
    warehouse: Warehouse,
    upserted_df: DataFrame,
    as_of: datetime | None = None,
    trigger_columns: Collection[str] = CHANGE_COUNT_COLUMNS,
) -> list[str]:
    """Write and return the day partitions with a nonzero change count in any of ``trigger_columns``.

    ``upserted_df`` must hold whole days of facts with a ``change`` column. The same commit logs the counts at ``as_of`` (default: now).
    """
    table = warehouse.hourly_facts
    merged_at = as_utc(as_of or datetime.now(UTC))
    with cached(upserted_df):
        change_counts = [
            row.asDict() for row in facts.count_changes_by_day(upserted_df).collect()
        ]
        days = sorted(
            row["day"] for row in change_counts if any(map(row.get, trigger_columns))
        )
        if days:
            log_entries = [
                {**row, "merged_at": merged_at}
                for row in change_counts
                if any(map(row.get, CHANGE_COUNT_COLUMNS))
            ]
            table.replace_days(table.within(upserted_df, days), days, log_entries)
    return days


def upsert_partitions(
    warehouse: Warehouse,
    days: Collection[str],
    upsert: Callable[[DataFrame], DataFrame],
    as_of: datetime | None = None,
    trigger_columns: Collection[str] = CHANGE_COUNT_COLUMNS,
) -> list[str]:
    """Apply ``upsert`` to the facts of ``days`` and call :func:`write_changed_partitions`, retrying on conflict."""
    table = warehouse.hourly_facts
    return table.revise(
        lambda: write_changed_partitions(
            warehouse, upsert(table.read(days)), as_of, trigger_columns
        )
    )


def _upsert_with_batch_stats(
    warehouse: Warehouse,
    upsert: Callable[..., DataFrame],
    batch: DataFrame,
    counts: Collection[Row],
    stored: DataFrame,
) -> DataFrame:
    """Upsert a batch using precomputed ``counts``: rows of ``day``, ``n_rows`` and ``hot_stations``."""
    rows_by_day = Counter(warehouse.hourly_facts.sizes({count.day for count in counts}))
    for count in counts:
        rows_by_day[count.day] += count.n_rows
    hot_stations = {station for count in counts for station in count.hot_stations}
    return upsert(
        stored,
        batch,
        with_change=True,
        sizes=facts.UpsertSizes(rows_by_day, hot_stations),
    )


def merge_batches(
    warehouse: Warehouse,
    measurements_df: DataFrame,
    forecasts_df: DataFrame,
    strict: bool = False,
    as_of: datetime | None = None,
) -> list[BatchRejection]:
    """Upsert one staged run per feed, and record and return any batch rejections.

    A null key column or an unknown station or indicator rejects the entire batch, without affecting the
    other feed's batch. Multiple readings in one hour are deduplicated to the latest, unless ``strict``
    is set, in which case they also reject the batch.
    """
    warehouse.require(*DIMENSIONS)
    dim_indicator = warehouse.dim_indicator.read()
    observations_df = facts.staged_observations(
        measurements_df, forecasts_df, dim_indicator
    )
    rules = [
        NotNull("key_filled", FACT_KEY),
        ForeignKey("station_known", ["station_id"], warehouse.dim_station.read()),
        ForeignKey("indicator_known", ["indicator_id"], dim_indicator),
    ]
    if strict:
        rules.append(UniqueKey("hour_unique", FACT_KEY))
    # Grouping the checks by day and station also yields the affected partitions and the data skew.
    dated_df = observations_df.withColumn("day", utc_date("ts_hour"))
    batch_day_key = ["observation_type", "source_run_id", "day"]
    results = (
        check_constraints(dated_df, rules, by=[*batch_day_key, "station_id"])
        .groupBy(*batch_day_key, "rule")
        .agg(
            F.sum("rows_failing").alias("rows_failing"),
            F.sum("rows_checked").alias("n_rows"),
            collect_hot_keys("station_id", "rows_checked").alias("hot_stations"),
        )
    )
    results = results.withColumn("day", col("day").cast("string")).collect()
    failure_counts = Counter()
    for result in results:
        failure_counts[
            result.observation_type, result.source_run_id, result.rule
        ] += result.rows_failing
    rejections = [
        BatchRejection(*key, n_rows)
        for key, n_rows in sorted(failure_counts.items())
        if n_rows
    ]
    for rejection in rejections:
        log.warning("batch rejected: %s", rejection)
    if rejections:
        rejections_df = create_literal_df(
            warehouse.spark, REJECTED_BATCHES_SCHEMA, list(map(asdict, rejections))
        )
        warehouse.rejected_batches.append(
            rejections_df.withColumn("rejected_at", current_timestamp()).coalesce(1)
        )

    rejected_types = [rejection.observation_type for rejection in rejections]
    # Every rule checks all rows, so any one rule's results give the row counts.
    counts = [
        result
        for result in results
        if result.rule == rules[0].name
        and result.observation_type not in rejected_types
    ]
    if days := {count.day for count in counts}:
        accepted_df = observations_df.filter(
            ~col("observation_type").isin(rejected_types)
        )
        upsert_partitions(
            warehouse,
            days,
            partial(
                _upsert_with_batch_stats,
                warehouse,
                facts.upsert_facts,
                accepted_df,
                counts,
            ),
            as_of,
        )
    return rejections


def merge_latest_runs(
    warehouse: Warehouse,
    strict: bool = False,
    staging: Staging | None = None,
    as_of: datetime | None = None,
) -> list[BatchRejection]:
    """Call :func:`merge_batches` on each feed's latest successful run. ``staging`` defaults to the warehouse's."""
    warehouse.recover()
    measurements_df, forecasts_df, runs_df = staging or Staging.of(warehouse)
    return merge_batches(
        warehouse,
        facts.get_latest_successful_batch(measurements_df, runs_df, MONITORING_SOURCE),
        facts.get_latest_successful_batch(forecasts_df, runs_df, FORECAST_SOURCE),
        strict,
        as_of,
    )


def upsert_observations(
    warehouse: Warehouse, observations_df: DataFrame, as_of: datetime | None = None
) -> None:
    """Idempotently upsert observations from any runs in any order. The latest run takes precedence.

    Observations with an unknown station or indicator are quarantined individually.
    """
    warehouse.require(*DIMENSIONS)
    dimensions = warehouse.dim_station.read(), warehouse.dim_indicator.read()
    flagged_df = facts.flag_unknown_members(
        observations_df, *dimensions, spread_by="observed_at"
    )
    is_valid = col("reason").isNull()
    day_col = when(is_valid, utc_date("ts_hour"))
    run_col = when(~is_valid, col("source_run_id"))
    station_counts_df = flagged_df.groupBy(
        day_col.alias("day"), run_col.alias("run"), "station_id"
    ).count()
    partition_stats = station_counts_df.groupBy("day", "run").agg(
        F.sum("count").alias("n_rows"),
        collect_hot_keys("station_id", "count").alias("hot_stations"),
    )
    partition_stats = partition_stats.withColumn(
        "day", col("day").cast("string")
    ).collect()
    days = {row.day for row in partition_stats} - {None}
    run_ids = {row.run for row in partition_stats} - {None}
    warehouse.quarantined_facts.merge(
        flagged_df.filter(~is_valid),
        partial(upsert_rows, keys=OBSERVATION_KEY),
        run_ids,
    )
    if days:
        counts = [row for row in partition_stats if row.day in days]
        upsert = partial(
            _upsert_with_batch_stats,
            warehouse,
            facts.upsert_newer_facts,
            flagged_df.filter(is_valid),
            counts,
        )
        # Write timestamp-only changes too: late-arriving rows of a run are compared with the exact stored time.
        upsert_partitions(
            warehouse, days, upsert, as_of, [*CHANGE_COUNT_COLUMNS, "n_retimed"]
        )


def reprocess_quarantined_rows(
    warehouse: Warehouse, as_of: datetime | None = None
) -> list[int]:
    """Upsert quarantined observations whose station and indicator now exist, and return their run ids.

    The result is the same as if the dimensions had been seeded before the rows arrived. Rows are removed from
    quarantine only after they are upserted, so the job can be safely interrupted and rerun at any point.
    """
    warehouse.recover()
    quarantine = warehouse.quarantined_facts
    if not quarantine.partitions():
        return []
    warehouse.require(*DIMENSIONS)
    dimensions = warehouse.dim_station.read(), warehouse.dim_indicator.read()
    flagged_df = facts.flag_unknown_members(
        quarantine.read().drop("reason"), *dimensions, spread_by="observed_at"
    )
    is_valid = col("reason").isNull()
    if run_ids := quarantine.partitions_of(flagged_df.filter(is_valid)):
        flagged_df = filter_by_values(flagged_df, "source_run_id", run_ids)
        upsert_observations(
            warehouse, flagged_df.filter(is_valid).drop("reason"), as_of
        )
        quarantine.replace_partitions(flagged_df.filter(~is_valid), run_ids)
    return run_ids


def replay_successful_runs(
    warehouse: Warehouse, staging: Staging | None = None
) -> None:
    """Catch up on missed merges by upserting every successful run that is still in staging."""
    warehouse.recover()
    measurements_df, forecasts_df, runs_df = staging or Staging.of(warehouse)
    measurements_df = facts.filter_successful_rows(
        measurements_df, runs_df, MONITORING_SOURCE
    )
    forecasts_df = facts.filter_successful_rows(forecasts_df, runs_df, FORECAST_SOURCE)
    upsert_observations(
        warehouse,
        facts.staged_observations(
            measurements_df, forecasts_df, warehouse.dim_indicator.read()
        ),
    )
