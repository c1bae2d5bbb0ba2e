"""End-to-end jobs, each run against a new warehouse initialized from the input tables."""

from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airskill.domain import FORECAST_SOURCE, MONITORING_SOURCE
from airskill.jobs import (
    compact,
    drill,
    imports,
    load,
    mart,
    merge,
    refresh,
    scores,
    seed,
)
from airskill.jobs.load import FORECAST_FEED, MEASUREMENT_FEED, Feed
from airskill.jobs.providers import Recordings
from airskill.operators import dimensions, facts
from airskill.operators.relational import filter_by_values
from airskill.operators.series import SELECT_ALL, Selection
from airskill.plans.common import (
    MERGE_TIMES,
    REFRESH_TIME,
    STAGING_TABLES,
    create_warehouse,
    read_facts,
)
from airskill.schemas import DIMENSIONS, FACT_COLUMNS
from airskill.sources.layers import read_layer, read_payloads, read_tables
from airskill.sources.warehouse import Warehouse, is_warehouse

_INPUT_TABLES = (*DIMENSIONS, *STAGING_TABLES, "load_runs", "hourly_facts")
_ROW_COUNT_SQL = (
    "SELECT :name AS relation_name, count(*) AS row_count FROM IDENTIFIER(:name)"
)


def _read_stored_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.hourly_facts.read().select(FACT_COLUMNS)


def _read_staging(spark: SparkSession, data_dir: str) -> merge.Staging:
    return merge.Staging(*read_tables(spark, data_dir, *STAGING_TABLES, "load_runs"))


def hourly_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REFRESH_TIME,
    station_codes: Collection[str] | None = None,
) -> DataFrame:
    """Run the full hourly job on the recorded payloads and return the resulting facts."""
    root = create_warehouse(spark, data_dir, *_INPUT_TABLES, "test_results").root
    recordings = Recordings.from_folder(spark, data_dir)
    return _read_stored_facts(
        refresh.run_hourly_refresh(
            spark, root, as_of, recordings, station_codes
        ).warehouse
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Interrupt backlog processing with a run staged but not closed, restart it and return the facts."""
    recordings = Recordings.from_folder(spark, data_dir)
    interrupted = create_warehouse(spark, data_dir, *_INPUT_TABLES)
    refresh.process_backlog(
        interrupted,
        recordings,
        as_of,
        should_stop=lambda progress: progress.step == "staged",
    )
    restarted = Warehouse(spark, interrupted.root)
    refresh.process_backlog(restarted, recordings, as_of)
    return _read_stored_facts(restarted)


def recover_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Simulate crashes in both seed jobs and a merge, and report which state of each table the next job reads."""
    warehouse = create_warehouse(spark, data_dir, "hourly_facts", *DIMENSIONS)
    stations_df, indicators_df = (
        read_payloads(spark, data_dir, f"{kind}_payloads")
        for kind in ("station", "indicator")
    )
    merge_job = partial(
        merge.merge_latest_runs, staging=_read_staging(spark, data_dir), as_of=as_of
    )
    scenarios = [
        (
            "dim_station",
            partial(seed.seed_stations, payloads=stations_df, as_of=as_of),
            drill.DEFAULT_CRASH_RENAMES,
        ),
        (
            "dim_indicator",
            partial(seed.seed_indicators, payloads=indicators_df, as_of=as_of),
            drill.DEFAULT_CRASH_RENAMES,
        ),
        ("hourly_facts", merge_job, drill.FACT_CRASH_RENAMES),
    ]
    return reduce(
        DataFrame.union,
        [drill.simulate_crash_recovery(warehouse, *scenario) for scenario in scenarios],
    )


def merge_facts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Merge each feed's latest successful run and return the resulting facts."""
    warehouse = create_warehouse(spark, data_dir, "hourly_facts", *DIMENSIONS)
    merge.merge_latest_runs(warehouse, strict, _read_staging(spark, data_dir))
    return _read_stored_facts(warehouse)


def changed_days_log(
    spark: SparkSession, data_dir: str, times: Collection[datetime] = MERGE_TIMES
) -> DataFrame:
    """Merge the latest runs as of each given time and return the log of days changed by each merge."""
    warehouse = create_warehouse(spark, data_dir, "hourly_facts", *DIMENSIONS)
    staging = _read_staging(spark, data_dir)
    for merge_time in sorted(times):
        merge.merge_latest_runs(
            warehouse, staging=staging.as_known_at(merge_time), as_of=merge_time
        )
    return warehouse.fact_changes.read().drop("change_id")


def import_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manually entered facts in ``fact_imports.parquet`` and return each row's outcome."""
    warehouse = create_warehouse(spark, data_dir, "hourly_facts", *DIMENSIONS)
    return imports.import_facts(warehouse, read_layer(spark, data_dir, "fact_imports"))


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per feed the facts the next merge would insert, update, set to null or leave as is. Writes nothing."""
    measurements_df, forecasts_df, runs_df = _read_staging(spark, data_dir)
    stations_df, indicators_df = read_tables(spark, data_dir, *DIMENSIONS)
    incoming_df = facts.staged_observations(
        facts.get_latest_successful_batch(measurements_df, runs_df, MONITORING_SOURCE),
        facts.get_latest_successful_batch(forecasts_df, runs_df, FORECAST_SOURCE),
        indicators_df,
    )
    return facts.preview_merge(
        read_facts(spark, data_dir), incoming_df, runs_df, stations_df, indicators_df
    )


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the superseded and failed rows of both staging tables and return the retained rows."""
    warehouse = create_warehouse(spark, data_dir, *STAGING_TABLES, "load_runs")
    compact.compact_staging(warehouse)

    def read_retained_rows(feed: Feed) -> DataFrame:
        station_col, indicator_col, time_col = feed.key
        return (
            warehouse.tables[feed.staging_table]
            .read()
            .select(
                lit(feed.source).alias("source"),
                "run_id",
                station_col,
                col(indicator_col).cast("string").alias("indicator"),
                col(time_col).alias("observed_at"),
                "loaded_at",
                "value",
                "raw",
            )
        )

    return read_retained_rows(MEASUREMENT_FEED).union(read_retained_rows(FORECAST_FEED))


def replay_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all successful staged runs, keeping the latest record per key, and return the resulting facts."""
    warehouse = create_warehouse(spark, data_dir, "hourly_facts", *DIMENSIONS)
    merge.replay_successful_runs(warehouse, _read_staging(spark, data_dir))
    return _read_stored_facts(warehouse)


def release_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Replay the staged runs before seeding the dimensions, then reprocess quarantined rows and return the facts."""
    warehouse = create_warehouse(spark, data_dir, "hourly_facts", *DIMENSIONS)
    merge.replay_successful_runs(warehouse, _read_staging(spark, data_dir))
    seed.seed_stations(
        warehouse, read_payloads(spark, data_dir, "station_payloads"), as_of
    )
    seed.seed_indicators(
        warehouse, read_payloads(spark, data_dir, "indicator_payloads"), as_of
    )
    merge.reprocess_quarantined_rows(warehouse, as_of)
    return _read_stored_facts(warehouse)


def close_abandoned_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Mark runs that have been running for over a day as failed and return the updated ``load_runs`` table."""
    warehouse = create_warehouse(spark, data_dir, "load_runs")
    load.close_abandoned_runs(warehouse, as_of)
    return warehouse.load_runs.read().drop("n_responses")


def maintained_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly scores, merge the latest runs, recompute the changed weeks and return pooled error metrics."""
    warehouse = create_warehouse(spark, data_dir, "hourly_facts", *DIMENSIONS)
    scores.refresh_scores(warehouse)
    merge.merge_latest_runs(warehouse, staging=_read_staging(spark, data_dir))
    scores.refresh_scores(warehouse)
    return scores.get_current_metrics(warehouse)


def publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the mart, and return the row count of each published relation, queried through SQL."""
    warehouse = create_warehouse(spark, data_dir)
    mart.write_mart(
        warehouse, *read_tables(spark, data_dir, "hourly_facts", *DIMENSIONS)
    )
    return reduce(
        DataFrame.union,
        (
            spark.sql(_ROW_COUNT_SQL, {"name": name})
            for name in mart.publish_mart(warehouse)
        ),
    )


def network_hours_sql(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Query the published mart with SQL for hourly forecast accuracy across stations over a period.

    An existing warehouse is queried directly. For other inputs, or when filtering by station, a separate mart
    is written first.
    """
    warehouse = Warehouse(spark, data_dir)
    if selection.stations is not None or not is_warehouse(spark, data_dir):
        warehouse = create_warehouse(spark, data_dir)
        facts_df = read_facts(spark, data_dir, Selection(selection.stations))
        mart.write_mart(warehouse, facts_df, *read_tables(spark, data_dir, *DIMENSIONS))
    mart.publish_mart(warehouse)
    hourly_df = mart.query_network_hours(spark, selection.start, selection.end)
    return filter_by_values(hourly_df, "indicator_id", selection.indicator_ids)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly time dimension over the time range of the facts and return the stored table."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.dim_time.replace(
        dimensions.build_time_dimension(read_facts(spark, data_dir))
    )
    return warehouse.dim_time.read()
