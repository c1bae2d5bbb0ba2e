"""Query plans that backfill each streaming job from stored tables in several batches, restarting between batches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airskill.plans.common import (
    DELIVERY_TIMES,
    STAGING_TABLES,
    STREAM_TIME,
    create_warehouse,
)
from airskill.schemas import DIMENSIONS
from airskill.sources.layers import read_layer
from airskill.streaming.base import StreamJob, backfill, backfill_at
from airskill.streaming.comparison import LiveComparison
from airskill.streaming.episodes import PoorAirEpisodes
from airskill.streaming.ingest import PayloadIngest
from airskill.streaming.refresh import IncrementalRefresh
from airskill.streaming.summaries import HourlyRollup, RunningMetrics, StationFreshness


def _run_backfill(
    job: StreamJob, data_dir: str, *source_tables: str, order: str = "loaded_at"
) -> DataFrame:
    return backfill(
        job,
        {table: read_layer(job.spark, data_dir, table) for table in source_tables},
        order,
    )


def stream_incremental_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = STREAM_TIME
) -> DataFrame:
    """Stream both staged feeds into the fact table and return the updated facts."""
    warehouse = create_warehouse(
        spark, data_dir, "hourly_facts", "load_runs", *DIMENSIONS
    )
    return _run_backfill(
        IncrementalRefresh(warehouse, clock=lambda: as_of), data_dir, *STAGING_TABLES
    )


def stream_live_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both staged feeds into hourly measurement-forecast pairs and return their final state."""
    return _run_backfill(
        LiveComparison(create_warehouse(spark, data_dir, "load_runs", "dim_indicator")),
        data_dir,
        *STAGING_TABLES
    )


def stream_pair_updates(
    spark: SparkSession,
    data_dir: str,
    cutoff_times: Sequence[datetime] = DELIVERY_TIMES,
) -> DataFrame:
    """Stream both staged feeds up to each cutoff time, then to completion, and return every emitted pair update."""
    job = LiveComparison(
        create_warehouse(spark, data_dir, "load_runs", "dim_indicator")
    )
    backfill_at(
        job,
        {table: read_layer(spark, data_dir, table) for table in STAGING_TABLES},
        "loaded_at",
        cutoff_times,
    )
    return job.updates()


def stream_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both staged feeds into hourly pairs and return the hours for which late-arriving rows were dropped."""
    job = LiveComparison(
        create_warehouse(spark, data_dir, "load_runs", "dim_indicator")
    )
    _run_backfill(job, data_dir, *STAGING_TABLES)
    return job.late_hours()


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded measurement responses and return the readings from the valid ones."""
    job = PayloadIngest(create_warehouse(spark, data_dir))
    return _run_backfill(job, data_dir, "measurement_payloads", order="fetched_at")


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged readings, compare them with the stored forecasts and return the final error metrics."""
    job = RunningMetrics(create_warehouse(spark, data_dir, "load_runs", "hourly_facts"))
    return _run_backfill(job, data_dir, "stg_measurements")


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged readings and return the final hourly aggregates."""
    return _run_backfill(
        HourlyRollup(create_warehouse(spark, data_dir, "load_runs")),
        data_dir,
        "stg_measurements",
    )


def stream_station_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = STREAM_TIME
) -> DataFrame:
    """Stream the staged readings and return the data freshness of each station."""
    job = StationFreshness(
        create_warehouse(spark, data_dir, "load_runs", "dim_station"),
        clock=lambda: as_of,
    )
    return _run_backfill(job, data_dir, "stg_measurements")


def stream_poor_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hourly facts and return each station's episodes of poor air quality."""
    return _run_backfill(
        PoorAirEpisodes(create_warehouse(spark, data_dir)),
        data_dir,
        "hourly_facts",
        order="ts_hour",
    )
