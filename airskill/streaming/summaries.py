"""Streaming aggregates of the measurement feed that remain correct when readings are revised.

These jobs accept arbitrarily late data, so they keep history in tables partitioned by day rather than in
the state store. Each batch recomputes the affected days, so superseded values no longer contribute.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airskill.domain import FORECAST
from airskill.functions.times import utc_date
from airskill.operators.constraints import check_status
from airskill.operators.facts import measured_observations, upsert_newer_facts
from airskill.operators.quality import is_fresh
from airskill.operators.readings import get_latest_readings, hourly_rollup
from airskill.operators.series import build_pairs, filter_complete_pairs, select_series
from airskill.schemas import PAIR_KEY, READING_KEY, SERIES_KEY, STORED_FACTS_SCHEMA
from airskill.sources.tables import DayPartitioning, PartitionedTable, Table
from airskill.sources.warehouse import Warehouse
from airskill.streaming.base import Clock, LandingZone, utc_now
from airskill.streaming.runs import ObservationJob

_SERIES_KEY_SCHEMA = "station_id bigint, indicator_id bigint"
_DAILY_ERRORS_SCHEMA = f"{_SERIES_KEY_SCHEMA}, first_hour timestamp, n bigint, sum_abs_error double, sum_error double"
_METRICS_SCHEMA = (
    f"{_SERIES_KEY_SCHEMA}, n_observations bigint, mae double, bias double"
)
_READINGS_SCHEMA = (
    f"{_SERIES_KEY_SCHEMA}, measured_at timestamp, run_id bigint, value double"
)
_HOURLY_ROLLUP_SCHEMA = (
    f"{_SERIES_KEY_SCHEMA}, ts_hour timestamp, n_readings bigint, n_values bigint, "
    "mean_value double, min_value double, max_value double, latest_value double"
)
_LAST_SEEN_SCHEMA = "station_id bigint, newest_hour timestamp, last_run_id bigint"


class _ReadingsJob(ObservationJob):
    """Base class for jobs that consume only the measurement feed."""

    def stream(self) -> DataFrame:
        return measured_observations(self.landing.stream("stg_measurements"))


class RunningMetrics(_ReadingsJob):
    """Maintains mean absolute error and bias per series against the stored forecasts."""

    name = "running_metrics"
    needs = ("hourly_facts",)

    def __init__(self, warehouse: Warehouse, landing: LandingZone | None = None):
        super().__init__(warehouse, landing)
        self.hours = PartitionedTable(
            self.spark,
            f"{self.folder}/hours",
            STORED_FACTS_SCHEMA,
            DayPartitioning("ts_hour"),
            PAIR_KEY,
        )
        self.days = PartitionedTable(
            self.spark,
            f"{self.folder}/days",
            _DAILY_ERRORS_SCHEMA,
            DayPartitioning("first_hour"),
            SERIES_KEY,
        )
        self.metrics = Table(self.spark, f"{self.folder}/metrics", _METRICS_SCHEMA)

    def fold(self, observations: DataFrame, batch_label: str) -> None:
        affected_days = self.hours.merge(observations, upsert_newer_facts)
        forecasts = select_series(
            self.warehouse.hourly_facts.read(affected_days), observation_type=FORECAST
        )
        complete_pairs = filter_complete_pairs(
            build_pairs(self.hours.read(affected_days).unionByName(forecasts))
        )
        daily_errors = complete_pairs.groupBy(*SERIES_KEY, utc_date("ts_hour")).agg(
            F.min("ts_hour").alias("first_hour"),
            count("*").alias("n"),
            F.sum("abs_error").alias("sum_abs_error"),
            F.sum("diff").alias("sum_error"),
        )
        self.days.replace_partitions(daily_errors, affected_days)
        series_metrics = (
            self.days.read()
            .groupBy(*SERIES_KEY)
            .agg(
                F.sum("n").alias("n_observations"),
                (F.sum("sum_abs_error") / F.sum("n")).alias("mae"),
                (F.sum("sum_error") / F.sum("n")).alias("bias"),
            )
        )
        self.metrics.replace(series_metrics)

    def result(self) -> DataFrame:
        return self.metrics.read()


class HourlyRollup(_ReadingsJob):
    """Maintains hourly aggregates of all readings, deduplicating reloaded readings."""

    name = "hourly_rollup"

    def __init__(self, warehouse: Warehouse, landing: LandingZone | None = None):
        super().__init__(warehouse, landing)
        by_day = DayPartitioning("measured_at")
        self.readings = PartitionedTable(
            self.spark, f"{self.folder}/readings", _READINGS_SCHEMA, by_day, READING_KEY
        )
        self.hours = PartitionedTable(
            self.spark,
            f"{self.folder}/hours",
            _HOURLY_ROLLUP_SCHEMA,
            DayPartitioning("ts_hour"),
            PAIR_KEY,
        )

    def fold(self, observations: DataFrame, batch_label: str) -> None:
        readings = observations.withColumnsRenamed(
            {"observed_at": "measured_at", "source_run_id": "run_id"}
        )
        batch_df = readings.select(self.readings.fields.names)
        affected_days = self.readings.merge(
            batch_df,
            lambda existing, incoming: get_latest_readings(
                existing.unionByName(incoming)
            ),
        )
        self.hours.replace_partitions(
            hourly_rollup(self.readings.read(affected_days)), affected_days
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class StationFreshness(_ReadingsJob):
    """Tracks each station's latest hour and freshness status to detect stations that are not reporting."""

    name = "station_freshness"
    needs = ("dim_station",)

    def __init__(
        self,
        warehouse: Warehouse,
        landing: LandingZone | None = None,
        clock: Clock = utc_now,
    ):
        super().__init__(warehouse, landing)
        self.clock = clock
        self.seen = Table(self.spark, f"{self.folder}/seen", _LAST_SEEN_SCHEMA)
        self.status = Table(
            self.spark, f"{self.folder}/status", f"{_LAST_SEEN_SCHEMA}, status string"
        )

    def fold(self, observations: DataFrame, batch_label: str) -> None:
        station_hours = self.seen.read().union(
            observations.select("station_id", "ts_hour", "source_run_id")
        )
        max_exprs = (
            F.max(column).alias(column) for column in ("newest_hour", "last_run_id")
        )
        self.seen.replace(station_hours.groupBy("station_id").agg(*max_exprs))
        self.status.replace(self.result())

    def result(self) -> DataFrame:
        """Recompute freshness for every station, since stations can go stale while no data arrives."""
        stations = (
            self.warehouse.dim_station.read()
            .select("station_id")
            .join(self.seen.read(), "station_id", "left")
        )
        is_stale = ~is_fresh(col("newest_hour"), self.clock())
        return stations.withColumn("status", check_status(is_stale.cast("int")))
