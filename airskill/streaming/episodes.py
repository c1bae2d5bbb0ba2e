"""Streaming detection of poor air quality episodes from hourly facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airskill.functions.times import to_epoch_hour, utc_date
from airskill.operators.readings import poor_air_episodes, filter_poor_air_measurements
from airskill.operators.relational import lookup_join, upsert_rows
from airskill.schemas import PAIR_KEY
from airskill.sources.tables import DayPartitioning, PartitionedTable, Table
from airskill.sources.warehouse import Warehouse
from airskill.streaming.base import LandingZone, StreamJob

_POOR_HOURS_SCHEMA = (
    "station_id bigint, indicator_id bigint, ts_hour timestamp, pollutant_index int"
)
_EPISODES_SCHEMA = (
    "station_id bigint, first_hour timestamp, last_hour timestamp, poor_hours bigint, peak_index int, "
    "n_pollutants bigint"
)


class PoorAirEpisodes(StreamJob):
    """Maintains a table of all poor air quality episodes, including ongoing ones.

    A streaming session window would only emit an episode after it ends, which is too late for alerting.
    Instead, each batch recomputes the episodes it could extend or merge from the stored poor air quality hours.
    """

    name = "poor_air_episodes"

    def __init__(
        self,
        warehouse: Warehouse,
        landing: LandingZone | None = None,
        max_step_hours: int = 3,
    ):
        super().__init__(warehouse, landing)
        self.max_step_hours = max_step_hours
        self.poor = PartitionedTable(
            self.spark,
            f"{self.folder}/poor_hours",
            _POOR_HOURS_SCHEMA,
            DayPartitioning("ts_hour"),
            PAIR_KEY,
        )
        self.episodes = Table(self.spark, f"{self.folder}/episodes", _EPISODES_SCHEMA)

    def stream(self) -> DataFrame:
        return filter_poor_air_measurements(self.landing.stream("hourly_facts"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.poor.merge(
            batch_df,
            lambda existing, incoming: upsert_rows(existing, incoming, PAIR_KEY),
        ):
            return
        batch_starts = batch_df.groupBy("station_id").agg(
            F.min("ts_hour").alias("earliest")
        )
        step_hours = to_epoch_hour("earliest") - to_epoch_hour("last_hour")
        existing = lookup_join(
            self.episodes.read(), batch_starts, ["station_id"], "first_hour", "left"
        )
        existing = existing.withColumn(
            "reopened", coalesce(step_hours <= self.max_step_hours, lit(False))
        )

        candidate_starts = (
            existing.filter("reopened")
            .select("station_id", "first_hour")
            .union(batch_starts)
        )
        recompute_starts = candidate_starts.groupBy("station_id").agg(
            F.min("first_hour").alias("since")
        )
        first_day = recompute_starts.agg(
            utc_date(F.min("since")).cast("string")
        ).first()[0]
        recent_hours = self.poor.read(
            [day for day in self.poor.partitions() if day >= first_day]
        )
        affected_hours = lookup_join(
            recent_hours, recompute_starts, ["station_id"], "ts_hour"
        ).filter(col("ts_hour") >= col("since"))

        recomputed = poor_air_episodes(affected_hours, self.max_step_hours)
        self.episodes.replace(
            existing.filter(~col("reopened"))
            .select(recomputed.columns)
            .unionByName(recomputed)
        )

    def result(self) -> DataFrame:
        return self.episodes.read()
