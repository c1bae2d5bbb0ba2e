"""Maintain hourly measurement-forecast pairs and publish new or revised pairs as a change feed."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    struct,
    unix_micros,
    when,
)

from airskill.domain import FORECAST, LATENESS_HOURS, MEASURED, SUCCESS
from airskill.functions.times import SECONDS_PER_HOUR, utc_date
from airskill.operators.facts import unioned_feeds_to_observations
from airskill.operators.reconciliation import reconcile
from airskill.operators.relational import drop_null_rows, upsert_rows
from airskill.operators.series import with_errors
from airskill.schemas import OBSERVATION_KEY, PAIR_KEY, STORED_FACTS_SCHEMA
from airskill.session import cached
from airskill.sources import files
from airskill.sources.tables import (
    DayPartitioning,
    NumericPartitioning,
    PartitionedTable,
)
from airskill.sources.warehouse import Warehouse
from airskill.streaming.base import LandingZone
from airskill.streaming.runs import DualFeedJob

_OBSERVATION_TYPES = (MEASURED, FORECAST)
_VERSION_TYPE = "struct<source_run_id:bigint,observed_at:timestamp,value:double>"
_HOURLY_STATE_SCHEMA = f"station_id bigint, indicator_id bigint, ts_hour timestamp, {MEASURED} {_VERSION_TYPE}, {FORECAST} {_VERSION_TYPE}"
_UPDATES_SCHEMA = (
    f"update_id bigint, {_HOURLY_STATE_SCHEMA}, change string, previous_diff double"
)


def _value_columns() -> list[Column]:
    return [
        col(f"{obs_type}.value").alias(f"{obs_type}_value")
        for obs_type in _OBSERVATION_TYPES
    ]


def _merge_latest_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the latest measurement and forecast per pair key, with an ``is_newer`` flag and the ``change`` type."""
    combined_df = stored.withColumn("is_stored", lit(True)).unionByName(
        landed, allowMissingColumns=True
    )
    latest = [F.max(obs_type) for obs_type in _OBSERVATION_TYPES]
    previous = [
        F.max(when(col("is_stored"), col(obs_type))) for obs_type in _OBSERVATION_TYPES
    ]
    is_paired, was_paired = (
        measured.isNotNull() & forecast.isNotNull()
        for measured, forecast in (latest, previous)
    )
    values_unchanged = latest[0]["value"].eqNullSafe(previous[0]["value"]) & latest[1][
        "value"
    ].eqNullSafe(previous[1]["value"])
    return combined_df.groupBy(*PAIR_KEY).agg(
        *(
            version.alias(obs_type)
            for obs_type, version in zip(_OBSERVATION_TYPES, latest)
        ),
        (
            ~(latest[0].eqNullSafe(previous[0]) & latest[1].eqNullSafe(previous[1]))
        ).alias("is_newer"),
        when(is_paired & ~was_paired, "paired")
        .when(was_paired & ~values_unchanged, "revised")
        .alias("change"),
        (previous[1]["value"] - previous[0]["value"]).alias("previous_diff"),
    )


def _format_updates(updates_df: DataFrame) -> DataFrame:
    return with_errors(
        updates_df.select(
            "update_id", *PAIR_KEY, "change", "previous_diff", *_value_columns()
        )
    )


class LiveComparison(DualFeedJob):
    """Emits a pair once its measurement and forecast both exist, and again whenever a later load changes either value.

    The latest version of each is kept in a state table, so the feeds can arrive in any order and at any rate. Only
    rows more than ``lateness_hours`` old at load time are excluded; they are written to ``late``. Hours past that
    threshold are therefore final: no micro-batch rereads their partitions, and no streaming state is held for them.
    A day partition is rewritten only if a micro-batch has a newer version for it.

    A micro-batch emits its pairs before updating the state table. If it is interrupted in between, the emitted pairs
    are first merged into the state table on restart, so the replayed batch emits no duplicates.
    """

    name = "live_comparison"

    def __init__(
        self,
        warehouse: Warehouse,
        landing: LandingZone | None = None,
        lateness_hours: int = LATENESS_HOURS,
    ):
        super().__init__(warehouse, landing)
        self.lateness_hours = lateness_hours
        self.hours = PartitionedTable(
            self.spark,
            f"{self.folder}/hours",
            _HOURLY_STATE_SCHEMA,
            DayPartitioning("ts_hour"),
            PAIR_KEY,
        )
        self.emitted = PartitionedTable(
            self.spark,
            f"{self.folder}/updates",
            _UPDATES_SCHEMA,
            NumericPartitioning("update_id"),
            PAIR_KEY,
        )
        self.late = PartitionedTable(
            self.spark,
            f"{self.folder}/late",
            STORED_FACTS_SCHEMA,
            NumericPartitioning("source_run_id"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_micros = unix_micros("loaded_at") - unix_micros("observed_at")
        is_late = delay_micros > self.lateness_hours * SECONDS_PER_HOUR * 1_000_000
        late_df = unioned_feeds_to_observations(
            batch_df.filter(is_late), self.warehouse.dim_indicator.read()
        )
        self.late.merge(late_df, partial(upsert_rows, keys=OBSERVATION_KEY))
        super().store(batch_df.filter(~is_late), batch_id)

    def fold(self, observations_df: DataFrame, batch_label: str) -> None:
        version = struct("source_run_id", "observed_at", "value")
        version_columns = (
            when(col("observation_type") == obs_type, version).alias(obs_type)
            for obs_type in _OBSERVATION_TYPES
        )
        incoming_df = observations_df.select(*PAIR_KEY, *version_columns)
        update_id = self._store_last_update() + 1
        if not (affected_partitions := self.hours.partitions_of(incoming_df)):
            return
        with cached(
            _merge_latest_versions(self.hours.read(affected_partitions), incoming_df)
        ) as merged_df:
            daily_counts_df = (
                merged_df.filter("is_newer")
                .groupBy(utc_date("ts_hour").alias("day"))
                .agg(count("change").alias("n"))
            )
            n_updates_by_day = dict(
                daily_counts_df.selectExpr("string(day)", "n").collect()
            )
            if any(n_updates_by_day.values()):
                updates_df = drop_null_rows(merged_df, ["change"]).withColumn(
                    "update_id", lit(update_id)
                )
                self.emitted.replace_partitions(
                    updates_df, [update_id], rebalance=False
                )
            self.hours.replace_partitions(
                self.hours.within(merged_df, n_updates_by_day), n_updates_by_day
            )
        if any(n_updates_by_day.values()):
            files.create_file(self.spark, self._stored_mark(update_id))

    def result(self) -> DataFrame:
        return with_errors(
            drop_null_rows(self.hours.read(), _OBSERVATION_TYPES).select(
                *PAIR_KEY, *_value_columns()
            )
        )

    def late_hours(self) -> DataFrame:
        """Return the reconciliation ``state`` of each hour and observation type with a late row from a successful run.

        See :func:`~airskill.operators.reconciliation.reconcile` for the states. Many ``missing`` or ``outdated`` rows
        suggest raising the lateness threshold. Only day partitions with late rows are read.
        """
        late_df, runs_by_outcome = self._with_outcome(self.late.read())
        state_df = self.hours.read(
            self.hours.partitions_of(self.late.read(runs_by_outcome[SUCCESS]))
        )
        unpivoted_df = drop_null_rows(
            state_df.unpivot(
                PAIR_KEY, list(_OBSERVATION_TYPES), "observation_type", "version"
            ),
            ["version"],
        )
        stored_df = unpivoted_df.select(*PAIR_KEY, "observation_type", "version.*")
        return reconcile(stored_df, late_df.filter(col("outcome") == SUCCESS))

    def updates(self, after: int = 0) -> DataFrame:
        """Return the emitted pairs with an ``update_id`` greater than ``after``, reading only those partitions.

        ``update_id`` increments with each batch that emits pairs. ``change`` is ``paired`` for a pair's first row
        and ``revised`` for later ones. Reloading the same values emits nothing. Consumers can use ``previous_diff``
        to retract the error they previously aggregated.
        """
        return _format_updates(
            self.emitted.read(
                [
                    update_id
                    for update_id in self.emitted.partitions()
                    if update_id > after
                ]
            )
        )

    def update_stream(self) -> DataFrame:
        """Return :meth:`updates` as a stream for downstream jobs. Each update becomes visible atomically."""
        self.emitted.create()
        reader = self.spark.readStream.schema(_UPDATES_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        # Parse the ID from the path: a stream started on an empty folder would not discover the partition column.
        update_id = regexp_extract("_metadata.file_path", r"=(\d+)/[^/]+$", 1).cast(
            "long"
        )
        return _format_updates(
            reader.parquet(self.emitted.path).withColumn("update_id", update_id)
        )

    def _stored_mark(self, update_id: int) -> str:
        return f"{self.emitted.path}/update_id={update_id}/_STORED"

    def _store_last_update(self) -> int:
        """Ensure the last emitted update is merged into the state table, and return its ``update_id``."""
        self.emitted.recover()
        last_update_id = max(self.emitted.partitions(), default=0)
        if last_update_id and not files.exists(
            self.spark, self._stored_mark(last_update_id)
        ):
            pairs_df = self.emitted.read([last_update_id]).select(
                self.hours.fields.names
            )
            self.hours.merge(pairs_df, _merge_latest_versions)
            files.create_file(self.spark, self._stored_mark(last_update_id))
        return last_update_id
