"""Streaming jobs that process staged rows only after ``load_runs`` marks their run as successful."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from airskill.domain import FAILED, SUCCESS
from airskill.operators.facts import (
    observation_source,
    union_feeds,
    unioned_feeds_to_observations,
)
from airskill.operators.relational import lookup_join, upsert_rows
from airskill.schemas import OBSERVATION_KEY, STORED_FACTS_SCHEMA
from airskill.session import create_literal_df
from airskill.sources.tables import NumericPartitioning, PartitionedTable
from airskill.sources.warehouse import Warehouse
from airskill.streaming.base import LandingZone, StreamJob

_RUN_KEY = ["observation_type", "source_run_id"]
_OPEN = "open"


class ObservationJob(StreamJob):
    """Merges observations from successful runs and drops those from failed runs.

    Rows usually arrive before their run finishes. They are buffered in the ``pending`` table and merged
    once their run succeeds, even if no new data has arrived.
    """

    cache_batches = False

    def __init__(self, warehouse: Warehouse, landing: LandingZone | None = None):
        super().__init__(warehouse, landing)
        self.pending = PartitionedTable(
            self.spark,
            f"{self.folder}/pending",
            STORED_FACTS_SCHEMA,
            NumericPartitioning("source_run_id"),
        )

    @abstractmethod
    def fold(self, observations: DataFrame, batch_label: str) -> None:
        """Merge observations from successful runs. Implementations must be idempotent and order-independent."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with_outcome, run_ids = self._with_outcome(batch_df)
        pending_df = with_outcome.filter(col("outcome") == _OPEN)
        self.pending.merge(
            pending_df, partial(upsert_rows, keys=OBSERVATION_KEY), run_ids[_OPEN]
        )
        self.fold(
            with_outcome.filter(col("outcome") == SUCCESS).drop("outcome"),
            f"{self.name} batch {batch_id}",
        )

    def settle(self) -> None:
        if not self.pending.partitions():
            return
        with_outcome, run_ids = self._with_outcome(self.pending.read())
        finished_run_ids = sorted(run_ids[SUCCESS] | run_ids[FAILED])
        with_outcome = with_outcome.filter(col("source_run_id").isin(finished_run_ids))
        if run_ids[SUCCESS]:
            batch_label = f"{self.name} runs {sorted(run_ids[SUCCESS])}"
            self.fold(
                with_outcome.filter(col("outcome") == SUCCESS).drop("outcome"),
                batch_label,
            )
        self.pending.replace_partitions(
            with_outcome.filter(col("outcome") == _OPEN), finished_run_ids
        )

    def _with_outcome(
        self, observations: DataFrame
    ) -> tuple[DataFrame, dict[str, set[int]]]:
        """Return the rows with their run's ``outcome`` and the run ids by outcome, from one ``load_runs`` snapshot."""
        finished_runs = self.warehouse.load_runs.read().filter(
            col("status").isin(SUCCESS, FAILED)
        )
        run_statuses = finished_runs.select(
            "source", col("run_id").alias("source_run_id"), "status"
        )
        run_keys = observations.select(
            *_RUN_KEY, observation_source().alias("source")
        ).distinct()
        outcome = coalesce("status", lit(_OPEN)).alias("outcome")
        runs = (
            run_keys.join(run_statuses, ["source", "source_run_id"], "left")
            .select(*_RUN_KEY, outcome)
            .collect()
        )
        schema = "observation_type string, source_run_id bigint, outcome string"
        outcomes = create_literal_df(self.spark, schema, [run.asDict() for run in runs])
        run_ids = {
            status: {run.source_run_id for run in runs if run.outcome == status}
            for status in (SUCCESS, FAILED, _OPEN)
        }
        return lookup_join(observations, outcomes, _RUN_KEY, "observed_at"), run_ids


class DualFeedJob(ObservationJob):
    """Consumes both feeds. Forecast codes are looked up per batch to pick up indicators seeded between batches."""

    needs = ("dim_indicator",)

    def stream(self) -> DataFrame:
        return union_feeds(
            self.landing.stream("stg_measurements"),
            self.landing.stream("stg_forecasts"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(
            unioned_feeds_to_observations(
                batch_df, self.warehouse.dim_indicator.read()
            ),
            batch_id,
        )
