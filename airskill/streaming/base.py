"""The landing zone, the base class for streaming jobs, and helpers to backfill a job from existing tables."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from airskill.functions.times import timestamp_lit
from airskill.schemas import TABLE_SCHEMAS
from airskill.session import cached, tune_local_shuffle_partitions
from airskill.sources import files
from airskill.sources.warehouse import Warehouse

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for jobs."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class LandingZone:
    """A folder for incoming Parquet files, with one subfolder per table.

    ``max_bytes_per_batch`` prevents a backlog from becoming one oversized micro-batch. It does not affect results.
    """

    spark: SparkSession
    folder: str
    max_bytes_per_batch: int | None = None

    def deliver(self, table_name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.folder}/{table_name}")

    def stream(self, table_name: str) -> DataFrame:
        files.make_folder(self.spark, f"{self.folder}/{table_name}")
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table_name])
        if self.max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(f"{self.folder}/{table_name}")


class StreamJob(ABC):
    """Base class for jobs that stream from a landing zone (by default the warehouse's ``landing``) into tables."""

    name: str
    # Required warehouse tables; a micro-batch would lose rows if any were missing.
    needs: Sequence[str] = ()
    # Whether to cache each micro-batch for reuse. A plain scan is cheaper to recompute than to cache.
    cache_batches = True

    def __init__(self, warehouse: Warehouse, landing: LandingZone | None = None):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.landing = landing or LandingZone(self.spark, f"{warehouse.root}/landing")
        self.folder = f"{warehouse.root}/streams/{self.name}"
        self._turn = threading.Lock()

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def settle(self) -> None:
        """Process pending work triggered by a run ledger or dimension change rather than by a new file."""

    def run(self) -> StreamingQuery:
        """Recover the warehouse and process all files that have arrived since the last run.

        Each micro-batch reads the current run ledger and dimensions. If they cannot be read in full, it fails
        before the checkpoint advances and is retried on the next run.
        """
        query = self._start(availableNow=True)
        query.awaitTermination()
        self.settle()
        return query

    def follow(
        self, interval_seconds: int, should_stop: Callable[[], bool] = lambda: False
    ) -> None:
        """Like :meth:`run`, but keep polling every ``interval_seconds`` until ``should_stop`` returns True.

        Both modes share a checkpoint, so either resumes where the other stopped. A long-running job deletes its own
        superseded files, which keeps storage usage stable.
        """
        if interval_seconds < 1:
            raise ValueError("a job must wait at least a second between two looks")
        query = self._start(processingTime=f"{interval_seconds} seconds")
        try:
            while not query.awaitTermination(interval_seconds):
                with self._turn:
                    self.settle()
                    if should_stop():
                        return
        finally:
            query.stop()

    def _start(self, **trigger_options) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._turn, cached(batch_df) if self.cache_batches else nullcontext():
                self.warehouse.require(*self.needs)
                self.store(batch_df, batch_id)

        self.warehouse.recover()
        self.warehouse.require(*self.needs)
        # Adaptive query execution cannot coalesce state store partitions, and each costs a commit per micro-batch.
        tune_local_shuffle_partitions(self.spark)
        writer = self.stream().writeStream.foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )


def _backfill_in_slices(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    timestamp: Column,
    boundaries: list[Column],
) -> DataFrame:
    for start, end in pairwise([None, *boundaries, None]):
        for table_name, df in tables.items():
            df = df if start is None else df.filter(timestamp >= start)
            job.landing.deliver(
                table_name, df if end is None else df.filter(timestamp < end)
            )
        job.run()
    return job.result()


def backfill(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    time_column: str,
    max_slices: int = 3,
) -> DataFrame:
    """Replay historical data through a job in chronological order and return its result.

    All rows are written to the landing zone unchanged, in up to ``max_slices`` slices of roughly equal size. The job
    stops after each slice and resumes from its checkpoint.
    """
    epoch_micros = unix_micros(time_column)
    timestamps_df = reduce(
        DataFrame.union,
        (df.select(epoch_micros.alias("moment")) for df in tables.values()),
    )
    quantiles = [i / max_slices for i in range(max_slices)]
    slice_starts = sorted(
        set(
            timestamps_df.agg(percentile_approx("moment", quantiles, 100)).first()[0]
            or []
        )
    )
    return _backfill_in_slices(
        job,
        tables,
        col(time_column),
        [timestamp_micros(lit(start)) for start in slice_starts[1:]],
    )


def backfill_at(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    time_column: str,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    """Like :func:`backfill`, but run the job on the rows before each of ``cutoffs``, then on the remaining rows."""
    return _backfill_in_slices(
        job,
        tables,
        col(time_column),
        [timestamp_lit(cutoff) for cutoff in sorted(cutoffs)],
    )
