"""Run the hourly refresh, and process a backlog of runs after an interruption."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc, max_by

from airskill.domain import FAILED, POLLUTANTS, RUNNING, SUCCESS
from airskill.jobs.checks import record_quality_results
from airskill.jobs.load import FORECAST_FEED, MEASUREMENT_FEED, FeedLoader
from airskill.jobs.mart import publish_mart
from airskill.jobs.merge import (
    BatchRejection,
    merge_batches,
    merge_latest_runs,
    reprocess_quarantined_rows,
)
from airskill.jobs.providers import PayloadProvider, Recordings
from airskill.jobs.seed import seed_indicators, seed_stations
from airskill.session import run_concurrently
from airskill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: the feeds whose latest finished run failed, and any batch rejections."""

    warehouse: Warehouse
    failed_feeds: list[str]
    rejections: list[BatchRejection]

    @property
    def exit_code(self) -> int:
        """Process exit code for the scheduler: 1 if any feed's latest data was not merged into the fact table."""
        return int(bool(self.failed_feeds or self.rejections))


def run_hourly_refresh(
    spark: SparkSession,
    root: str,
    as_of: datetime,
    provider: PayloadProvider,
    station_codes: Collection[str] | None = None,
    indicator_ids: Collection[int] | None = None,
    strict: bool = False,
) -> RefreshResult:
    """Refresh the warehouse under ``root``: seed dimensions, load both feeds, merge, publish and run quality checks.

    Failed runs, rejected batches and failed checks are recorded without stopping the job, so one broken feed cannot
    block the other. Rerunning the job produces the same facts. Without ``indicator_ids``, the five pollutants
    are seeded and requested, and recordings of any indicator are loaded. ``strict`` rejects a batch with
    multiple readings in one hour instead of keeping the latest. Quarantined rows whose station and
    indicator are now seeded are merged into the fact table.
    """
    warehouse = Warehouse(spark, root)
    warehouse.create_missing()

    station_pages_df, indicator_pages_df = provider.catalogs(warehouse, as_of)
    seed_indicators_task = partial(
        seed_indicators,
        warehouse,
        indicator_pages_df,
        as_of,
        indicator_ids or POLLUTANTS,
    )
    run_concurrently(
        spark,
        [
            seed_indicators_task,
            partial(seed_stations, warehouse, station_pages_df, as_of, station_codes),
        ],
    )
    provider.load(warehouse, as_of, station_codes, indicator_ids)

    reprocess_quarantined_rows(warehouse, as_of)
    rejections = merge_latest_runs(warehouse, strict, as_of=as_of)
    post_merge_steps = (
        _get_failed_feeds,
        publish_mart,
        partial(record_quality_results, as_of=as_of),
    )
    failed_feeds, *_ = run_concurrently(
        spark, [partial(step, warehouse) for step in post_merge_steps]
    )
    return RefreshResult(warehouse, failed_feeds, rejections)


def _get_failed_feeds(warehouse: Warehouse) -> list[str]:
    finished_runs_df = warehouse.load_runs.read().filter(col("status") != RUNNING)
    latest_status_df = finished_runs_df.groupBy("source").agg(
        max_by("status", "run_id")
    )
    return sorted(
        source for source, status in latest_status_df.collect() if status == FAILED
    )


@dataclass(frozen=True)
class BacklogProgress:
    """A backlog step that has just been committed."""

    run_id: int
    source: str
    step: Literal["opened", "staged", "closed", "merged"]


def process_backlog(
    warehouse: Warehouse,
    recordings: Recordings,
    as_of: datetime,
    should_stop: Callable[[BacklogProgress], bool] = lambda progress: False,
) -> BacklogProgress | None:
    """Seed the dimensions, then load the recorded runs in order, merging each successful run immediately.

    ``should_stop`` is called after every step. Returns the step at which it returned True, or None once the
    backlog is complete. The job can resume after any interruption: a rerun skips finished runs,
    completes the interrupted one, and produces the same facts as an uninterrupted job.
    """
    warehouse.create_missing()
    seed_indicators(warehouse, recordings.indicator_payloads, as_of)
    seed_stations(warehouse, recordings.station_payloads, as_of)
    return next(
        filter(should_stop, _iter_backlog_steps(warehouse, recordings, as_of)), None
    )


def _iter_backlog_steps(
    warehouse: Warehouse, recordings: Recordings, as_of: datetime
) -> Iterator[BacklogProgress]:
    is_processed = col("n_responses").isNotNull() & (col("status") != RUNNING)
    finished_runs_df = warehouse.load_runs.read().filter(is_processed)
    last_run = (
        finished_runs_df.orderBy(desc("run_id"), desc("source"))
        .select("run_id", "source", "status")
        .first()
    )
    if last_run and last_run.status == SUCCESS:
        # The previous job may have stopped between closing and merging this run, and the merge is idempotent.
        _merge_run(warehouse, last_run.source, last_run.run_id, as_of)

    pending = []
    for feed, payloads in (
        (MEASUREMENT_FEED, recordings.measurement_payloads),
        (FORECAST_FEED, recordings.forecast_payloads),
    ):
        loader, finished_ids_df = FeedLoader(
            warehouse, feed, as_of
        ), finished_runs_df.filter(col("source") == feed.source).select("run_id")
        pending += [
            (run, loader, payloads)
            for run in loader.runs_in(
                payloads.join(finished_ids_df, "run_id", "left_anti")
            )
        ]

    for opened_run, loader, payloads in sorted(
        pending, key=lambda item: (item[0].run_id, item[1].feed.source)
    ):
        source = loader.feed.source
        loader.open([opened_run])
        yield BacklogProgress(opened_run.run_id, source, "opened")
        with loader.failing_on_error([opened_run]):
            decoded_df, (run,) = loader.judge(
                payloads.filter(col("run_id") == opened_run.run_id), [opened_run]
            )
            loader.stage(decoded_df, [run])
        if run.error is None:
            yield BacklogProgress(run.run_id, source, "staged")
        loader.close([run])
        yield BacklogProgress(run.run_id, source, "closed")
        if run.error is None:
            _merge_run(warehouse, source, run.run_id, as_of)
            yield BacklogProgress(run.run_id, source, "merged")


def _merge_run(warehouse: Warehouse, source: str, run_id: int, as_of: datetime) -> None:
    batches = [
        warehouse.tables[feed.staging_table].read(
            [run_id] if feed.source == source else []
        )
        for feed in (MEASUREMENT_FEED, FORECAST_FEED)
    ]
    merge_batches(warehouse, *batches, as_of=as_of)
