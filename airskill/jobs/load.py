"""Load recorded responses into staging, with an audit log of each run.

Runs are atomic. The audit log marks a run as ``running`` before any row is written and as ``success``
only after all rows are stored. Readers only see rows from successful runs, so a partial load is
never exposed. Reloading a run overwrites its rows instead of duplicating them.
"""

import logging
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from airskill.domain import (
    FAILED,
    FORECAST_CODES,
    FORECAST_SOURCE,
    MONITORING_SOURCE,
    RUNNING,
    SUCCESS,
)
from airskill.functions.documents import to_raw_json
from airskill.functions.times import as_utc, timestamp_lit
from airskill.operators.facts import append_staging
from airskill.operators.relational import filter_by_values
from airskill.schemas import DIMENSIONS, FORECAST_KEY, READING_KEY, STORED_RUNS_SCHEMA
from airskill.session import create_literal_df, materialize
from airskill.sources import responses
from airskill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ERROR_LENGTH = 500
RUN_TIMEOUT_HOURS = 24

_RESPONSE_COLUMNS = ("payload_id", "run_id", "http_status", "body")


@dataclass(frozen=True)
class Feed:
    """Configuration for validating, parsing and staging one source's responses."""

    source: str
    raw_table: str
    staging_table: str
    key: Sequence[str]
    request_columns: Sequence[str]
    planned_from: Sequence[str]
    inspect: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], DataFrame]


def build_forecast_feed(codes: Collection[str]) -> Feed:
    """Build the forecast feed for responses to requests for ``codes``."""
    return Feed(
        source=FORECAST_SOURCE,
        raw_table="forecast_payloads",
        staging_table="stg_forecasts",
        key=FORECAST_KEY,
        request_columns=["station_id", "start_date", "end_date"],
        planned_from=DIMENSIONS,
        inspect=lambda payloads: responses.validate_forecasts(payloads, codes),
        parse=lambda valid_df: responses.parse_forecasts(valid_df, codes),
    )


MEASUREMENT_FEED = Feed(
    source=MONITORING_SOURCE,
    raw_table="measurement_payloads",
    staging_table="stg_measurements",
    key=READING_KEY,
    request_columns=["station_id", "indicator_id", "date_range"],
    planned_from=["dim_station"],
    inspect=lambda payloads: responses.with_raw_items(
        responses.validate_measurements(payloads)
    ),
    parse=responses.parse_measurements,
)
FORECAST_FEED = build_forecast_feed(responses.ALL_FORECAST_CODES)


def get_feed(source: str, indicator_ids: Collection[int]) -> Feed:
    """Return the feed for ``source``, configured for the requested ``indicator_ids``."""
    if source == FORECAST_SOURCE:
        return build_forecast_feed(
            [
                FORECAST_CODES[indicator_id]
                for indicator_id in sorted(set(indicator_ids))
            ]
        )
    if source != MONITORING_SOURCE:
        raise ValueError(f"there is no feed {source!r}")
    return MEASUREMENT_FEED


@dataclass(frozen=True)
class Run:
    """One load of a feed, with its counts and error once validated. ``rows_offered`` includes duplicate keys."""

    run_id: int
    params: str
    n_responses: int | None = None
    rows_offered: int | None = None
    error: str | None = None

    @property
    def exit_code(self) -> int:
        """Process exit code for the scheduler: 1 if the run failed, otherwise 0."""
        return int(self.error is not None)


class LoadFailedError(Exception):
    """Some runs had invalid responses. The failures are already in the audit log, and the other runs are loaded."""

    def __init__(self, source: str, runs: Sequence[Run]):
        super().__init__(
            "; ".join(f"{source} run {run.run_id}: {run.error}" for run in runs)
        )
        self.source, self.runs = source, runs


class FeedLoader:
    """Validates, stages and audits one feed's responses, which may span any number of runs."""

    def __init__(self, warehouse: Warehouse, feed: Feed, as_of: datetime):
        self.warehouse, self.feed = warehouse, feed
        self.started_at = as_utc(as_of)
        self._started_tick = time.monotonic()

    def runs_in(self, payloads: DataFrame) -> list[Run]:
        """Return the runs in ``payloads`` with the min and max of each request column, without reading the bodies.

        Input that lacks this feed's columns is rejected here, before it can mark a valid run as failed.
        """
        if missing := sorted(
            {*_RESPONSE_COLUMNS, *self.feed.request_columns} - set(payloads.columns)
        ):
            raise ValueError(
                f"responses of the {self.feed.source} feed need the columns {missing}"
            )
        request_ranges = {
            c: struct(F.min(c).alias("min"), F.max(c).alias("max"))
            for c in self.feed.request_columns
        }
        params = dict(
            payloads.groupBy("run_id").agg(to_raw_json(**request_ranges)).collect()
        )
        if None in params:
            raise ValueError(
                f"some responses of the {self.feed.source} feed belong to no run"
            )
        return [Run(*entry) for entry in sorted(params.items())]

    def open(self, runs: Sequence[Run]) -> None:
        """Mark the runs as running in the audit log."""
        self._record([self._entry(run, status=RUNNING) for run in runs])

    @contextmanager
    def failing_on_error(self, runs: Sequence[Run]) -> Iterator[None]:
        """Mark the runs as failed and re-raise if the enclosed block raises an exception."""
        try:
            yield
        except Exception as error:
            self.close(runs, breakdown=f"{type(error).__name__}: {error}")
            raise

    def judge(
        self, payloads: DataFrame, runs: Sequence[Run]
    ) -> tuple[DataFrame, list[Run]]:
        """Decode and validate the bodies in a single pass, and return the decoded rows and each run's result."""
        decoded_df = materialize(self.feed.inspect(payloads).drop("body"))
        is_invalid = col("verdict") != responses.OK
        first_invalid = F.min(when(is_invalid, struct("payload_id", "verdict")))
        error = format_string(
            "%d of %d responses are unusable; the first is payload %d with %s",
            count_if(is_invalid),
            count("*"),
            first_invalid["payload_id"],
            first_invalid["verdict"],
        )
        run_stats_df = (
            decoded_df.select("run_id", "payload_id", "verdict", "n_entries")
            .distinct()
            .groupBy("run_id")
            .agg(
                count("*").alias("n_responses"),
                F.sum("n_entries").alias("rows_offered"),
                when(bool_or(is_invalid), error).alias("error"),
            )
        )
        stats_by_run = {row.run_id: row.asDict() for row in run_stats_df.collect()}
        return decoded_df, [
            replace(run, **stats_by_run.get(run.run_id, {})) for run in runs
        ]

    def stage(self, decoded_df: DataFrame, runs: Sequence[Run]) -> None:
        """Stage the rows of valid runs, keeping the first row per key, and clear the partitions of failed runs."""
        staging = self.warehouse.tables[self.feed.staging_table]
        staged_df = None
        if valid_run_ids := [run.run_id for run in runs if run.error is None]:
            parsed_df = self.feed.parse(
                filter_by_values(decoded_df, "run_id", valid_run_ids)
            )
            key = ["run_id", *self.feed.key]
            row_counts = [run.rows_offered for run in runs if run.error is None]
            n_rows = None if None in row_counts else sum(row_counts)
            staged_df = append_staging(
                staging.read([]),
                parsed_df,
                key,
                ["payload_id", "position"],
                self.started_at,
                n_rows,
            )
        staging.replace_partitions(
            staged_df, [run.run_id for run in runs], rebalance=False
        )

    def close(self, runs: Sequence[Run], breakdown: str | None = None) -> None:
        """Record each run's final status in the audit log. A job-level error (``breakdown``) fails valid runs too."""
        finished_at = self.started_at + timedelta(
            seconds=time.monotonic() - self._started_tick
        )

        def get_status_fields(run: Run) -> dict:
            if error := run.error or breakdown:
                return {"status": FAILED, "error_message": error[:MAX_ERROR_LENGTH]}
            return {"status": SUCCESS, "rows_loaded": run.rows_offered}

        self._record(
            [
                self._entry(run, finished_at=finished_at, **get_status_fields(run))
                for run in runs
            ]
        )

    def _entry(self, run: Run, **state) -> dict:
        return {
            "run_id": run.run_id,
            "source": self.feed.source,
            "started_at": self.started_at,
            "params": run.params,
            "n_responses": run.n_responses,
            **state,
        }

    def _record(self, entries: Sequence[dict]) -> None:
        if entries:
            self.warehouse.load_runs.append(
                create_literal_df(
                    self.warehouse.spark, STORED_RUNS_SCHEMA, entries
                ).coalesce(1)
            )


def load_with_audit(
    warehouse: Warehouse, feed: Feed, payloads: DataFrame, as_of: datetime
) -> list[Run]:
    """Load every run in ``payloads`` and record it in the audit log.

    A validation failure in one run never affects another. Once all runs are recorded, failures are raised as
    :class:`LoadFailedError`. A read or write error fails all runs and is re-raised unchanged.
    """
    warehouse.recover()
    loader = FeedLoader(warehouse, feed, as_of)
    opened_runs = loader.runs_in(payloads)
    loader.open(opened_runs)
    with loader.failing_on_error(opened_runs):
        decoded_df, runs = loader.judge(payloads, opened_runs)
        loader.stage(decoded_df, runs)
    loader.close(runs)
    if failed_runs := [run for run in runs if run.error is not None]:
        raise LoadFailedError(feed.source, failed_runs)
    return runs


def load_and_log_failures(
    warehouse: Warehouse, feed: Feed, payloads: DataFrame, as_of: datetime
) -> None:
    """Call :func:`load_with_audit`, logging failed runs instead of raising. They remain in the audit log."""
    try:
        load_with_audit(warehouse, feed, payloads, as_of)
    except LoadFailedError as error:
        log.warning("%s", error)


def close_abandoned_runs(
    warehouse: Warehouse, as_of: datetime, timeout_hours: int = RUN_TIMEOUT_HOURS
) -> DataFrame:
    """Mark runs that have been running for more than ``timeout_hours`` as failed, and return their new audit rows.

    A killed process cannot close its run. Until the run is closed, streams defer its rows and reread them on every
    start, and compaction keeps them in staging. Backlog processing does not resume a run closed as abandoned.
    """
    if timeout_hours < 1:
        raise ValueError("a run must be given at least an hour")
    warehouse.recover()
    is_timed_out = (col("status") == RUNNING) & (
        col("started_at") < timestamp_lit(as_of - timedelta(hours=timeout_hours))
    )
    reason = lit(f"abandoned: still running after {timeout_hours} hours")
    failure_columns = {
        "status": lit(FAILED),
        "finished_at": timestamp_lit(as_of),
        "error_message": reason,
    }
    closed_df = materialize(
        warehouse.load_runs.read().filter(is_timed_out).withColumns(failure_columns)
    )
    if not closed_df.isEmpty():
        warehouse.load_runs.append(closed_df.hint("rebalance"))
    return closed_df
