"""End-to-end scheduled load of a feed: plan the requests, open the run, fetch, stage and close the run."""

import json
import logging
from collections.abc import Collection, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, floor, lit

from airskill.domain import LOOKBACK_DAYS, MONITORING_SOURCE, POLLUTANTS
from airskill.jobs.load import FeedLoader, Run, get_feed
from airskill.operators.relational import repartition_by_keys
from airskill.operators.sequences import number_rows
from airskill.session import new_scratch_path
from airskill.sources.requests import (
    Transport,
    fetch_payloads,
    build_forecast_requests,
    build_measurement_requests,
)
from airskill.sources.tables import PartitionedTable
from airskill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REQUESTS_PER_CHUNK = 2000
# A run's responses compress into so few files that, without repartitioning, a single task would decode them all.
RESPONSES_PER_TASK = 2000

# A payload id stores the run id in its high bits and the request's sequence number in this many low bits.
_REQUEST_ID_BITS = 36


def next_run_id(warehouse: Warehouse) -> int:
    """Return an id greater than that of any run in the ledger or any run that was fetched but never loaded."""
    max_ledger_id = warehouse.load_runs.read().agg(F.max("run_id")).first()[0] or 0
    return 1 + max(
        [
            max_ledger_id,
            *warehouse.measurement_payloads.partitions(),
            *warehouse.forecast_payloads.partitions(),
        ]
    )


def plan_requests(
    source: str, stations: DataFrame, indicators: DataFrame, *selection
) -> DataFrame:
    """Build a feed's requests for the as-of time, station codes, indicator ids and lookback days in ``selection``."""
    if source == MONITORING_SOURCE:
        return build_measurement_requests(stations, *selection)
    return build_forecast_requests(stations, indicators, *selection)


def _iter_request_chunks(
    requests: DataFrame, chunk_requests: int
) -> Iterator[DataFrame]:
    """Yield numbered requests in order, in chunks of at most ``chunk_requests``, each read from its own partition."""
    spark = requests.sparkSession
    scratch_dir = new_scratch_path(spark, "requests")
    chunk_col = floor((col("number") - 1) / chunk_requests)
    requests.withColumn("chunk", chunk_col).repartition("chunk").write.partitionBy(
        "chunk"
    ).parquet(scratch_dir)
    for chunk_id in range(-(-requests.count() // chunk_requests)):
        yield spark.read.schema(requests.schema).parquet(
            f"{scratch_dir}/chunk={chunk_id}"
        )


def fetch_and_record_responses(
    archive: PartitionedTable,
    run_id: int,
    requests: DataFrame,
    transport: Transport,
    max_in_flight: int = 8,
    chunk_requests: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Send a run's requests that have no recorded response yet, and return all of the run's recorded responses.

    A replay transport serves all requests with a single join, scanning the recordings once. Other transports
    receive them in chunks, each persisted before the next starts. A task retry therefore repeats only part of one
    chunk, and rerunning after a crash sends only the missing requests, even if stations were added in the meantime.
    """
    archive.recover()
    recorded = archive.read([run_id])
    last_id = run_id << _REQUEST_ID_BITS
    if recorded.inputFiles():
        join_keys = [
            column for column in requests.columns if column in recorded.columns
        ]
        completed = recorded.select(
            *(
                col(column).cast(requests.schema[column].dataType)
                for column in join_keys
            )
        )
        requests, last_id = (
            requests.join(completed, join_keys, "left_anti"),
            recorded.agg(F.max("payload_id")).first()[0],
        )
    numbered = number_rows(requests, requests.columns, "number")
    metadata_cols = {
        "payload_id": col("number") + last_id,
        "run_id": lit(run_id),
        "fetched_at": current_timestamp(),
    }
    for chunk in (
        [numbered]
        if getattr(transport, "replays", False)
        else _iter_request_chunks(numbered, chunk_requests)
    ):
        archive.append(
            fetch_payloads(chunk, transport, max_in_flight).withColumns(metadata_cols)
        )
    return archive.read([run_id])


def fetch_and_load(
    warehouse: Warehouse,
    source: str,
    as_of: datetime,
    transport: Transport,
    days: int = LOOKBACK_DAYS,
    station_codes: Collection[str] | None = None,
    indicator_ids: Collection[int] = POLLUTANTS,
    max_in_flight: int = 8,
    run_id: int | None = None,
) -> Run:
    """Load one feed for the active stations as a new run, or resume the interrupted ``run_id``.

    The run is marked ``running`` in the ledger before its first request. A missing or invalid response fails the
    run, as reported by its ``exit_code``. An exception also fails the run and is re-raised. No run is opened if
    the dimension tables needed to plan the requests are missing.
    """
    feed = get_feed(source, indicator_ids)
    warehouse.recover()
    warehouse.require(*feed.planned_from)
    dimensions = (
        warehouse.dim_station.read().filter("is_active"),
        warehouse.dim_indicator.read(),
    )
    requests = plan_requests(
        source, *dimensions, as_of, station_codes, indicator_ids, days
    )

    run_id = run_id or next_run_id(warehouse)
    codes = None if station_codes is None else sorted(station_codes)
    params = json.dumps(
        {"stations": codes, "indicators": sorted(indicator_ids), "look_back_days": days}
    )
    loader = FeedLoader(warehouse, feed, as_of)
    initial_run = Run(run_id, params, n_responses=0, rows_offered=0)
    loader.open([initial_run])
    with loader.failing_on_error([initial_run]):
        responses = fetch_and_record_responses(
            warehouse.tables[feed.raw_table], run_id, requests, transport, max_in_flight
        )
        decoded, (run,) = loader.judge(
            repartition_by_keys(responses, "payload_id", per_task=RESPONSES_PER_TASK),
            [initial_run],
        )
        loader.stage(decoded, [run])
    loader.close([run])
    if run.error:
        log.warning("%s run %d: %s", source, run_id, run.error)
    return run
