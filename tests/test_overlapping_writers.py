"""Test that no updates are lost when a concurrent write occurs between a writer's read and its commit."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest

from airskill.jobs.merge import merge_batches
from airskill.jobs.seed import seed_stations
from airskill.sources.folders import ATTEMPTS, INCOMING, TableUnavailableError
from airskill.sources.tables import Table
from airskill.sources.warehouse import Warehouse
from airskill.streaming.refresh import IncrementalRefresh
from tests.building import START, at, make_station_feature, make_station_page, table
from tests.comparing import collect_sorted_rows
from tests.test_live_jobs import record
from tests.test_streaming import deliver_to_landing, make_measurement_row


def inject_concurrent_writes(
    target_table: Table, *concurrent_writes: Callable[[], object]
) -> None:
    """Run the next of ``concurrent_writes`` each time ``target_table`` has written files but not yet committed them."""
    original_write = target_table._write
    pending_writes = list(concurrent_writes)

    def write_with_conflict(*args) -> str:
        name = original_write(*args)
        if pending_writes:
            pending_writes.pop(0)()
        return name

    target_table._write = write_with_conflict


def merge(warehouse: Warehouse, *readings: tuple) -> None:
    spark = warehouse.spark
    merge_batches(
        warehouse,
        table(spark, "stg_measurements", readings),
        table(spark, "stg_forecasts"),
    )


def seed(warehouse: Warehouse, station_id: int) -> None:
    page = 1, START, make_station_page(make_station_feature(station_id))
    seed_stations(warehouse, table(warehouse.spark, "station_payloads", [page]), START)


@pytest.fixture
def other(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_concurrent_merges_of_same_partition_keep_both_batches_and_are_logged_in_order(
    warehouse, other
):
    merge(warehouse, make_measurement_row(1, 0, 1.0))
    inject_concurrent_writes(
        warehouse.hourly_facts, partial(merge, other, make_measurement_row(3, 0, 3.0))
    )
    merge(warehouse, make_measurement_row(5, 1, 5.0))
    assert collect_sorted_rows(warehouse.hourly_facts.read(), "ts_hour", "value") == [
        (at(0), 3.0),
        (at(1), 5.0),
    ]
    assert collect_sorted_rows(
        warehouse.fact_changes.read(), "change_id", "n_facts"
    ) == [(1, 1), (2, 1), (3, 2)]
    assert not list(Path(warehouse.hourly_facts.side(INCOMING)).rglob("*.parquet"))


def test_stream_preserves_newer_run_merged_during_micro_batch(warehouse, other):
    record(warehouse, "success", 1)
    job = IncrementalRefresh(warehouse, clock=lambda: START)
    deliver_to_landing(
        job.landing,
        "stg_measurements",
        make_measurement_row(1, 0, 1.0),
        make_measurement_row(1, 1, 1.0),
    )
    inject_concurrent_writes(
        warehouse.hourly_facts, partial(merge, other, make_measurement_row(3, 1, 3.0))
    )
    job.run()
    assert collect_sorted_rows(job.result(), "ts_hour", "value") == [
        (at(0), 1.0),
        (at(1), 3.0),
    ]


def test_concurrent_seeds_keep_stations_from_both_writers(warehouse, other):
    inject_concurrent_writes(warehouse.dim_station, partial(seed, other, 7))
    seed(warehouse, 8)
    assert collect_sorted_rows(warehouse.dim_station.read(), "station_id") == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]


def test_writer_raises_and_leaves_table_unchanged_after_exhausting_retries(
    warehouse, other
):
    inject_concurrent_writes(
        warehouse.dim_station,
        *[partial(other.dim_station.rewrite, lambda df: df)] * ATTEMPTS
    )
    with pytest.raises(TableUnavailableError, match="other writers"):
        warehouse.dim_station.rewrite(lambda df: df.filter("station_id = 1"))
    assert collect_sorted_rows(warehouse.dim_station.read(), "station_id") == [
        (1,),
        (2,),
    ]
