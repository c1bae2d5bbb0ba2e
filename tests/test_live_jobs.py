"""Tests for streaming updates, long-running jobs, and the handling of quarantined and pending rows."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airskill.jobs.drill import crash_after_renames
from airskill.jobs.load import close_abandoned_runs
from airskill.jobs.merge import upsert_observations, reprocess_quarantined_rows
from airskill.operators.facts import measured_observations
from airskill.schemas import STORED_RUNS_SCHEMA
from airskill.sources.warehouse import Warehouse
from airskill.streaming.comparison import LiveComparison
from airskill.streaming.refresh import IncrementalRefresh
from tests.building import START, at, station, table
from tests.comparing import collect_sorted_rows
from tests.test_streaming import (
    crash_before_checkpoint_and_resume,
    forecast,
    deliver_to_landing,
    make_measurement_row,
)


def record(
    warehouse: Warehouse, status: str, *run_ids: int, started: float = 0
) -> None:
    """Append runs to ``load_runs``. Odd IDs are measurement runs and even IDs are forecast runs."""
    rows = [
        (run_id, "monitoring" if run_id % 2 else "forecast", at(started), None, status)
        for run_id in run_ids
    ]
    warehouse.load_runs.append(
        table(warehouse.spark, STORED_RUNS_SCHEMA, rows).coalesce(1)
    )


def seed(warehouse: Warehouse, *station_ids: int) -> None:
    warehouse.dim_station.replace(
        table(warehouse.spark, "dim_station", map(station, station_ids))
    )


def simulate_crash() -> None:
    raise RuntimeError("power cut")


@pytest.fixture
def pairing(warehouse):
    """Return a ``LiveComparison`` job that has emitted one measurement/forecast pair."""
    record(warehouse, "success", *range(1, 8))
    job = LiveComparison(warehouse)
    deliver_to_landing(
        job.landing,
        "stg_measurements",
        make_measurement_row(1, 0, 1.0),
        make_measurement_row(1, 1, 5.0),
    )
    deliver_to_landing(job.landing, "stg_forecasts", forecast(2, 0, 3.0))
    job.run()
    return job


def updates(job: LiveComparison, after: int = 0) -> list[tuple]:
    return collect_sorted_rows(
        job.updates(after), "update_id", "ts_hour", "change", "previous_diff", "diff"
    )


def test_pair_is_emitted_when_completed_or_revised_but_not_on_reload(pairing):
    deliver_to_landing(
        pairing.landing,
        "stg_measurements",
        make_measurement_row(3, 0, 1.0),
        make_measurement_row(3, 1, 6.0),
    )
    pairing.run()
    assert updates(pairing) == [(1, at(0), "paired", None, 2.0)]

    deliver_to_landing(
        pairing.landing, "stg_measurements", make_measurement_row(5, 0, None)
    )
    deliver_to_landing(pairing.landing, "stg_forecasts", forecast(4, 1, 7.0))
    crash_before_checkpoint_and_resume(pairing)
    assert updates(pairing, after=1) == [
        (2, at(0), "revised", 2.0, None),
        (2, at(1), "paired", None, 1.0),
    ]
    assert updates(pairing, after=2) == []


@pytest.mark.parametrize("stopped", ["emitted", "hours"])
def test_crash_after_emit_or_during_state_write_does_not_lose_or_duplicate_updates(
    pairing, stopped
):
    deliver_to_landing(
        pairing.landing,
        "stg_measurements",
        make_measurement_row(3, 0, 2.0),
        make_measurement_row(9, 0, 2.5),
    )
    getattr(pairing, stopped).after_rename = simulate_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        pairing.run()

    # The replayed batch differs from the first attempt because another of its runs has since succeeded.
    record(pairing.warehouse, "success", 9)
    restarted = LiveComparison(Warehouse(pairing.spark, pairing.warehouse.root))
    restarted.run()
    assert updates(restarted, after=1) == [
        (2, at(0), "revised", 2.0, 1.0),
        (3, at(0), "revised", 1.0, 0.5),
    ]
    assert collect_sorted_rows(restarted.result(), "diff") == [(0.5,)]


def test_consumer_started_before_first_update_receives_all_updates(
    spark, warehouse, tmp_path
):
    record(warehouse, "success", 1, 2, 3)
    job = LiveComparison(warehouse)
    consumer = job.update_stream().writeStream.start(
        f"{tmp_path}/seen", checkpointLocation=f"{tmp_path}/progress"
    )
    deliver_to_landing(job.landing, "stg_forecasts", forecast(2, 0, 3.0))
    for run_id in (1, 3):
        deliver_to_landing(
            job.landing,
            "stg_measurements",
            make_measurement_row(run_id, 0, float(run_id)),
        )
        job.run()
    consumer.processAllAvailable()
    consumer.stop()
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/seen"))
        == collect_sorted_rows(job.updates())
        and len(updates(job)) == 2
    )


def test_long_running_job_processes_new_files_and_completed_runs_and_deletes_replaced_partitions(
    pairing,
):
    def run_scenario():
        deliver_to_landing(
            pairing.landing,
            "stg_measurements",
            make_measurement_row(3, 0, 2.0),
            make_measurement_row(9, 0, 2.5),
        )
        while not pairing.pending.partitions():
            yield False
        record(pairing.warehouse, "success", 9)
        yield False

    pairing.follow(1, partial(next, run_scenario(), True))
    pairing.run()
    assert [diff for *_, diff in updates(pairing)] == [2.0, 1.0, 0.5]
    assert not pairing.spark.streams.active and not list(
        Path(pairing.folder, "_replaced").rglob("*.parquet")
    )


def test_long_running_job_propagates_batch_error(pairing):
    deliver_to_landing(
        pairing.landing, "stg_measurements", make_measurement_row(3, 0, 2.0)
    )
    pairing.store = lambda batch, batch_id: simulate_crash()
    with pytest.raises(StreamingQueryException, match="power cut"):
        pairing.follow(1)


def test_quarantined_rows_of_late_arriving_station_are_merged_without_new_files(
    warehouse,
):
    record(warehouse, "success", 1, 3)
    job = IncrementalRefresh(warehouse, clock=lambda: START)
    early_readings = (
        make_measurement_row(1, 0, 1.0, station=7),
        make_measurement_row(3, 0, 2.0, station=7),
        make_measurement_row(3, 0, 4.0, station=8),
    )
    deliver_to_landing(job.landing, "stg_measurements", *early_readings)
    job.run()
    assert job.result().isEmpty()

    seed(warehouse, 7)
    job.run()
    assert collect_sorted_rows(
        job.result(), "station_id", "value", "source_run_id"
    ) == [(7, 2.0, 3)]
    assert collect_sorted_rows(warehouse.quarantined_facts.read(), "station_id") == [
        (8,)
    ]
    assert collect_sorted_rows(
        warehouse.test_results.read().filter("test_id = 5"), "rows_checked"
    ) == [(1,)]


@pytest.mark.parametrize("stopped", ["hourly_facts", "quarantined_facts"])
def test_quarantine_reprocessing_resumes_after_crash_without_overwriting_newer_run(
    spark, warehouse, stopped
):
    def upsert_readings(*readings: tuple) -> None:
        upsert_observations(
            warehouse, measured_observations(table(spark, "stg_measurements", readings))
        )

    upsert_readings(
        make_measurement_row(1, 0, 1.0, station=7),
        make_measurement_row(1, 1, 1.0, station=7),
    )
    seed(warehouse, 7)
    upsert_readings(make_measurement_row(3, 1, 3.0, station=7))
    assert crash_after_renames(
        1, warehouse.tables[stopped], partial(reprocess_quarantined_rows, warehouse)
    )

    restarted = Warehouse(spark, warehouse.root)
    reprocess_quarantined_rows(restarted)
    assert collect_sorted_rows(restarted.hourly_facts.read(), "ts_hour", "value") == [
        (at(0), 1.0),
        (at(1), 3.0),
    ]
    assert (
        restarted.quarantined_facts.read().isEmpty()
        and reprocess_quarantined_rows(restarted) == []
    )


def test_closing_abandoned_run_lets_stream_drop_its_pending_rows(warehouse):
    record(warehouse, "running", 1, 5)
    record(warehouse, "running", 3, started=1)
    record(warehouse, "success", 5)
    job = LiveComparison(warehouse)
    deliver_to_landing(
        job.landing,
        "stg_measurements",
        make_measurement_row(1, 0, 1.0),
        make_measurement_row(3, 0, 2.0),
    )
    job.run()

    assert collect_sorted_rows(
        close_abandoned_runs(warehouse, at(25)), "run_id", "finished_at"
    ) == [(1, at(25))]
    assert close_abandoned_runs(warehouse, at(25)).isEmpty()
    assert collect_sorted_rows(warehouse.load_runs.read(), "run_id", "status") == [
        (1, "failed"),
        (3, "running"),
        (5, "success"),
    ]
    job.run()
    assert job.pending.partitions() == [3]
