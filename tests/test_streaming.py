"""Streaming tests for revisions, late and split deliveries, restarts, and micro-batch replay after a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from airskill.schemas import STORED_RUNS_SCHEMA
from airskill.streaming.base import LandingZone, StreamJob
from airskill.streaming.comparison import LiveComparison
from airskill.streaming.episodes import PoorAirEpisodes
from airskill.streaming.ingest import PayloadIngest
from airskill.streaming.refresh import IncrementalRefresh
from airskill.streaming.summaries import HourlyRollup, RunningMetrics, StationFreshness
from tests.building import (
    START,
    at,
    make_measurement_response,
    make_hourly_series,
    table,
)
from tests.comparing import collect_sorted_rows

FAILED_RUN_ID = 9


@pytest.fixture
def landing(spark, warehouse, tmp_path):
    """Seed the load runs (odd IDs for measurements, even IDs for forecasts) and return a landing zone."""
    runs = [
        (
            run_id,
            "monitoring" if run_id % 2 else "forecast",
            START,
            START,
            "failed" if run_id == FAILED_RUN_ID else "success",
        )
        for run_id in range(1, 10)
    ]
    warehouse.load_runs.replace(table(spark, STORED_RUNS_SCHEMA, runs).coalesce(1))
    return LandingZone(spark, f"{tmp_path}/landing")


def deliver_to_landing(landing: LandingZone, table_name: str, *rows) -> None:
    landing.deliver(table_name, table(landing.spark, table_name, rows).coalesce(1))


def make_measurement_row(
    run_id: int, hour: float, value: float | None, loaded: float = 5, station: int = 1
) -> tuple:
    return run_id, at(loaded), station, 23, at(hour), value


def forecast(run_id: int, hour: float, value: float, loaded: float = 5) -> tuple:
    return run_id, at(loaded), 1, "pm2_5", at(hour), value


def crash_before_checkpoint_and_resume(job: StreamJob) -> None:
    """Crash after a batch is written but before its checkpoint commit, then rerun the job to replay the batch."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.run()
    job.store = original_store
    job.run()


def test_refresh_keeps_latest_record_regardless_of_arrival_order_and_is_idempotent(
    warehouse, landing
):
    job = IncrementalRefresh(warehouse, landing, lambda: at(5))
    unknown_station_row = make_measurement_row(3, 1, 2.0, station=99)
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(3, 0.5, None),
        unknown_station_row,
        make_measurement_row(FAILED_RUN_ID, 0, 7.0),
    )
    crash_before_checkpoint_and_resume(job)
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(3, 0.25, 4.0),
        make_measurement_row(1, 0.75, 5.0),
        make_measurement_row(1, 1, -0.25),
    )
    job.run()

    assert collect_sorted_rows(job.result(), "ts_hour", "value", "source_run_id") == [
        (at(0), None, 3),
        (at(1), 0.0, 1),
    ]
    assert collect_sorted_rows(
        warehouse.quarantined_facts.read(), "station_id", "reason"
    ) == [(99, "unknown_station")]
    assert collect_sorted_rows(warehouse.test_results.read(), "test_id") == [
        (test_id,) for test_id in range(1, 9)
    ]


def test_pair_accepts_revisions_until_lateness_threshold_then_is_finalized(
    warehouse, landing
):
    job = LiveComparison(warehouse, landing)

    def collect_pairs() -> list[tuple]:
        return collect_sorted_rows(job.result(), "measured_value", "forecast_value")

    deliver_to_landing(landing, "stg_measurements", make_measurement_row(1, 0.5, 1.0))
    job.run()
    assert collect_pairs() == []

    deliver_to_landing(
        landing,
        "stg_forecasts",
        forecast(2, 0, 3.0),
        forecast(4, 9000, 3.0, loaded=192.5),
    )
    job.run()
    assert collect_pairs() == [(1.0, 3.0)]

    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(3, 0.5, 2.0, loaded=192.5),
        make_measurement_row(5, 0.5, 8.0, loaded=192.51),
    )
    crash_before_checkpoint_and_resume(job)
    assert collect_pairs() == [(2.0, 3.0)]

    final_files = job.hours.read(["2025-10-20"]).inputFiles()
    deliver_to_landing(
        landing, "stg_measurements", make_measurement_row(7, 300, 1.0, loaded=300)
    )
    job.run()
    assert job.hours.read(["2025-10-20"]).inputFiles() == final_files
    assert collect_pairs() == [(2.0, 3.0)]


def test_duplicate_and_stale_rows_do_not_rewrite_pair_partitions(warehouse, landing):
    job = LiveComparison(warehouse, landing)
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(3, 0, None),
        make_measurement_row(3, 24, 1.0, loaded=25),
    )
    deliver_to_landing(
        landing, "stg_forecasts", forecast(2, 0, 3.0), forecast(2, 24, 3.0)
    )
    job.run()
    first_day_files = job.hours.read(["2025-10-20"]).inputFiles()
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(3, 0, None),
        make_measurement_row(1, 0, 9.0),
        make_measurement_row(5, 24, 2.0, loaded=26),
    )
    job.run()
    assert job.hours.read(["2025-10-20"]).inputFiles() == first_day_files
    assert collect_sorted_rows(job.result(), "ts_hour", "measured_value") == [
        (at(0), None),
        (at(24), 2.0),
    ]


@pytest.mark.parametrize("max_bytes", [None, 1])
def test_no_pair_is_lost_when_one_feed_lags(spark, warehouse, landing, max_bytes):
    deliver_to_landing(
        landing,
        "stg_measurements",
        *(make_measurement_row(1, hour, 1.0) for hour in range(5)),
    )
    for hour in range(5):
        deliver_to_landing(
            landing, "stg_forecasts", forecast(2, hour, 2.0, loaded=6 + hour)
        )
    deliver_to_landing(
        landing, "stg_measurements", make_measurement_row(3, 399, 1.0, loaded=400)
    )
    job = LiveComparison(warehouse, LandingZone(spark, landing.folder, max_bytes))
    job.run()
    assert collect_sorted_rows(job.result(), "ts_hour", "diff") == [
        (at(hour), 1.0) for hour in range(5)
    ]


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (IncrementalRefresh, "source_run_id", [2, 11]),
        (LiveComparison, "diff", [2.0]),
        (RunningMetrics, "bias", [2.0]),
        (HourlyRollup, "mean_value", [1.0]),
        (StationFreshness, "last_run_id", [11]),
    ],
)
def test_rows_stay_pending_until_run_finishes(
    spark, warehouse, landing, kind, column, expected
):
    def run_and_collect_values() -> list:
        job.run()
        return [
            value
            for (value,) in collect_sorted_rows(job.result(), column)
            if value is not None
        ]

    def record_run_status(run_id: int, status: str) -> None:
        warehouse.load_runs.append(
            table(
                spark, STORED_RUNS_SCHEMA, [(run_id, "monitoring", START, None, status)]
            )
        )

    warehouse.hourly_facts.replace(
        table(
            spark, warehouse.hourly_facts.schema, make_hourly_series([3.0], "forecast")
        )
    )
    record_run_status(11, "running")
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(11, 0, 1.0),
        make_measurement_row(13, 0, 7.0),
        make_measurement_row(15, 0, 8.0),
    )
    deliver_to_landing(landing, "stg_forecasts", forecast(2, 0, 3.0))
    job = kind(warehouse, landing)
    assert run_and_collect_values() == expected[:-1]
    record_run_status(11, "success")
    record_run_status(13, "failed")
    assert run_and_collect_values() == expected
    assert job.pending.partitions() == [15]


def test_ingest_deduplicates_payloads_and_quarantines_invalid_ones(warehouse, landing):
    job = PayloadIngest(warehouse, landing)
    valid_payload = make_measurement_response(1, 1, [("2025-10-20 03:00:00", 1)] * 2)
    malformed_payload = make_measurement_response(2, 1, "[", 200)
    deliver_to_landing(
        landing, "measurement_payloads", valid_payload, valid_payload, malformed_payload
    )
    crash_before_checkpoint_and_resume(job)
    deliver_to_landing(
        landing,
        "measurement_payloads",
        valid_payload,
        malformed_payload,
        make_measurement_response(3, 1, None, 503),
    )
    job.run()

    assert collect_sorted_rows(
        job.result(), "payload_id", "position", "measured_at"
    ) == [(1, 0, at(0)), (1, 1, at(0))]
    assert collect_sorted_rows(job.quarantine.read(), "payload_id", "reason") == [
        (2, "bad_shape"),
        (3, "http_error"),
    ]


def test_metrics_exclude_superseded_and_retracted_values(spark, warehouse, landing):
    forecasts = make_hourly_series([1.0, 1.0], "forecast") + make_hourly_series(
        [1.0], "forecast", station=2, first_hour=30
    )
    warehouse.hourly_facts.merge(
        table(spark, warehouse.hourly_facts.schema, forecasts),
        lambda existing_df, updates_df: updates_df,
    )
    job = RunningMetrics(warehouse, landing)
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(3, 0, 1e18),
        make_measurement_row(3, 1, 4.0),
        make_measurement_row(3, 30, 2.0, station=2),
    )
    job.run()
    assert job.result().count() == 2

    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(5, 0, -0.5),
        make_measurement_row(1, 1, 9.0),
        make_measurement_row(5, 30, None, station=2),
    )
    crash_before_checkpoint_and_resume(job)
    assert collect_sorted_rows(job.result()) == [(1, 23, 2, 2.0, -1.0)]


def test_rollup_deduplicates_reloaded_readings_across_batches(
    spark, warehouse, landing
):
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(3, 0.1, 4.0),
        make_measurement_row(3, 0.9, 6.0),
    )
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(1, 0.1, 50.0),
        make_measurement_row(1, 0.5, -0.1),
        make_measurement_row(5, 0.9, None, loaded=5000),
    )
    job = HourlyRollup(
        warehouse, LandingZone(spark, landing.folder, max_bytes_per_batch=1)
    )
    assert len(job.run().recentProgress) == 2
    assert collect_sorted_rows(job.result()) == [
        (1, 23, at(0), 3, 2, 2.0, 0.0, 4.0, None)
    ]


def test_freshness_check_fails_for_stations_with_missing_or_stale_data(
    warehouse, landing
):
    job = StationFreshness(warehouse, landing, lambda: at(10))
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(1, 4.5, None),
        make_measurement_row(FAILED_RUN_ID, 9, 1.0, station=2),
    )
    crash_before_checkpoint_and_resume(job)
    deliver_to_landing(
        landing,
        "stg_measurements",
        make_measurement_row(3, 1, 1.0),
        make_measurement_row(3, 9, 1.0, station=99),
    )
    job.run()
    assert collect_sorted_rows(job.status.read()) == [
        (1, at(4), 3, "passed"),
        (2, None, None, "failed"),
    ]
    assert (
        collect_sorted_rows(
            StationFreshness(warehouse, landing, lambda: at(11)).result(), "status"
        )
        == [("failed",)] * 2
    )


def test_late_row_merges_two_existing_episodes(warehouse, landing):
    def make_poor_air_row(hour: int, value: float = 60.0, indicator: int = 23) -> tuple:
        return make_hourly_series([value], indicator=indicator, first_hour=hour)[0]

    job = PoorAirEpisodes(warehouse, landing)
    deliver_to_landing(
        landing,
        "hourly_facts",
        make_poor_air_row(0),
        make_poor_air_row(20),
        make_poor_air_row(22),
        make_poor_air_row(28),
    )
    job.run()
    assert job.result().count() == 3

    deliver_to_landing(
        landing,
        "hourly_facts",
        make_poor_air_row(25),
        make_poor_air_row(28, 500.0, indicator=1),
    )
    crash_before_checkpoint_and_resume(job)
    assert collect_sorted_rows(job.result()) == [
        (1, at(0), at(0), 1, 4, 1),
        (1, at(20), at(28), 4, 6, 2),
    ]
