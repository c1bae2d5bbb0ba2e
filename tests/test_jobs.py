"""Tests for job outputs, idempotency and crash recovery."""

import json
from dataclasses import replace

import pytest

from airskill.jobs.checks import record_quality_results, refresh_summaries
from airskill.jobs.compact import compact_staging
from airskill.jobs.load import MEASUREMENT_FEED, LoadFailedError, load_with_audit
from airskill.jobs.mart import publish_mart, write_mart
from airskill.jobs.merge import BatchRejection, merge_batches, replay_successful_runs
from airskill.jobs.providers import Recordings
from airskill.jobs.refresh import BacklogProgress, run_hourly_refresh, process_backlog
from airskill.jobs.seed import seed_indicators, seed_stations
from airskill.operators import quality
from airskill.sources.warehouse import Warehouse
from tests.building import (
    START,
    at,
    make_station_feature,
    make_forecast_response,
    make_measurement_response,
    make_hourly_series,
    make_station_page,
    table,
)
from tests.comparing import collect_sorted_rows

LOCAL_MIDNIGHT_UTC = "2025-10-20 03:00:00"


def responses(spark, *rows):
    return table(spark, "measurement_payloads", rows)


def make_recordings(spark, *rows) -> Recordings:
    pages = table(
        spark,
        "station_payloads",
        [
            (
                1,
                START,
                make_station_page(make_station_feature(1), make_station_feature(2)),
            )
        ],
    )
    catalog = table(
        spark, "indicator_payloads", [(1, START, '[{"id": 23, "name": "Fine dust"}]')]
    )
    return Recordings(
        pages, catalog, responses(spark, *rows), table(spark, "forecast_payloads")
    )


def test_only_selected_stations_are_seeded(spark, warehouse):
    pages = table(
        spark,
        "station_payloads",
        [
            (
                1,
                START,
                make_station_page(
                    *(
                        make_station_feature(station_id, "New")
                        for station_id in (1, 2, 3, 4)
                    )
                ),
            )
        ],
    )
    seed_stations(warehouse, pages, at(1), station_codes=["K2", "K3", "k4"])
    stored = collect_sorted_rows(
        warehouse.dim_station.read(), "station_id", "station_name", "updated_at"
    )
    assert stored == [(1, "Station 1", START), (2, "New", at(1)), (3, "New", at(1))]


def test_indicator_without_forecast_code_fails_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match=r"\[102\]"):
        seed_indicators(
            Warehouse(spark, str(tmp_path)),
            table(spark, "indicator_payloads"),
            START,
            [23, 102],
        )
    assert not list(tmp_path.iterdir())


def test_load_stages_valid_run_before_raising_and_is_idempotent(spark, warehouse):
    payloads = responses(
        spark,
        make_measurement_response(
            1, 1, [(LOCAL_MIDNIGHT_UTC, 1), (LOCAL_MIDNIGHT_UTC, 2)]
        ),
        make_measurement_response(2, 2, [(LOCAL_MIDNIGHT_UTC, 3)]),
        make_measurement_response(3, 2, [(LOCAL_MIDNIGHT_UTC, "n/a")]),
    )
    for _ in range(2):
        with pytest.raises(
            LoadFailedError, match="run 2: 1 of 2 .* payload 3 with bad_value"
        ):
            load_with_audit(warehouse, MEASUREMENT_FEED, payloads, at(9))
        assert collect_sorted_rows(warehouse.stg_measurements.read().drop("raw")) == [
            (1, at(9), 1, 23, at(0), 1.0)
        ]
        load_runs = collect_sorted_rows(
            warehouse.load_runs.read(), "run_id", "status", "rows_loaded"
        )
        assert load_runs == [(1, "success", 2), (2, "failed", None)]


@pytest.mark.parametrize("step", ["inspect", "parse"])
def test_load_marks_run_as_running_then_records_and_reraises_errors(
    spark, warehouse, step
):
    def failing_step(df):
        load_runs = warehouse.load_runs.read()
        assert collect_sorted_rows(
            load_runs, "status", "started_at", "finished_at"
        ) == [("running", at(9), None)]
        assert json.loads(load_runs.first().params)["indicator_id"] == {
            "min": 23,
            "max": 23,
        }
        raise OSError("disk full " * 100)

    payloads = responses(spark, make_measurement_response(1, 1, []))
    with pytest.raises(OSError, match="disk full"):
        load_with_audit(
            warehouse,
            replace(MEASUREMENT_FEED, **{step: failing_step}),
            payloads,
            at(9),
        )
    run = warehouse.load_runs.read().first()
    assert (run.status, len(run.error_message)) == ("failed", 500)
    assert warehouse.stg_measurements.read().isEmpty()


def test_rejected_batch_is_reported_without_blocking_other_feed(spark, warehouse):
    same_hour_readings = table(
        spark,
        "stg_measurements",
        [(1, START, 1, 23, at(hour), hour) for hour in (0.25, 0.5)],
    )
    unmapped = (2, START, 99, "dust", at(0), 1.0)
    forecasts = table(
        spark, "stg_forecasts", [(2, START, 1, "pm2_5", at(0), -0.25), unmapped]
    )
    rejections = merge_batches(warehouse, same_hour_readings, forecasts, strict=True)
    assert rejections == [BatchRejection("measured", 1, "hour_unique", 2)]
    assert collect_sorted_rows(
        warehouse.hourly_facts.read(), "observation_type", "value"
    ) == [("forecast", -0.25)]

    unknown_station_batch = table(
        spark,
        "stg_forecasts",
        [(4, START, station_id, "pm2_5", at(0), 8.0) for station_id in (1, 99)],
    )
    assert merge_batches(warehouse, same_hour_readings, unknown_station_batch) == [
        BatchRejection("forecast", 4, "station_known", 1)
    ]
    stored = collect_sorted_rows(
        warehouse.hourly_facts.read(), "observation_type", "value"
    )
    assert stored == [("forecast", -0.25), ("measured", 0.5)]


def test_replay_is_idempotent_for_facts_and_quarantine(spark, awkward_dir, tmp_path):
    tables = [
        "hourly_facts",
        "stg_measurements",
        "stg_forecasts",
        "load_runs",
        "dim_station",
        "dim_indicator",
    ]
    warehouse = Warehouse(spark, str(tmp_path)).take_over(awkward_dir, tables)
    snapshots = []
    for _ in range(2):
        replay_successful_runs(warehouse)
        snapshots.append(
            (
                collect_sorted_rows(warehouse.hourly_facts.read()),
                collect_sorted_rows(warehouse.quarantined_facts.read()),
            )
        )
    assert snapshots[0] == snapshots[1]
    reasons = {row[-1] for row in snapshots[0][1]}
    assert reasons == {
        "unknown_station",
        "unknown_indicator",
        "unknown_indicator,unknown_station",
    }


def test_backlog_resumes_after_interruption_at_each_step(spark, warehouse):
    recordings = Recordings(
        table(spark, "station_payloads"),
        table(spark, "indicator_payloads"),
        responses(
            spark,
            make_measurement_response(
                1, 1, [(LOCAL_MIDNIGHT_UTC, 1), ("2025-10-20 04:00:00", 2)]
            ),
            make_measurement_response(2, 3, "cut"),
            make_measurement_response(3, 4, [(LOCAL_MIDNIGHT_UTC, None)]),
        ),
        table(
            spark,
            "forecast_payloads",
            [make_forecast_response(1, 2, ["2025-10-20T00:00"], [], ozone=[9.0])],
        ),
    )
    progress_events = []

    def run_until(stop_at: BacklogProgress | None) -> None:
        def should_stop(progress: BacklogProgress) -> bool:
            progress_events.append(progress)
            return progress == stop_at

        assert (
            process_backlog(
                Warehouse(spark, warehouse.root), recordings, at(9), should_stop
            )
            == stop_at
        )

    for step in ("opened", "staged"):
        run_until(BacklogProgress(1, "monitoring", step))
        assert collect_sorted_rows(warehouse.load_runs.read(), "run_id", "status") == [
            (1, "running")
        ]
        assert warehouse.hourly_facts.read().isEmpty()
    run_until(BacklogProgress(1, "monitoring", "closed"))
    run_until(BacklogProgress(2, "forecast", "merged"))
    run_until(None)

    assert [
        progress.run_id for progress in progress_events if progress.step == "closed"
    ] == [1, 2, 3, 4]
    status_by_run = dict(
        collect_sorted_rows(warehouse.load_runs.read(), "run_id", "status")
    )
    assert status_by_run == {1: "success", 2: "success", 3: "failed", 4: "success"}
    assert warehouse.stg_measurements.read().count() == 3
    stored = collect_sorted_rows(
        warehouse.hourly_facts.read(), "source_run_id", "ts_hour", "value"
    )
    assert stored == [(1, at(1), 2.0), (2, at(0), 9.0), (4, at(0), None)]


def test_min_and_max_timestamps_are_merged(spark, tmp_path):
    boundary_response = make_measurement_response(
        1, 1, [("0001-01-01 00:00:00", 1), ("9999-12-31 23:59:59", 2)]
    )
    for _ in range(2):
        refresh = run_hourly_refresh(
            spark, str(tmp_path), at(9), make_recordings(spark, boundary_response)
        )
        assert (
            refresh.exit_code,
            collect_sorted_rows(refresh.warehouse.hourly_facts.read(), "value"),
        ) == (0, [(1.0,), (2.0,)])
    assert (
        collect_sorted_rows(refresh.warehouse.test_results.read(), "rows_checked")
        == [(1,)] * 2 + [(2,)] * 6
    )


def test_refresh_loads_selected_stations_and_reports_rejections(spark, tmp_path):
    payloads = [
        make_measurement_response(key, 1, [(LOCAL_MIDNIGHT_UTC, key)], station_id=key)
        for key in (1, 2, 99)
    ]
    selected = run_hourly_refresh(
        spark, str(tmp_path), at(9), make_recordings(spark, *payloads), ["K2"]
    )
    assert (
        selected.exit_code,
        collect_sorted_rows(selected.warehouse.hourly_facts.read(), "station_id"),
    ) == (0, [(2,)])

    rejected = run_hourly_refresh(
        spark, str(tmp_path), at(9), make_recordings(spark, *payloads)
    )
    assert (rejected.exit_code, rejected.rejections) == (
        1,
        [BatchRejection("measured", 1, "station_known", 1)],
    )
    assert collect_sorted_rows(
        rejected.warehouse.rejected_batches.read(), "run_id", "rule"
    ) == [(1, "station_known")]


def test_quality_checks_read_only_changed_days_and_match_full_recompute(
    spark, warehouse
):
    def assert_matches_full_recompute() -> None:
        tables = (
            warehouse.tables[name].read()
            for name in ("hourly_facts", "dim_station", "dim_indicator")
        )
        expected = [
            row
            for row in collect_sorted_rows(quality.check_imports(*tables, at(50)))
            if row[0] in quality.STANDARD_CHECKS
        ]
        assert (
            collect_sorted_rows(
                record_quality_results(warehouse, at(50)).drop("test_id", "run_at")
            )
            == expected
        )

    facts = (
        make_hourly_series([-1.0, None, 2.0] * 20)
        + make_hourly_series([1.0], indicator=6) * 2
    )
    warehouse.hourly_facts.replace(table(spark, warehouse.hourly_facts.schema, facts))
    assert refresh_summaries(warehouse) == ["2025-10-20", "2025-10-21", "2025-10-22"]
    revision = table(spark, "stg_measurements", [(1, START, 1, 23, at(24), 5.0)])
    merge_batches(warehouse, revision, table(spark, "stg_forecasts"))
    assert refresh_summaries(warehouse) == ["2025-10-21"]
    assert_matches_full_recompute()

    warehouse.dim_indicator.replace(
        warehouse.dim_indicator.read().filter("indicator_id <> 6")
    )
    assert refresh_summaries(warehouse) == []
    warehouse.hourly_facts.replace_partitions(None, ["2025-10-22"])
    assert_matches_full_recompute()


def test_compaction_retry_after_crash_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path
):
    def simulate_crash(*args):
        raise OSError("power cut")

    interrupted = Warehouse(spark, str(tmp_path)).take_over(
        awkward_dir, ["stg_measurements", "load_runs"]
    )
    original_rows, interrupted.stg_measurements.replace_partitions = (
        collect_sorted_rows(interrupted.stg_measurements.read()),
        simulate_crash,
    )
    with pytest.raises(OSError, match="power cut"):
        compact_staging(interrupted)
    restarted = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        compact_staging(restarted)
        archived = restarted.archived_measurements.read()
        assert (
            not archived.isEmpty()
            and collect_sorted_rows(archived.union(restarted.stg_measurements.read()))
            == original_rows
        )


def test_republishing_mart_replaces_views(spark, warehouse):
    for forecast in (3.0, 6.0):
        dimensions = warehouse.dim_station.read(), warehouse.dim_indicator.read()
        write_mart(
            warehouse,
            table(
                spark,
                "hourly_facts",
                make_hourly_series([1.0]) + make_hourly_series([forecast], "forecast"),
            ),
            *dimensions
        )
        assert len(publish_mart(warehouse)) == 9
        metrics = spark.sql(
            "SELECT mae FROM fact_air_quality_metrics WHERE station_id = :id", {"id": 1}
        )
        assert collect_sorted_rows(metrics) == [(forecast - 1,)]


def test_quality_results_are_appended_with_new_ids(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path)).take_over(awkward_dir, ["test_results"])
    before = collect_sorted_rows(warehouse.test_results.read().drop("occasion"))
    added = collect_sorted_rows(record_quality_results(warehouse, at(99)))
    assert (
        collect_sorted_rows(warehouse.test_results.read().drop("occasion"))
        == before + added
    )
    assert len({row[0] for row in before + added}) == len(before) + 4
    assert added[-1][3:6] == ("failed", 1, 1) and added[-1][6].endswith("puudub")
