"""Tests for jobs that run after an interrupted write or before a table's first write."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from airskill.jobs.checks import record_quality_results, refresh_summaries
from airskill.jobs.drill import (
    FACT_CRASH_RENAMES,
    DEFAULT_CRASH_RENAMES,
    compare_snapshots,
    crash_after_renames,
)
from airskill.jobs.fetch import fetch_and_load
from airskill.jobs.load import FORECAST_FEED, MEASUREMENT_FEED, load_with_audit
from airskill.jobs.merge import Staging, merge_batches, merge_latest_runs
from airskill.plans import streams_sql, warehouse_sql
from airskill.plans.common import REFRESH_TIME, STAGING_TABLES
from airskill.schemas import DIMENSIONS, STORED_RUNS_SCHEMA
from airskill.sources.folders import TableUnavailableError
from airskill.sources.layers import read_layer, read_tables
from airskill.sources.tables import Table
from airskill.sources.transports import RecordedTransport
from airskill.sources.warehouse import Warehouse
from airskill.streaming.base import LandingZone
from airskill.streaming.comparison import LiveComparison
from airskill.streaming.refresh import IncrementalRefresh
from airskill.streaming.summaries import StationFreshness
from tests.building import (
    START,
    at,
    indicators,
    make_measurement_response,
    make_hourly_series,
    station,
    table,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.test_streaming import forecast, deliver_to_landing, make_measurement_row


@pytest.fixture
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def stocked(spark, small_dir, tmp_path):
    return Warehouse(spark, str(tmp_path)).take_over(
        small_dir, ["hourly_facts", "load_runs", *DIMENSIONS]
    )


def interrupt_rewrite(stored: Table) -> None:
    assert (
        crash_after_renames(
            DEFAULT_CRASH_RENAMES, stored, partial(stored.rewrite, lambda df: df)
        )
        and not stored.exists()
    )


def append_finished_runs(warehouse: Warehouse) -> None:
    runs = [
        (1, "monitoring", START, START, "success"),
        (2, "forecast", START, START, "success"),
    ]
    warehouse.load_runs.append(table(warehouse.spark, STORED_RUNS_SCHEMA, runs))


@pytest.mark.parametrize("kind", [LiveComparison, IncrementalRefresh])
def test_stream_result_is_complete_after_interrupted_seeds(
    spark, stocked, small_dir, kind
):
    for table_name in DIMENSIONS:
        interrupt_rewrite(stocked.tables[table_name])
    job = kind(Warehouse(spark, stocked.root))
    for table_name in STAGING_TABLES:
        job.landing.deliver(table_name, read_layer(spark, small_dir, table_name))
    job.run()
    assert_matches_sql(
        job.result(), getattr(streams_sql, f"STREAM_{kind.name.upper()}"), small_dir
    )


def test_load_fetches_all_active_stations_after_interrupted_seed(
    spark, stocked, small_dir
):
    n_active = stocked.dim_station.read().filter("is_active").count()
    interrupt_rewrite(stocked.dim_station)
    transport = RecordedTransport(
        read_layer(spark, small_dir, "measurement_payloads"),
        MEASUREMENT_FEED.request_columns,
    )
    run = fetch_and_load(
        Warehouse(spark, stocked.root), "monitoring", REFRESH_TIME, transport, days=0
    )
    assert run.n_responses == 5 * n_active > 0


def test_read_after_interrupted_merge_returns_all_facts_without_modifying_files(
    spark, stocked, small_dir
):
    staging = Staging(*read_tables(spark, small_dir, *STAGING_TABLES, "load_runs"))
    assert crash_after_renames(
        FACT_CRASH_RENAMES,
        stocked.hourly_facts,
        lambda: merge_latest_runs(stocked, staging=staging),
    )
    facts_df = read_layer(spark, stocked.root, "hourly_facts", required=True)
    assert (
        spark.read.parquet(stocked.hourly_facts.path).count()
        < read_layer(spark, small_dir, "hourly_facts").count()
    )
    assert_matches_sql(facts_df, warehouse_sql.MERGE_FACTS, small_dir)
    assert collect_sorted_rows(
        stocked.storage().filter("needs_recovery"), "table_name"
    ) == [("hourly_facts",)]


def test_recovery_includes_stream_tables_and_is_idempotent(spark, warehouse):
    job = StationFreshness(warehouse)
    job.seen.replace(table(spark, job.seen.schema, [(1, at(0), 3)]))
    append_finished_runs(warehouse)
    interrupted_tables = job.seen, warehouse.load_runs, warehouse.dim_station
    rows_before = [collect_sorted_rows(target.read()) for target in interrupted_tables]
    for target in interrupted_tables:
        interrupt_rewrite(target)
    for expected in (["load_runs", "dim_station", "station_freshness/seen"], []):
        assert Warehouse(spark, warehouse.root).recover() == expected
        assert [
            collect_sorted_rows(target.read())
            for target in interrupted_tables
            if target.exists()
        ] == rows_before


@pytest.mark.parametrize("renames", range(1, 6))
def test_facts_change_log_and_checks_are_consistent_at_any_merge_crash_point(
    spark, warehouse, renames
):
    warehouse.hourly_facts.replace(
        table(spark, warehouse.hourly_facts.schema, make_hourly_series([1.0]))
    )
    refresh_summaries(warehouse)
    two_day_rows = [make_measurement_row(1, 0, -5.0), make_measurement_row(1, 24, 2.0)]
    batches = table(spark, "stg_measurements", two_day_rows), table(
        spark, "stg_forecasts"
    )
    assert crash_after_renames(
        renames, warehouse.hourly_facts, lambda: merge_batches(warehouse, *batches)
    )

    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(
        record_quality_results(reopened_warehouse, at(25)),
        "test_id",
        "rows_checked",
        "rows_failing",
    )[0] == (1, 2, 1)
    merge_batches(reopened_warehouse, *batches)
    assert collect_sorted_rows(
        reopened_warehouse.fact_changes.read(), "change_id", "n_added", "n_revised"
    ) == [(1, 0, 1), (1, 1, 0)]


@pytest.mark.parametrize(
    ("kind", "n_rows"), [(LiveComparison, 1), (IncrementalRefresh, 2)]
)
def test_stream_makes_no_progress_until_dimensions_are_seeded(
    spark, tmp_path, kind, n_rows
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_missing()
    append_finished_runs(warehouse)
    job = kind(warehouse)
    deliver_to_landing(job.landing, "stg_measurements", make_measurement_row(1, 0, 1.0))
    deliver_to_landing(job.landing, "stg_forecasts", forecast(2, 0, 3.0))
    with pytest.raises(TableUnavailableError, match="dim_indicator yet"):
        job.run()

    warehouse.dim_station.replace(table(spark, "dim_station", [station(1)]))
    warehouse.dim_indicator.replace(table(spark, "dim_indicator", indicators()))
    job.run()
    assert job.result().count() == n_rows


def test_each_batch_reloads_dimension_and_fails_without_progress_if_missing(
    spark, warehouse, tmp_path
):
    append_finished_runs(warehouse)
    job = LiveComparison(warehouse, LandingZone(spark, f"{tmp_path}/landing", 1))
    dimension = warehouse.dim_indicator
    deliver_to_landing(
        job.landing,
        "stg_measurements",
        *(make_measurement_row(1, hour, 1.0) for hour in range(3)),
    )
    for hour in range(3):
        deliver_to_landing(job.landing, "stg_forecasts", forecast(2, hour, 3.0))
    faults = [
        partial(interrupt_rewrite, dimension),
        partial(setattr, dimension, "path", f"{tmp_path}/unmounted"),
    ]
    original_store = job.store

    def store_and_inject_fault(batch_df, batch_id):
        original_store(batch_df, batch_id)
        faults[batch_id]()

    job.store = store_and_inject_fault
    with pytest.raises(StreamingQueryException, match="no dim_indicator"):
        job.run()
    assert job.result().count() == 2

    restarted_job = LiveComparison(Warehouse(spark, warehouse.root), job.landing)
    restarted_job.run()
    assert collect_sorted_rows(restarted_job.result(), "ts_hour", "diff") == [
        (at(hour), 2.0) for hour in range(3)
    ]


def test_no_run_is_started_for_missing_dimension_or_invalid_payload_table(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_missing()
    null_run_df = table(
        spark, "measurement_payloads", [make_measurement_response(1, None, [])]
    )
    transport = RecordedTransport(null_run_df, MEASUREMENT_FEED.request_columns)
    with pytest.raises(TableUnavailableError, match="no dim_station"):
        fetch_and_load(warehouse, "monitoring", at(5), transport)
    for feed, expected_error in (
        (FORECAST_FEED, "start_date"),
        (MEASUREMENT_FEED, "no run"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            load_with_audit(warehouse, feed, null_run_df, at(5))
    assert not warehouse.load_runs.is_written()

    warehouse.dim_station.replace(table(spark, "dim_station"))
    assert fetch_and_load(warehouse, "monitoring", at(5), transport).exit_code == 0


def test_unwritten_table_reads_as_empty_unless_required(spark, warehouse):
    assert read_layer(spark, warehouse.root, "hourly_facts").isEmpty()
    with pytest.raises(TableUnavailableError, match="no hourly_facts"):
        read_layer(spark, warehouse.root, "hourly_facts", required=True)


def test_compare_snapshots_detects_mixed_state(spark):
    def make_snapshot(*values: float | None):
        return table(spark, "value double", zip(values))

    before_df = make_snapshot(None, 1.0)
    after_df = make_snapshot(None, 2.0, 3.0)
    for observed_df, expected_state in (
        (before_df, "before"),
        (after_df, "after"),
        (make_snapshot(None, 2.0), "mixed"),
        (make_snapshot(), "mixed"),
    ):
        assert collect_sorted_rows(
            compare_snapshots(before_df, after_df, observed_df)
        ) == [(2, 3, 2, expected_state, observed_df.count())]
