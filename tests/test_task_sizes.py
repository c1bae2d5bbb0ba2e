"""Tests that task count scales with row count, keeping task size bounded even when the input files are small."""

import re
from collections import Counter
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, spark_partition_id

from airskill.jobs import drill, fetch, load, merge
from airskill.operators import facts, imports, quantiles, relational, segments
from airskill.plans import get_all_queries
from airskill.sources.transports import RecordedTransport
from tests.awkward import write_tables
from tests.building import (
    at,
    make_forecast_response,
    indicators,
    make_measurement_response,
    make_hourly_series,
    station,
    table,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

ROWS_PER_TASK = 200
# Synthetic readings for 40 stations over 60 hours, each value repeated for eight hours.
FACT_ROWS = [
    row
    for station_id in range(1, 41)
    for kind, step in (("measured", 9.0), ("forecast", 7.5))
    for row in make_hourly_series(
        [station_id + hour // 8 * step for hour in range(60)], kind, station_id
    )
]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", ROWS_PER_TASK)


def max_rows_per_group(df, group_col) -> int:
    return max(Counter(df.select(group_col).collect()).values())


def run_with_max_task_count(spark, action):
    """Run ``action`` and return its result and the maximum task count across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def make_long_forecast_payloads(spark):
    timestamps = [at(-hour).strftime("%Y-%m-%dT%H:%M") for hour in range(300)]
    responses = [
        make_forecast_response(
            station_id, 7, timestamps, [1.5] * 300, station_id=station_id
        )
        for station_id in (1, 2)
    ]
    return table(spark, "forecast_payloads", responses)


def test_fetched_run_is_staged_in_bounded_tasks(spark, warehouse, small_tasks):
    transport = RecordedTransport(
        make_long_forecast_payloads(spark), load.FORECAST_FEED.request_columns
    )
    run = fetch.fetch_and_load(
        warehouse, load.FORECAST_FEED.source, at(12), transport, days=0
    )
    staged_df = warehouse.stg_forecasts.read()
    assert run.rows_offered == staged_df.count() == 3000
    assert max_rows_per_group(staged_df, input_file_name()) < 2 * ROWS_PER_TASK


def test_measurements_are_staged_in_bounded_tasks_keeping_first_response(
    spark, warehouse, small_tasks
):
    timestamps = [
        at(minute / 60).strftime("%Y-%m-%d %H:%M:%S") for minute in range(1500)
    ]
    responses = [
        make_measurement_response(
            response_id, 7, [(ts, response_id) for ts in timestamps]
        )
        for response_id in (2, 1)
    ]
    load.load_with_audit(
        warehouse,
        load.MEASUREMENT_FEED,
        table(spark, "measurement_payloads", responses),
        at(30),
    )
    staged_df = warehouse.stg_measurements.read()
    assert collect_sorted_rows(staged_df.groupBy("value").count()) == [(1.0, 1500)]
    assert collect_sorted_rows(warehouse.load_runs.read(), "status", "rows_loaded") == [
        ("success", 3000)
    ]
    assert max_rows_per_group(staged_df, input_file_name()) < ROWS_PER_TASK


def test_forecasts_are_staged_in_bounded_tasks(spark, warehouse, small_tasks):
    load.load_with_audit(
        warehouse, load.FORECAST_FEED, make_long_forecast_payloads(spark), at(12)
    )
    staged_df = warehouse.stg_forecasts.read()
    assert (
        staged_df.count() == 3000
        and max_rows_per_group(staged_df, input_file_name()) < 2 * ROWS_PER_TASK
    )


@pytest.fixture(scope="module")
def network_dir(spark, tmp_path_factory):
    tables = {
        "hourly_facts": FACT_ROWS,
        "dim_station": list(map(station, range(1, 41))),
        "dim_indicator": indicators(),
    }
    return write_tables(spark, str(tmp_path_factory.mktemp("network")), tables)


PAIRING_QUERIES = [
    "stuck_sensor_spells",
    "grid_cell_metrics",
    "level_segments",
    "forecast_metrics",
    "forecast_scorecard",
    "metrics_by_station_type",
    "screened_metrics",
    "worst_forecast_misses",
    "approx_error_quantiles",
    "rolling_error",
    "adaptive_bias_correction",
    "pollutant_series",
]


@pytest.mark.parametrize("name", PAIRING_QUERIES)
def test_pairing_task_count_scales_with_fact_row_count(
    spark, network_dir, monkeypatch, name
):
    def run_query():
        return collect_sorted_rows(get_all_queries()[name](spark, network_dir))

    expected = run_query()
    monkeypatch.setattr(relational, "ROWS_PER_TASK", ROWS_PER_TASK)
    actual, n_tasks = run_with_max_task_count(spark, run_query)
    assert expected and n_tasks >= len(FACT_ROWS) / ROWS_PER_TASK
    assert_same_rows(actual, expected)


def test_snapshots_are_compared_in_bounded_tasks(spark, small_tasks):
    before_df = table(spark, "hourly_facts", FACT_ROWS[1:])
    after_df = table(spark, "hourly_facts", FACT_ROWS)
    actual, n_tasks = run_with_max_task_count(
        spark,
        lambda: collect_sorted_rows(
            drill.compare_snapshots(before_df, after_df, after_df)
        ),
    )
    assert (
        actual == [(4799, 4800, 1, "after", 4800)]
        and n_tasks >= 3 * len(FACT_ROWS) / ROWS_PER_TASK
    )


def test_large_daily_partition_is_written_by_multiple_tasks(
    spark, warehouse, small_tasks
):
    warehouse.hourly_facts.replace(
        table(spark, warehouse.hourly_facts.schema, FACT_ROWS)
    )
    stored_df = warehouse.hourly_facts.read()
    assert (
        stored_df.count() == len(FACT_ROWS)
        and max_rows_per_group(stored_df, input_file_name()) < 2 * ROWS_PER_TASK
    )


def test_import_is_matched_to_facts_in_bounded_tasks_without_broadcast(
    spark, small_tasks, capsys
):
    incoming_df = table(spark, "hourly_facts", FACT_ROWS[:10])
    stored_df = table(spark, "hourly_facts", FACT_ROWS[4:])
    flagged_df = imports.with_is_stored(incoming_df, stored_df)
    actual, n_tasks = run_with_max_task_count(
        spark, lambda: collect_sorted_rows(flagged_df, "is_stored")
    )
    assert (
        actual == [(False,)] * 4 + [(True,)] * 6
        and n_tasks >= len(FACT_ROWS) / ROWS_PER_TASK
    )
    flagged_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_threshold_crossings_are_computed_in_bounded_tasks(spark, monkeypatch):
    facts_df = table(spark, "hourly_facts", FACT_ROWS)
    expected = collect_sorted_rows(segments.threshold_crossings(facts_df))
    monkeypatch.setattr(relational, "ROWS_PER_TASK", ROWS_PER_TASK)
    actual, n_tasks = run_with_max_task_count(
        spark, lambda: collect_sorted_rows(segments.threshold_crossings(facts_df))
    )
    assert (
        actual == expected
        and len(actual) > len(FACT_ROWS)
        and n_tasks >= len(FACT_ROWS) / ROWS_PER_TASK
    )


def test_upserted_partitions_are_written_without_second_shuffle(
    spark, warehouse, small_tasks, monkeypatch, capsys
):
    fact_table = warehouse.hourly_facts
    original_parquet = DataFrameWriter.parquet
    fact_table.replace(table(spark, fact_table.schema, FACT_ROWS[60:]))
    batch_df = table(spark, fact_table.schema, FACT_ROWS)

    def explain_and_write(writer, *args):
        writer._df.explain()
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    partitions = merge.upsert_partitions(
        warehouse,
        fact_table.partitions(),
        lambda stored_df: facts.upsert_facts(stored_df, batch_df, True),
    )
    assert set(re.findall(r"Exchange (\w+)", capsys.readouterr().out)) == {
        "rangepartitioning"
    }
    assert len(partitions) == 3 and fact_table.read().count() == len(FACT_ROWS)
    assert len(fact_table.read().inputFiles()) < 2 * len(
        FACT_ROWS
    ) / ROWS_PER_TASK + len(partitions)


def test_upsert_shuffles_once_without_map_side_aggregation_or_sort(
    spark, warehouse, small_tasks, capsys
):
    old_df, new_df = (
        table(
            spark, warehouse.hourly_facts.schema, [(*row, run_id) for row in FACT_ROWS]
        )
        for run_id in (1, 2)
    )
    upserted_df = facts.upsert_newer_facts(new_df, old_df)
    upserted_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)
    assert (
        collect_sorted_rows(upserted_df) == collect_sorted_rows(new_df)
        and max_rows_per_group(upserted_df, spark_partition_id()) < 2 * ROWS_PER_TASK
    )


def test_skewed_grid_cell_is_averaged_by_hour_in_bounded_tasks(
    spark, network_dir, small_tasks, capsys
):
    cell_metrics_df = get_all_queries()["grid_cell_metrics"](spark, network_dir)
    cell_metrics_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(cell_lat.*, (\d+)\)", capsys.readouterr().out
    )
    assert max(map(int, partition_counts)) >= len(FACT_ROWS) / 2 / ROWS_PER_TASK
    expected_mae = sum(hour // 8 * 1.5 for hour in range(60)) / 60
    assert_same_rows(
        collect_sorted_rows(cell_metrics_df),
        [(590, 240, 23, 40, 60, expected_mae, -expected_mae, 39.0)],
    )


def test_quartile_value_counts_are_computed_in_bounded_tasks(spark, small_tasks):
    measured_df = table(
        spark, "hourly_facts", [row for row in FACT_ROWS if "measured" in row]
    )
    actual, n_tasks = run_with_max_task_count(
        spark,
        lambda: collect_sorted_rows(
            quantiles.quartiles(measured_df, ["station_id"], "value")
        ),
    )
    assert actual == [
        (station_id, station_id + 9.0, station_id + 45.0) for station_id in range(1, 41)
    ]
    assert n_tasks >= len(FACT_ROWS) / 2 / ROWS_PER_TASK


@pytest.mark.parametrize("name", ["rolling_error", "fill_short_gaps"])
def test_hourly_windows_are_sorted_in_bounded_tasks(
    spark, network_dir, monkeypatch, name
):
    expected = collect_sorted_rows(get_all_queries()[name](spark, network_dir))
    monkeypatch.setattr(relational, "ROWS_PER_TASK", ROWS_PER_TASK)
    actual = collect_sorted_rows(
        get_all_queries()[name](spark, network_dir).withColumn(
            "task", spark_partition_id()
        )
    )
    assert (
        len(expected) == len(FACT_ROWS) / 2
        and max(Counter(row[-1] for row in actual).values()) < 3 * ROWS_PER_TASK
    )
    assert_same_rows([row[:-1] for row in actual], expected)


def test_observed_at_is_shuffled_as_offset_from_hour_without_precision_loss(
    spark, warehouse, capsys
):
    def make_fact(hour, value, observed_at):
        return 1, 23, at(hour), "measured", value, 7, observed_at

    schema = warehouse.hourly_facts.schema
    later_ts = at(0.5).replace(microsecond=1)
    stored_rows = [make_fact(0, 1.0, at(0.5)), make_fact(1, 2.0, None)]
    incoming_rows = [
        make_fact(0, 3.0, later_ts),
        make_fact(0, 4.0, at(0)),
        make_fact(2, 5.0, at(2)),
    ]
    upserted_df = facts.upsert_newer_facts(
        table(spark, schema, stored_rows), table(spark, schema, incoming_rows)
    )
    upserted_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "observed_at" not in pre_shuffle_plan
    assert collect_sorted_rows(upserted_df) == collect_sorted_rows(
        table(spark, schema, [incoming_rows[0], stored_rows[1], incoming_rows[2]])
    )
