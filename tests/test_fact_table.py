"""Test incremental writes in merges and imports, and partition pruning in quality checks and SQL queries."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airskill.jobs.checks import refresh_summaries
from airskill.jobs.compact import compact_small_files
from airskill.jobs.imports import import_facts
from airskill.jobs.mart import query_network_hours, publish_mart
from airskill.jobs.merge import upsert_observations, merge_batches
from airskill.operators.facts import measured_observations
from airskill.sources.warehouse import Warehouse
from tests.building import at, make_hourly_series, table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.test_streaming import make_measurement_row

HOURLY_VIEWS = {
    "fact_air_quality_observation": 48,
    "fact_pollutant_index": 48,
    "fact_air_quality_index": 48,
    "fact_air_quality_comparison": 24,
    "fact_index_match": 24,
}


def store(warehouse: Warehouse, facts: list[tuple]) -> None:
    warehouse.hourly_facts.replace(
        table(warehouse.spark, warehouse.hourly_facts.schema, facts)
    )


def merge(warehouse: Warehouse, as_of_hour: int, *measurements: tuple) -> None:
    batches = table(warehouse.spark, "stg_measurements", measurements), table(
        warehouse.spark, "stg_forecasts"
    )
    merge_batches(warehouse, *batches, as_of=at(as_of_hour))


def list_mart_paths(warehouse: Warehouse, pattern: str = "*") -> set[Path]:
    return set(Path(warehouse.root, "mart").rglob(pattern))


def corrupt_day_partitions(warehouse: Warehouse, *days: str) -> None:
    """Write an invalid Parquet file to each given day partition so that scanning it fails."""
    for day in days:
        Path(warehouse.hourly_facts.path, f"day={day}", "spoilt.parquet").write_text(
            "no Parquet"
        )


def test_merge_logs_change_counts_and_skips_unchanged_partitions(warehouse):
    existing_facts = [
        (0, 1.0, None),
        (1, None, 1),
        (2, 3.0, 1),
        (3, 4.0, 3),
        (4, 5.0, 1),
        (24, 6.0, 3),
        (72, 7.0, 1),
    ]
    store(
        warehouse,
        [
            (1, 23, at(hour), "measured", value, run_id)
            for hour, value, run_id in existing_facts
        ],
    )
    unchanged_paths = list_mart_paths(warehouse, "day=2025-10-21/*")
    incoming_values = {0: 1.0, 1: 2.0, 2: None, 3: 4.0, 5: None, 24.5: 6.0, 48: 8.0}
    merge(
        warehouse,
        99,
        *(
            make_measurement_row(3, hour, value)
            for hour, value in incoming_values.items()
        ),
    )
    expected_changes = [
        (1, at(99), date(2025, 10, 20), 1, 2, 1, 6),
        (1, at(99), date(2025, 10, 22), 1, 0, 0, 1),
    ]
    assert collect_sorted_rows(warehouse.fact_changes.read()) == expected_changes
    assert list_mart_paths(warehouse, "day=2025-10-21/*") == unchanged_paths


def test_duplicate_empty_and_rejected_batches_write_nothing(warehouse):
    merge(
        warehouse, 1, make_measurement_row(1, 0, 1.0), make_measurement_row(1, 30, None)
    )
    paths_before = list_mart_paths(warehouse)
    merge(
        warehouse, 2, make_measurement_row(1, 0, 1.0), make_measurement_row(1, 30, None)
    )
    merge(warehouse, 3)
    merge(
        warehouse,
        4,
        make_measurement_row(3, 0, 2.0),
        make_measurement_row(3, 0, 2.0, station=99),
    )
    assert list_mart_paths(warehouse) == paths_before


def test_repeated_merges_in_one_process_do_not_accumulate_stale_files(warehouse):
    for run_id in range(1, 5):
        merge(
            warehouse,
            run_id,
            make_measurement_row(run_id, 0, float(run_id)),
            make_measurement_row(run_id, 30, 1.0),
        )
        assert len(list_mart_paths(warehouse, "day=*/*.parquet")) == 2
    assert collect_sorted_rows(
        warehouse.storage().agg(F.sum("replaced_bytes"), F.sum("incoming_bytes"))
    ) == [(0, 0)]

    change_log = collect_sorted_rows(warehouse.fact_changes.read())
    compact_small_files(warehouse)
    assert (
        collect_sorted_rows(warehouse.fact_changes.read()) == change_log
        and len(warehouse.fact_changes.read().inputFiles()) == 1
    )
    assert [entry[0] for entry in change_log] == [1, 1, 2, 2, 3, 3, 4, 4]


def test_upsert_of_same_value_advances_observed_at_without_logging_change(
    spark, warehouse
):
    for hour, value in ((0.1, 1.0), (0.9, 1.0), (0.5, 2.0)):
        upsert_observations(
            warehouse,
            measured_observations(
                table(spark, "stg_measurements", [make_measurement_row(1, hour, value)])
            ),
        )
    assert collect_sorted_rows(
        warehouse.hourly_facts.read(), "value", "observed_at"
    ) == [(1.0, at(0.9))]
    assert warehouse.fact_changes.read().count() == 1


def test_refresh_summaries_lists_only_partitions_changed_since_last_refresh(
    warehouse, monkeypatch
):
    store(warehouse, make_hourly_series([1.0] * 96))
    assert len(refresh_summaries(warehouse)) == 4
    merge(warehouse, 1, make_measurement_row(1, 0, -3.0))
    merge(warehouse, 2, make_measurement_row(3, 50, -3.0))
    listed_partitions = []
    original_look = warehouse.hourly_facts._look
    monkeypatch.setattr(
        warehouse.hourly_facts,
        "_look",
        lambda partitions, callback: listed_partitions.extend(partitions)
        or original_look(partitions, callback),
    )
    assert (
        refresh_summaries(warehouse) == ["2025-10-20", "2025-10-22"]
        and refresh_summaries(warehouse) == []
    )
    assert listed_partitions == ["/day=2025-10-20", "/day=2025-10-22"]
    assert collect_sorted_rows(
        warehouse.fact_summaries.read().agg(F.sum("n_rows"), F.sum("n_negative"))
    ) == [(96, 2)]

    assert len(refresh_summaries(warehouse, recount=True)) == 4
    store(warehouse, make_hourly_series([1.0]))
    assert refresh_summaries(warehouse) == ["2025-10-20"]
    assert collect_sorted_rows(warehouse.fact_summaries.read(), "n_rows") == [(1,)]


def test_sql_filter_on_ts_hour_prunes_day_partitions(spark, warehouse):
    store(
        warehouse,
        make_hourly_series([1.0] * 72) + make_hourly_series([2.0] * 72, "forecast"),
    )
    corrupt_day_partitions(warehouse, "2025-10-20", "2025-10-22")
    publish_mart(warehouse)
    for view, n_rows in HOURLY_VIEWS.items():
        query = f"SELECT * FROM {view} WHERE ts_hour >= :since AND ts_hour < :until"
        one_day_df = spark.sql(query, {"since": at(24), "until": at(48)})
        assert len(one_day_df.collect()) == n_rows and "day" not in one_day_df.columns
    with pytest.raises(Exception, match="spoilt"):
        spark.table("fact_air_quality_metrics").collect()


def test_publish_mart_limits_metrics_to_date_range(spark, warehouse):
    store(
        warehouse,
        make_hourly_series([1.0] * 96)
        + make_hourly_series([float(hour) for hour in range(96)], "forecast"),
    )
    corrupt_day_partitions(warehouse, "2025-10-20", "2025-10-23")
    publish_mart(warehouse, date(2025, 10, 22), date(2025, 10, 22))
    assert collect_sorted_rows(
        spark.table("fact_air_quality_metrics"), "n_observations", "bias"
    ) == [(24, 55.5)]


def test_query_network_hours_separates_ambiguous_dst_hours_and_prunes_partitions(
    spark, warehouse
):
    # DST ends at hour 145, so the local day spans hours 141 through 165.
    pairs_by_hour = dict.fromkeys((0, 140, 166, 200), [(1, 1.0, 1.0)]) | {
        150: [(1, None, 1.0)]
    }
    pairs_by_hour |= {
        144: [(2, 5.0, 3.0), (1, 5.0, 9.0)],
        145: [(1, -1.0, 0.0), (99, 15.0, 4.0)],
    }
    facts = [
        (station_id, 23, at(hour), observation_type, value)
        for hour, stations in pairs_by_hour.items()
        for station_id, *values in stations
        for observation_type, value in zip(("measured", "forecast"), values)
    ]
    store(warehouse, facts)
    corrupt_day_partitions(warehouse, "2025-10-20", "2025-10-28")
    publish_mart(warehouse)
    expected = [
        (at(144), 23, "pm2_5", 2, 3.0, 1.0, None, 1, "Station 1", 5.0, 9.0, 2),
        (at(145), 23, "pm2_5", 2, 6.0, -5.0, 1.0, 99, None, 15.0, 4.0, 3),
    ]
    assert_same_rows(
        collect_sorted_rows(
            query_network_hours(spark, date(2025, 10, 26), date(2025, 10, 26))
        ),
        expected,
    )
    assert query_network_hours(spark, date(2025, 10, 23), date(2025, 10, 24)).isEmpty()


def test_import_reports_outcome_for_every_row_and_is_idempotent(spark, warehouse):
    store(
        warehouse,
        [(1, 23, at(0), "measured", None, 7), (1, 23, at(50), "measured", 1.0, 7)],
    )
    cases = [
        ((None, 99, at(0), "x", None), "null_key", None),
        ((99, 23, at(0.5), "measured ", 1.0), "bad_type", None),
        ((99, 99, at(0), "measured", 1.0), "unknown_station", None),
        ((1, 99, at(0), "measured", 1.0), "unknown_indicator", None),
        ((1, 23, at(0.5), "measured", 4.0), "already_stored", None),
        ((1, 23, at(50), "measured", 4.0), "already_stored", 1.0),
        ((1, 23, at(1.9), "measured", -0.5), "added", 0.0),
        ((1, 23, at(1.1), "measured", 5.0), "repeated", 0.0),
        ((1, 23, at(1), "forecast", -0.5), "added", -0.5),
    ]
    rows = [(row_id, *row) for row_id, (row, _, _) in enumerate(cases)]
    imports_df = table(spark, "fact_imports", rows)
    assert collect_sorted_rows(import_facts(warehouse, imports_df)) == [
        (row_id, *case[1:]) for row_id, case in enumerate(cases)
    ]
    assert collect_sorted_rows(warehouse.hourly_facts.read(), "source_run_id") == [
        (None,),
        (None,),
        (7,),
        (7,),
    ]
    assert collect_sorted_rows(warehouse.fact_changes.read(), "day", "n_added") == [
        (date(2025, 10, 20), 2)
    ]

    paths_before = list_mart_paths(warehouse)
    rerun_rows = collect_sorted_rows(import_facts(warehouse, imports_df))
    assert [row[1:] for row in rerun_rows[4:]] == [
        ("already_stored", value) for *_, value in cases[4:]
    ]
    assert list_mart_paths(warehouse) == paths_before
    assert collect_sorted_rows(warehouse.quarantined_imports.read()) == [
        (*row, case[1]) for row, case in zip(rows, cases[:4])
    ]
