"""Test that merges avoid redundant scans and keep task sizes bounded. All readings are synthetic."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from airskill.jobs import merge
from airskill.operators import facts, relational
from airskill.schemas import STORED_FACTS_SCHEMA
from tests.building import at, make_hourly_series, station, table
from tests.comparing import collect_sorted_rows
from tests.test_fact_table import corrupt_day_partitions, store
from tests.test_streaming import make_measurement_row
from tests.test_task_sizes import max_rows_per_group


def with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.coalesce(1).mapInArrow(count_rows, df.schema), rows_read


def test_upsert_scans_observations_twice(spark, warehouse):
    readings = [
        make_measurement_row(3, 0, None),
        make_measurement_row(1, 0.5, 1.0),
        make_measurement_row(1, 30, 2.0),
        make_measurement_row(1, 30, 2.0),
    ]
    staged, rows_read = with_read_counter(table(spark, "stg_measurements", readings))
    merge.upsert_observations(warehouse, facts.measured_observations(staged))
    assert rows_read.value == 2 * len(readings)
    assert collect_sorted_rows(warehouse.hourly_facts.read(), "ts_hour", "value") == [
        (at(0), None),
        (at(30), 2.0),
    ]


@pytest.mark.parametrize("upsert", [facts.upsert_facts, facts.upsert_newer_facts])
def test_wrong_size_estimates_do_not_change_upsert_result_with_null_keys_and_duplicates(
    spark, upsert, capsys
):
    null_key_rows = [
        (None, 23, at(0), "measured", 1.0),
        (1, None, at(0), None, 2.0),
        (1, 23, None, "measured", None),
    ]
    stored = table(
        spark, STORED_FACTS_SCHEMA, (make_hourly_series([1.0] * 50) + null_key_rows) * 2
    )
    batch = table(
        spark,
        STORED_FACTS_SCHEMA,
        [
            (*row, 3, at(99))
            for row in make_hourly_series([None, 4.0] * 30, first_hour=20)
            + null_key_rows
        ]
        * 2,
    )
    sizes = facts.UpsertSizes({"2025-10-20": 2_000_000, "2025-10-22": 1}, [1])
    upsert(stored, batch, True, sizes).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    for incoming in (batch, batch.limit(0)):
        assert collect_sorted_rows(
            upsert(stored, incoming, True, sizes)
        ) == collect_sorted_rows(upsert(stored, incoming, True))


@pytest.fixture
def one_hot_series(spark, warehouse, monkeypatch):
    """Return one day of skewed readings: hourly for 499 stations, and over two tasks' worth for station 1."""
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 3000)
    warehouse.dim_station.replace(
        table(spark, "dim_station", map(station, range(1, 501)))
    )
    hourly = [
        make_measurement_row(1, hour, 1.0, station=station_id)
        for station_id in range(2, 501)
        for hour in range(24)
    ]
    return table(
        spark,
        "stg_measurements",
        hourly + [make_measurement_row(1, step / 300, 2.0) for step in range(7200)],
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the repartitioned DataFrame of each upsert, with the partition ID in the ``task`` column."""
    captured_dfs = []

    def capture_partitions(*args):
        partitioned_df, task = relational.in_known_ranges(*args)
        captured_dfs.append(partitioned_df.withColumn("task", spark_partition_id()))
        return partitioned_df, task

    monkeypatch.setattr(facts, "in_known_ranges", capture_partitions)
    return captured_dfs


def assert_only_hot_series_is_salted(partitioned_df):
    assert max_rows_per_group(partitioned_df, "task") < 1.5 * relational.ROWS_PER_TASK
    salted_stations = (
        partitioned_df.groupBy("station_id")
        .agg(count_distinct("task").alias("n"))
        .filter("n > 1")
    )
    assert collect_sorted_rows(salted_stations, "station_id") == [(1,)]


def test_upsert_salts_only_hot_series(warehouse, one_hot_series, shuffled):
    merge.upsert_observations(warehouse, facts.measured_observations(one_hot_series))
    assert_only_hot_series_is_salted(*shuffled)
    assert warehouse.hourly_facts.read().count() == 500 * 24


def test_merge_scans_batch_twice(spark, warehouse):
    readings = [
        make_measurement_row(1, 0, 1.0),
        make_measurement_row(1, 0.5, None),
        make_measurement_row(1, 30, 2.0),
        make_measurement_row(1, 30, 2.0),
    ]
    staged, rows_read = with_read_counter(table(spark, "stg_measurements", readings))
    null_station_forecasts = table(
        spark,
        "stg_forecasts",
        [(2, at(5), None, "pm2_5", at(hour), 1.0) for hour in (0, 0, 50)],
    )
    rejections = merge.merge_batches(warehouse, staged, null_station_forecasts)
    assert rows_read.value == 2 * len(readings)
    assert rejections == [
        merge.BatchRejection("forecast", 2, rule, 3)
        for rule in ("key_filled", "station_known")
    ]
    assert collect_sorted_rows(warehouse.hourly_facts.read(), "ts_hour", "value") == [
        (at(0), None),
        (at(30), 2.0),
    ]


def test_merge_salts_only_hot_series(spark, warehouse, one_hot_series, shuffled):
    merge.merge_batches(warehouse, one_hot_series, table(spark, "stg_forecasts"))
    assert_only_hot_series_is_salted(*shuffled)
    assert warehouse.hourly_facts.read().count() == 500 * 24


def test_merged_partition_row_count_is_cached_until_next_write(spark, warehouse):
    def merge_hours(*hours):
        staged = table(
            spark,
            "stg_measurements",
            [make_measurement_row(1, hour, 2.0, station=2) for hour in hours],
        )
        merge.merge_batches(warehouse, staged, table(spark, "stg_forecasts"))

    fact_table = warehouse.hourly_facts
    days = ["2025-10-20", "2025-10-21", "2025-10-22"]
    merge_hours(0, 50)
    store(warehouse, make_hourly_series([1.0] * 30))
    assert fact_table.sizes(days) == {"2025-10-20": 24, "2025-10-21": 6}

    merge_hours(0, 24)
    fact_table.append(
        table(spark, STORED_FACTS_SCHEMA, make_hourly_series([1.0], first_hour=40))
    )
    corrupt_day_partitions(warehouse, "2025-10-20")
    assert fact_table.sizes(days) == {"2025-10-20": 25, "2025-10-21": 8}
    assert fact_table.sizes([]) == {}
