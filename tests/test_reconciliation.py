"""Tests for reconciling facts against their source and reporting late rows excluded by a stream."""

import pytest
from pyspark.sql import functions as F

from airskill.jobs.merge import replay_successful_runs
from airskill.operators.facts import measured_observations
from airskill.operators.reconciliation import reconcile, reconciliation_by_day
from airskill.plans.common import STAGING_TABLES, create_warehouse
from airskill.plans.reconciliation import reconcile_facts, unreconciled_facts
from airskill.schemas import DIMENSIONS, STORED_FACTS_SCHEMA
from airskill.sources.folders import TableUnavailableError
from airskill.sources.layers import read_fact_days
from airskill.sources.warehouse import Warehouse
from airskill.streaming.comparison import LiveComparison
from tests.building import START, at, make_hourly_series, table
from tests.comparing import collect_sorted_rows
from tests.test_live_jobs import record
from tests.test_streaming import (
    crash_before_checkpoint_and_resume,
    forecast,
    deliver_to_landing,
    make_measurement_row,
)


def test_reconcile_classifies_each_state(spark):
    def make_fact_row(
        hour: int,
        value: float | None,
        run_id: int | None,
        observed_hour: float | None = None,
    ) -> tuple:
        return (
            1,
            23,
            at(hour),
            "measured",
            value,
            run_id,
            observed_hour and at(observed_hour),
        )

    fact_rows = [
        make_fact_row(1, 9.0, 5),
        make_fact_row(2, 9.0, 3, 2.5),
        make_fact_row(3, None, 1),
        make_fact_row(4, 2.0, 3),
        make_fact_row(5, 4.0, None),
    ]
    source_rows = [
        make_measurement_row(1, 0, 7.0),
        *(
            make_measurement_row(3, hour, None if hour == 3 else 1.0)
            for hour in range(6)
        ),
    ]
    facts_df = table(spark, STORED_FACTS_SCHEMA, [*fact_rows, make_fact_row(6, 1.0, 1)])
    reconciled_df = reconcile(
        facts_df,
        measured_observations(table(spark, "stg_measurements", source_rows * 2)),
    )
    expected_states = [
        "missing",
        "superseded",
        "superseded",
        "current",
        "conflicting",
        "outdated",
    ]
    assert collect_sorted_rows(reconciled_df, "ts_hour", "state") == [
        (at(hour), state) for hour, state in enumerate(expected_states)
    ]
    assert collect_sorted_rows(reconciliation_by_day(reconciled_df)) == [
        (START.date(), "measured", 6, 1, 2, 1, 1, 1, 3, 3.0, False)
    ]


def test_only_quarantined_rows_remain_unreconciled_after_replay(spark, data_root):
    warehouse = create_warehouse(
        spark,
        f"{data_root}/sf0.001",
        "hourly_facts",
        "load_runs",
        *STAGING_TABLES,
        *DIMENSIONS,
    )
    rows_before = collect_sorted_rows(unreconciled_facts(spark, warehouse.root))
    replay_successful_runs(warehouse)
    assert (
        collect_sorted_rows(unreconciled_facts(spark, warehouse.root))
        == [row for row in rows_before if row[-1]]
        != rows_before
    )


def test_read_fact_days_prunes_other_partitions(spark, warehouse):
    warehouse.hourly_facts.replace(
        table(spark, STORED_FACTS_SCHEMA, make_hourly_series([1.0] * 72))
    )
    day_df = read_fact_days(spark, warehouse.root, ["2025-10-21"])
    assert collect_sorted_rows(day_df.agg(F.min("ts_hour"), F.max("ts_hour"))) == [
        (at(24), at(47))
    ]
    assert (
        "PartitionFilters: [isnotnull(day"
        in day_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reconcile_facts_raises_without_indicator_dimension(spark, tmp_path):
    (empty_warehouse := Warehouse(spark, f"{tmp_path}/empty")).create_missing()
    with pytest.raises(TableUnavailableError, match="dim_indicator"):
        reconcile_facts(spark, empty_warehouse.root)


def test_late_rows_are_stored_once_and_reported_after_run_succeeds(warehouse):
    record(warehouse, "success", 1, 2, 3, 4)
    record(warehouse, "failed", 5)
    job = LiveComparison(warehouse, lateness_hours=10)
    late_rows = (
        make_measurement_row(3, 0, 2.0, loaded=11),
        make_measurement_row(5, 2, 5.0, loaded=20),
        make_measurement_row(7, 3, 7.0, loaded=20),
    )
    deliver_to_landing(
        job.landing,
        "stg_measurements",
        make_measurement_row(1, 0, 1.0),
        make_measurement_row(3, 1, 4.0, loaded=11),
        *late_rows,
    )
    deliver_to_landing(
        job.landing,
        "stg_forecasts",
        forecast(2, 0, 3.0),
        forecast(2, 1, 3.0),
        forecast(4, 0, 3.0, loaded=11),
    )
    crash_before_checkpoint_and_resume(job)
    assert (
        collect_sorted_rows(job.result(), "ts_hour", "diff")
        == [(at(0), 2.0), (at(1), -1.0)]
        and job.late.read().count() == 4
    )

    expected = [(at(0), "forecast", "current"), (at(0), "measured", "outdated")]
    assert (
        collect_sorted_rows(job.late_hours(), "ts_hour", "observation_type", "state")
        == expected
    )
    record(warehouse, "success", 7)
    assert collect_sorted_rows(
        job.late_hours(), "ts_hour", "observation_type", "state"
    )[2:] == [(at(3), "measured", "missing")]
