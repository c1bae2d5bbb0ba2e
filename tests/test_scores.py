"""Check that metrics from weekly scores match a full recompute while reading facts only for changed weeks."""

from random import Random

import pytest

from airskill.jobs.drill import crash_after_renames
from airskill.jobs.mart import publish_mart
from airskill.jobs.scores import get_current_metrics, refresh_scores
from airskill.operators.series import build_pairs
from airskill.operators.verification import forecast_metrics
from airskill.sources.warehouse import Warehouse
from tests.building import make_hourly_series
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.test_fact_table import list_mart_paths, merge, corrupt_day_partitions, store
from tests.test_streaming import make_measurement_row

# Index of the week starting Monday 2025-10-20.
WEEK_INDEX = 2912


def compute_metrics_from_facts(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(
        forecast_metrics(build_pairs(warehouse.hourly_facts.read()))
    )


@pytest.fixture
def scored(warehouse):
    """Return a warehouse with three scored weeks: one series with a level shift and one with constant measurements."""
    rng, fact_rows = Random(0), []
    for hour in (-3, 165):
        for observation_type in ("measured", "forecast"):
            fact_rows += make_hourly_series(
                [hour + rng.uniform(3, 9) for _ in range(6)],
                observation_type,
                first_hour=hour,
            )
        fact_rows += make_hourly_series(
            [0.1] * 6, station=2, first_hour=hour
        ) + make_hourly_series(range(6), "forecast", 2, first_hour=hour)
    store(warehouse, fact_rows)
    assert refresh_scores(warehouse) == [WEEK_INDEX - 1, WEEK_INDEX, WEEK_INDEX + 1]
    return warehouse


def test_metrics_match_facts_before_and_after_rescoring_changed_week(scored):
    assert_same_rows(
        collect_sorted_rows(get_current_metrics(scored)),
        compute_metrics_from_facts(scored),
    )
    merge(
        scored,
        200,
        make_measurement_row(1, 168, None),
        make_measurement_row(1, 169, 40.0),
    )
    expected = compute_metrics_from_facts(scored)
    corrupt_day_partitions(scored, "2025-10-19", "2025-10-20", "2025-10-26")

    publish_mart(scored)
    assert_same_rows(
        collect_sorted_rows(scored.spark.table("fact_air_quality_metrics")), expected
    )
    assert refresh_scores(scored) == [WEEK_INDEX + 1]
    corrupt_day_partitions(scored, "2025-10-27")
    paths_before = list_mart_paths(scored)
    assert refresh_scores(scored) == [] and list_mart_paths(scored) == paths_before
    assert_same_rows(collect_sorted_rows(get_current_metrics(scored)), expected)


def test_week_with_no_remaining_pairs_is_dropped_from_scores(scored):
    merge(
        scored,
        200,
        *(
            make_measurement_row(1, hour, None, station=station_id)
            for hour in range(-3, 0)
            for station_id in (1, 2)
        )
    )
    assert refresh_scores(scored) == [
        WEEK_INDEX - 1
    ] and scored.weekly_scores.partitions() == [WEEK_INDEX, WEEK_INDEX + 1]
    assert_same_rows(
        collect_sorted_rows(get_current_metrics(scored)),
        compute_metrics_from_facts(scored),
    )


def test_metrics_are_not_stale_after_interrupted_merge_or_table_replacement(scored):
    assert crash_after_renames(
        1,
        scored.hourly_facts,
        lambda: merge(scored, 200, make_measurement_row(1, 0, 99.0)),
    )
    assert_same_rows(
        collect_sorted_rows(get_current_metrics(scored)),
        compute_metrics_from_facts(scored),
    )

    store(scored, make_hourly_series([1.0]) + make_hourly_series([3.0], "forecast"))
    for _ in range(2):
        assert collect_sorted_rows(get_current_metrics(scored)) == [
            (1, 23, 1, 2.0, 2.0, None)
        ]
        refresh_scores(scored)


def test_initial_load_is_scored_after_refresh_on_empty_facts(warehouse):
    assert refresh_scores(warehouse) == [] and get_current_metrics(warehouse).isEmpty()
    store(warehouse, make_hourly_series([1.0]) + make_hourly_series([3.0], "forecast"))
    assert (
        refresh_scores(warehouse)
        == refresh_scores(warehouse, recount=True)
        == [WEEK_INDEX]
    )
