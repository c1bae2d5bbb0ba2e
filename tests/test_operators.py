"""Operator tests covering hand-computed examples and parameters that the predefined queries leave at their defaults."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from airskill.operators import (
    constraints,
    corrections,
    facts,
    index,
    quality,
    relational,
    reports,
    segments,
    verification,
)
from airskill.operators.series import build_pairs, filter_local_dates
from tests.building import START, at, indicators, make_hourly_series, station, table
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_incomplete_pairs_are_listed_but_not_scored(spark):
    rows = make_hourly_series([2.0, 4.0, 6.0, None]) + make_hourly_series(
        [4.0, 3.0, 8.0, 5.0, 9.0], "forecast"
    )
    pairs = build_pairs(table(spark, "hourly_facts", rows))
    assert collect_sorted_rows(pairs, "ts_hour", "diff") == [
        (at(0), 2),
        (at(1), -1),
        (at(2), 2),
        (at(3), None),
    ]
    assert_same_rows(
        collect_sorted_rows(verification.forecast_metrics(pairs)),
        [(1, 23, 3, 5 / 3, 1.0, (4 / 7) ** 0.5)],
    )


def test_measured_and_forecast_indexes_can_use_different_pollutants(spark):
    rows = (
        make_hourly_series([1.0])
        + make_hourly_series([30.0], indicator=3)
        + make_hourly_series([None], indicator=1)
    )
    rows += make_hourly_series([70.0], "forecast", indicator=6)
    assert collect_sorted_rows(
        index.index_match(table(spark, "hourly_facts", rows))
    ) == [(1, at(0), 3, 2, False)]


def test_index_versions_are_configurable(spark):
    facts_df = table(
        spark,
        "hourly_facts",
        make_hourly_series([4.0, 6.0]) + make_hourly_series([4.0, 9.0], "forecast"),
    )
    versions = {"old": {23: [5]}, "new": {23: [3, 8]}}
    assert collect_sorted_rows(
        index.index_version_change(facts_df, versions, "old")
    ) == [
        ("new", 1, 2, 2.0, 2.5, 50.0, 1),
        ("old", 1, 2, 1.5, 1.5, 100.0, 0),
    ]
    with pytest.raises(ValueError, match="baseline"):
        index.index_version_change(facts_df, versions, "current")


def test_local_date_has_25_hours_when_dst_ends(spark):
    day = date(2025, 10, 26)
    filtered_hours = collect_sorted_rows(
        filter_local_dates(
            table(spark, "hourly_facts", make_hourly_series([1.0] * 200)), day, day
        ),
        "ts_hour",
    )
    assert filtered_hours == [(at(hour),) for hour in range(141, 166)]


def test_decreasing_series_crosses_higher_threshold_first(spark):
    points = segments.threshold_crossings(
        table(spark, "hourly_facts", make_hourly_series([20.0, 0.0, None, 5.0, 15.0]))
    )
    assert collect_sorted_rows(
        points.filter("point > 0"), "ts_hour", "point", "offset_seconds", "value"
    ) == [
        (at(0), 1, 900, 15 - 1e-9),
        (at(0), 2, 900, 15 + 1e-9),
        (at(0), 3, 2700, 5 - 1e-9),
        (at(0), 4, 2700, 5 + 1e-9),
    ]


def test_segments_by_breakpoints_and_by_observed_boundaries(spark):
    facts_df = table(
        spark,
        "hourly_facts",
        make_hourly_series([0.0, 20.0]) + make_hourly_series([None, 60.0], "forecast"),
    )
    columns = "piece", "start_seconds", "end_seconds", "segment_level"
    segments_df = segments.level_segments(build_pairs(facts_df))
    assert collect_sorted_rows(segments_df, *columns) == [
        (0, 0, 900, 1),
        (1, 900, 2700, 2),
        (2, 2700, 3600, 3),
    ]

    boundaries = segments.observed_boundaries(facts_df)
    assert collect_sorted_rows(boundaries) == [(23, [20.0, 60.0], 3, 2)]
    assert collect_sorted_rows(
        segments.level_segments(build_pairs(facts_df), boundaries), *columns
    ) == [(0, 0, 3600, 1)]


@pytest.mark.parametrize("decay", [1e-30, 0.5, 0.999])
def test_bias_estimate_matches_ewma_recurrence_across_blocks(spark, decay):
    errors = [float(hour * 37 % 101 - 40) for hour in range(2500)]
    facts_df = table(
        spark,
        "hourly_facts",
        make_hourly_series([0.0] * len(errors))
        + make_hourly_series(errors, "forecast"),
    )
    expected, estimate = [], 0.0
    for hour, error in enumerate(errors):
        expected.append((at(hour), estimate))
        estimate = decay * estimate + (1 - decay) * error
    corrected = corrections.adaptive_bias_correction(build_pairs(facts_df), decay)
    assert_same_rows(
        collect_sorted_rows(corrected, "ts_hour", "bias_estimate"), expected
    )


def test_station_series_accepts_code_or_id_with_optional_filters(spark):
    facts_df = table(
        spark,
        "hourly_facts",
        make_hourly_series([1.0, None])
        + make_hourly_series([2.0], "forecast")
        + make_hourly_series([3.0], station=2),
    )
    stations = table(spark, "dim_station", [station(1), station(2)])
    assert collect_sorted_rows(
        reports.station_series(facts_df, stations, "K1"), "position", "value"
    ) == [(1, 2.0), (2, 1.0)]
    assert collect_sorted_rows(
        reports.station_series(facts_df, stations, 2, 23, "measured"), "value"
    ) == [(3.0,)]
    assert reports.station_series(facts_df, stations, "k1").isEmpty()


def test_multiple_readings_per_hour_raise_unless_policy_is_latest(spark):
    status_by_run = {1: "success", 3: "success", 5: "failed"}
    runs = table(
        spark,
        "load_runs",
        [
            (run_id, "monitoring", START, None, status)
            for run_id, status in status_by_run.items()
        ],
    )
    readings = [
        (run_id, START, 1, 23, at(hour), run_id + hour)
        for run_id in status_by_run
        for hour in (0.25, 0.5)
    ]
    staged = table(spark, "stg_measurements", readings)
    assert collect_sorted_rows(
        facts.measured_facts(staged, runs, "latest"), "ts_hour", "value"
    ) == [(at(0), 3.5)]
    assert collect_sorted_rows(
        facts.measured_facts(staged.filter("value < 3.4"), runs), "ts_hour", "value"
    ) == [(at(0), 3.25)]
    with pytest.raises(PySparkException, match="several readings in one hour"):
        facts.measured_facts(staged, runs).count()


def test_quality_checks_count_failing_rows(spark):
    def collect_result(check_df):
        return collect_sorted_rows(check_df, "status", "rows_checked", "rows_failing")[
            0
        ]

    facts_df = table(
        spark,
        "hourly_facts",
        make_hourly_series([None, -0.75, 0.0])
        + make_hourly_series([3.0], indicator=99) * 3,
    )
    assert collect_result(quality.check_non_negative(facts_df)) == ("failed", 5, 1)
    assert collect_result(quality.check_unique_key(facts_df)) == ("failed", 6, 3)
    for df, expected in (
        (facts_df, ("failed", 6, 3)),
        (facts_df.distinct(), ("passed", 4, 0)),
    ):
        results = quality.run_standard_checks(
            quality.summarize_facts(df), table(spark, "dim_indicator"), at(8)
        )
        assert (
            collect_result(
                results.filter(results.test_name == quality.UNIQUE_KEY_CHECK)
            )
            == expected
        )
    assert collect_result(
        quality.check_references(facts_df, table(spark, "dim_indicator", indicators()))
    ) == ("failed", 6, 3)
    assert collect_result(quality.check_freshness(facts_df, at(8))) == ("passed", 1, 0)
    assert collect_result(quality.check_freshness(facts_df, at(8.001))) == (
        "failed",
        1,
        1,
    )


def test_each_constraint_type_detects_violations(spark):
    df = table(
        spark,
        "run int, kind string, n int",
        [(1, "a", 1), (1, "z", 1), (1, None, 2), (2, "a", 1)],
    )
    rules = [
        constraints.NotNull("filled", ["kind", "n"]),
        constraints.AllowedValues("allowed", "kind", ["a"]),
        constraints.UniqueKey("unique", ["n"]),
        constraints.ForeignKey(
            "known", ["n"], table(spark, "n int", [(1,), (1,), (None,)])
        ),
    ]
    results = constraints.check_constraints(df, rules, by=["run"])
    assert collect_sorted_rows(
        results.filter("status = 'failed'"),
        "run",
        "rule",
        "rows_checked",
        "rows_failing",
    ) == [
        (1, "allowed", 3, 1),
        (1, "filled", 3, 1),
        (1, "known", 3, 1),
        (1, "unique", 3, 2),
    ]
    assert results.count() == 8


def test_display_and_preview_sort_nulls_last(spark):
    df = table(spark, "n int", [(2,), (None,), (1,)])
    assert [row.n for row in relational.sort_for_display(df, ["n"]).collect()] == [
        1,
        2,
        None,
    ]
    assert [row.n for row in relational.preview(df, 2, ["n"]).collect()] == [1, 2]
