"""Query tests with hand-calculated expected results. ``at(0)`` is 03:00 in Tallinn, and DST ends at ``at(145)``."""

from datetime import date, datetime

import pytest

from airskill.operators.series import Selection
from airskill.plans import (
    catalogs,
    feeds,
    index,
    quality,
    reports,
    sensors,
    staging,
    verification,
    warehouse,
)
from airskill.sources.warehouse import table_path
from tests.building import (
    START,
    at,
    make_station_feature,
    indicators,
    make_measurement_response,
    make_hourly_series,
    station,
    make_station_page,
    table,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a query against a temporary directory containing only the given tables."""

    def run_query(query, *args, **tables) -> list[tuple]:
        data_dir = str(tmp_path_factory.mktemp("example"))
        for name, rows in tables.items():
            table(spark, name, rows).coalesce(1).write.parquet(
                table_path(data_dir, name)
            )
        return collect_sorted_rows(query(spark, data_dir, *args))

    return run_query


def pairs(values_by_hour: dict[int, tuple], station_id: int = 1) -> list[tuple]:
    """Build fact rows for indicator 23 from a mapping of hour to (measured, forecast) values."""
    kinds = ("measured", "forecast")
    return [
        (station_id, 23, at(hour), *fact)
        for hour, values in values_by_hour.items()
        for fact in zip(kinds, values)
    ]


def test_hourly_error_groups_repeated_dst_hour_under_same_local_hour(answer):
    facts = pairs(
        {
            144: (1.0, 2.0),
            145: (4.0, 2.0),
            146: (1.0, 8.0),
            147: (None, 1.0),
            0: (0.0, 7.0),
        }
    )
    assert answer(verification.hourly_error, hourly_facts=facts) == [
        (1, 23, 3, 2.0, 3),
        (1, 23, 4, 7.0, 1),
    ]


def test_index_kpis(answer):
    ozone_only = make_hourly_series([130.0], indicator=6, first_hour=2)
    facts = (
        pairs({0: (4.0, 4.9), 1: (5.0, 15.0), 3: (None, 99.0)})
        + ozone_only
        + make_hourly_series([1.0], "forecast", station=2)
    )
    expected = [(1, 4, "Halb", 7 / 3, 2, 50.0), (2, None, None, None, 0, None)]
    assert_same_rows(answer(index.index_kpis, hourly_facts=facts), expected)


def test_index_series_keeps_both_occurrences_of_repeated_dst_hour(answer):
    facts = pairs(
        {
            140: (1.0, 1.0),
            144: (1.0, 1.0),
            145: (1.0, 5.0),
            165: (None, 15.0),
            166: (1.0, 1.0),
        }
    )
    dst_end_selection = Selection([1], [6], date(2025, 10, 26), date(2025, 10, 26))
    assert answer(
        index.index_series,
        dst_end_selection,
        hourly_facts=facts + pairs({144: (1.0,)}, 2),
        dim_station=[],
    ) == [
        (1, at(144), datetime(2025, 10, 26, 3), 1, 1, True),
        (1, at(145), datetime(2025, 10, 26, 3), 1, 2, False),
        (1, at(165), datetime(2025, 10, 26, 23), None, 3, None),
    ]


def test_quality_status_selects_latest_result_and_breaks_ties_by_highest_id(answer):
    history = [
        (9, at(0), "a", "passed"),
        (2, at(1), "a", "passed"),
        (3, at(1), "a", "failed", 5, 1),
    ]
    assert answer(
        quality.quality_status, test_results=[*history, (4, at(0), "A", "passed")]
    ) == [
        ("A", 4, at(0), "passed", "✓ läbitud", None, None, None, 1, False),
        ("a", 3, at(1), "failed", "✗ ei ole läbitud", 5, 1, None, 1, False),
    ]


def test_quality_incidents(answer):
    results = [
        (0, "failed", 2),
        (5, "failed", 7),
        (5, "passed", 0),
        (6, "failed", None),
    ]
    history = [
        (result_id, at(hour), "a", status, 9, n_failed)
        for result_id, (hour, status, n_failed) in enumerate(results)
    ]
    expected = [(0, "a", at(0), 2, 7, at(5)), (3, "a", at(6), 1, None, None)]
    assert answer(quality.quality_incidents, test_results=history) == expected


def test_station_last_hour_excludes_lagging_station(answer):
    latest_response = make_measurement_response(
        1, 1, [("2025-10-20 03:00:00", 1), ("2025-10-20 04:00:00", "n/a"), ("later", 3)]
    )
    lagging_response = make_measurement_response(
        2, 1, [("2025-10-20 03:00:00", 4)], station_id=2
    )
    tables = {
        "measurement_payloads": [latest_response, latest_response, lagging_response],
        "dim_station": [station(1)],
        "dim_indicator": [],
    }
    assert answer(feeds.station_last_hour, **tables) == [
        (
            1,
            1,
            1,
            "Station 1",
            "K1",
            "URBAN",
            23,
            None,
            None,
            None,
            None,
            None,
            datetime(2025, 10, 20, 4),
            2**40 + 1,
        )
    ]


def test_rolling_error_looks_back_23_hours(answer):
    facts = pairs({0: (1.0, 3.0), 23: (5.0, 1.0), 24: (0.0, 6.0), 48: (1.0, 0.0)})
    actual = [row[2:] for row in answer(verification.rolling_error, hourly_facts=facts)]
    assert actual == [
        (at(0), 1, 2.0, 2.0),
        (at(23), 2, 3.0, -1.0),
        (at(24), 2, 5.0, 1.0),
        (at(48), 1, 1.0, -1.0),
    ]


def test_calendar_trends_group_by_local_date(answer):
    facts = pairs({20: (1.0, 3.0), 21: (5.0, 1.0), 72: (0.0, 6.0)})
    assert_same_rows(
        [row[2:] for row in answer(verification.calendar_trends, hourly_facts=facts)],
        [
            ("day", date(2025, 10, 20), 1, 1.0, 3.0, 2.0, 2.0, None),
            ("day", date(2025, 10, 21), 1, 5.0, 1.0, 4.0, -4.0, 2.0),
            ("day", date(2025, 10, 23), 1, 0.0, 6.0, 6.0, 6.0, None),
            ("month", date(2025, 10, 1), 3, 2.0, 10 / 3, 4.0, 4 / 3, None),
            ("year", date(2025, 1, 1), 3, 2.0, 10 / 3, 4.0, 4 / 3, None),
        ],
    )


def test_time_shift_scan_detects_one_hour_forecast_lag(answer):
    facts = make_hourly_series([1.0, 3.0, 2.0]) + make_hourly_series(
        [1.0, 3.0, 2.0], "forecast", first_hour=1
    )
    expected = [
        (-1, 1, 1.0, None),
        (0, 2, 1.5, -1.0),
        (1, 3, 0.0, 1.0),
        (2, 2, 1.5, -1.0),
        (3, 1, 1.0, None),
    ]
    actual = answer(verification.time_shift_scan, hourly_facts=facts)
    assert_same_rows(actual, [(1, 23, *row, row[0] == 1) for row in expected])


def test_persistence_skill(answer):
    facts = pairs({0: (2.0,), 24: (6.0, 7.0), 25: (1.0, 9.0)}) + pairs(
        {0: (3.0,), 24: (3.0, 5.0)}, 2
    )
    expected = [(1, 23, 1, 1.0, 4.0, 0.75), (2, 23, 1, 2.0, 0.0, None)]
    assert answer(verification.persistence_skill, hourly_facts=facts) == expected


def test_grid_cell_metrics_average_stations_per_cell_before_scoring(answer):
    facts = (
        pairs({0: (1.0, 4.0), 1: (5.0, 2.0)})
        + pairs({0: (5.0, 4.0)}, 2)
        + pairs({0: (1.0, 1.0)}, 3)
    )
    stations = [station(1, 58.96, 24.04), station(2, 59.04, 23.96)]
    actual = answer(
        verification.grid_cell_metrics, hourly_facts=facts, dim_station=stations
    )
    assert actual == [(590, 240, 23, 2, 2, 2.0, -1.0, 2.0)]


def test_metrics_by_station_type(answer):
    facts = pairs({0: (1.0, 2.0), 1: (2.0, 9.0)}) + pairs({0: (3.0, 2.0)}, 2)
    stations = [station(1, station_type=" urban")]
    assert_same_rows(
        answer(
            verification.metrics_by_station_type,
            hourly_facts=facts,
            dim_station=stations,
        ),
        [
            (23, "type", "URBAN", 2, 1, 4.0, 4.0, 5.0, 1.0),
            (23, "type", "UNKNOWN", 1, 1, 1.0, -1.0, 1.0, None),
            (23, "network", "ALL", 3, 2, 3.0, 7 / 3, 17**0.5, 0.0),
        ],
    )


def test_fill_short_gaps_interpolates_at_most_three_hours(answer):
    facts = make_hourly_series([None, 0.0, None, None, None, 8.0]) + make_hourly_series(
        [1.0], first_hour=10
    )
    filled_rows = [
        (at(hour), 2.0 * (hour - 1), hour in (2, 3, 4)) for hour in range(1, 6)
    ]
    assert [row[2:] for row in answer(sensors.fill_short_gaps, hourly_facts=facts)] == [
        *filled_rows,
        (at(10), 1.0, False),
    ]


def test_station_catalog_changes(answer):
    snapshots = [
        (0, "Old"),
        (1, "Old"),
        (2, "Overruled"),
        (2, "New"),
        (3, None),
        (4, "Old"),
    ]
    pages = [
        (payload_id, at(hour), make_station_page(make_station_feature(1, name)))
        for payload_id, (hour, name) in enumerate(snapshots)
    ]
    versions = [
        (1, "Old", at(0), at(2)),
        (2, "New", at(2), at(4)),
        (3, "Old", at(4), None),
    ]
    expected = [
        (1, version, name, "K1", "URBAN", 59.0, 24.0, *validity)
        for version, name, *validity in versions
    ]
    assert answer(catalogs.station_catalog_changes, station_payloads=pages) == expected


def test_reading_revision_history(answer):
    runs = [
        (run_id, "monitoring", START, START, "failed" if run_id == 3 else "success")
        for run_id in range(1, 7)
    ]
    revised_rows = [
        (run_id, START, 1, 23, at(0), value)
        for run_id, value in ((1, 5.0), (2, 5.0), (3, 9.0), (4, None), (6, 5.0))
    ]
    unchanged_rows = [(run_id, START, 1, 23, at(1), 1.0) for run_id in (1, 2)]
    actual = answer(
        staging.reading_revision_history,
        stg_measurements=revised_rows + unchanged_rows,
        load_runs=runs,
    )
    assert [row[3:] for row in actual] == [
        (1, 5.0, 1, 4, 2),
        (2, None, 4, 6, 1),
        (3, 5.0, 6, None, 1),
    ]


def test_merge_dry_run(answer):
    incoming_rows = [
        (1, 0, -0.5),
        (1, 1, None),
        (1, 2, 3.0),
        (1, 3, None),
        (1, 9, None),
        (99, 0, 1.0),
    ]
    tables = {
        "hourly_facts": make_hourly_series([0.0, None, None, 4.0, 5.0])
        + make_hourly_series([1.0], "forecast"),
        "stg_measurements": [
            (4, START, station_id, 23, at(hour), value)
            for station_id, hour, value in incoming_rows
        ],
        "load_runs": [(4, "monitoring", START, START, "success")],
        "stg_forecasts": [],
    }
    assert answer(
        warehouse.merge_dry_run,
        **tables,
        dim_station=[station(1)],
        dim_indicator=indicators()
    ) == [
        ("forecast", None, False, 0, 0, 0, 0, 0, 0, 1),
        ("monitoring", 4, True, 6, 1, 2, 1, 1, 2, 1),
    ]


def test_station_report_scores_full_history_and_computes_index_from_all_pollutants(
    answer,
):
    # The only observed threshold is 6, which the forecast segment from 4 to 8 crosses.
    facts = pairs({-48: (6.0, 6.0), 0: (1.0, 4.0), 1: (1.0, 8.0)})
    facts += make_hourly_series([130.0], indicator=6) + pairs({0: (1.0, 1.0)}, 2)
    tables = {
        "hourly_facts": facts,
        "dim_station": [station(1), station(2)],
        "dim_indicator": indicators(),
    }
    (report_row,) = answer(
        reports.station_report,
        Selection(["K1"], [23], date(2025, 10, 20)),
        **tables,
        test_results=[]
    )
    scores = 10 / 3, 10 / 3, 0.0, "weak", "overestimates"
    assert_same_rows(
        [report_row],
        [(1, 23, "Station 1 (K1)", "pm2_5 (PM2_5)", 3, 2, *scores, 1, 2.5, 0.0, 3, 0)],
    )


def test_check_fact_imports_counts_violations_per_check(answer):
    rows = [
        *make_hourly_series([-1.0]) * 2,
        (None, 23, at(0), "measured", None),
        (1, 99, at(0), "Measured", 1.0),
    ]
    dimensions = {"dim_station": [station(1)], "dim_indicator": indicators()}
    actual = answer(
        quality.check_fact_imports,
        at(6),
        fact_imports=[(0, *row) for row in rows],
        **dimensions
    )
    assert {name: counts for name, _, *counts, _ in actual} == {
        "fact_no_negative_values": [3, 2],
        "fact_pk_unique": [4, 2],
        "fact_indicators_have_dim": [4, 1],
        "fact_measurements_recent": [1, 0],
        "fact_stations_have_dim": [4, 1],
        "fact_key_filled": [4, 1],
        "fact_type_allowed": [4, 1],
    }
