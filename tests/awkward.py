"""A small synthetic station network covering every edge case the schemas allow, including malformed payloads."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from airskill.domain import BREAKPOINTS, FORECAST_CODES
from airskill.operators.sequences import BLOCK_HOURS
from airskill.schemas import TABLE_SCHEMAS
from airskill.sources.warehouse import table_path
from tests.building import (
    START,
    at,
    make_station_feature,
    make_forecast_response,
    indicators,
    make_measurement_response,
    make_hourly_series,
    station,
    make_station_page,
    table,
)

TRICKY_TEXT = ' "Õ", \\ \\" \r\n\t<p>&ouml;\n\r #null \N{FOG} \\'

# Offset in hours from START to the beginning of a series block.
BLOCK_BOUNDARY_HOUR = (
    -int((START - datetime(1970, 1, 1, tzinfo=UTC)) / timedelta(hours=1)) % BLOCK_HOURS
    - 7 * BLOCK_HOURS
)


def _station_rows() -> list[tuple]:
    town = [
        station(i, 59.0 + 0.03 * (i % 4), 24.0, " urban " if i % 2 else "INDUSTRY")
        for i in range(1, 9)
    ]
    date_line = [
        station(20, 0.0, 179.99, None),
        station(21, 0.0, -179.99, " "),
        station(22, 0.01, 180.0, "all"),
    ]
    pole = [
        station(30, 89.99, 0.0, "Küla"),
        station(31, 89.99, 180.0),
        station(32, 90.0, 45.0),
    ]
    same_name_and_code = [
        (12, "Ähe", "K12", "URBAN", 59.0, 24.0, False, START),
        (13, "Ähe", "K12", None, -33.05, -70.05, True, START),
    ]
    return [
        *town,
        *date_line,
        *pole,
        *same_name_and_code,
        (14, "\N{FOG}", None, "URBAN", 10.0, 10.0, True, START),
    ]


def _fact_rows(rng: random.Random) -> list[tuple]:
    def random_values(indicator: int, n: int) -> list:
        edge_values = [
            None,
            -0.25,
            0.0,
            *map(float, BREAKPOINTS.get(indicator, [1])[:3]),
        ]
        return [
            (
                rng.choice(edge_values)
                if rng.random() < 0.2
                else round(rng.lognormvariate(2.5, 1), 1)
            )
            for _ in range(n)
        ]

    rows = []
    for station_id in (*range(1, 9), 13, 20, 21, 22, 99):
        for indicator in BREAKPOINTS if station_id < 3 else (23, 777):
            for observation_type in ("measured", "forecast"):
                rows += make_hourly_series(
                    random_values(indicator, 110),
                    observation_type,
                    station_id,
                    indicator,
                    first_hour=60,
                )
    for observation_type in ("measured", "forecast"):
        for block in (-2, 0, 1, 2, 5):
            rows += make_hourly_series(
                random_values(23, 80),
                observation_type,
                12,
                23,
                BLOCK_BOUNDARY_HOUR + block * BLOCK_HOURS - 40,
            )
        rows += make_hourly_series(
            random_values(23, 60), observation_type, 12, 23, first_hour=-489_180
        )
    rows = [row for row in rows if rng.random() < 0.9]

    flatline_across_blocks = [1.0, *[7.1] * (BLOCK_HOURS + 6), 2.0]
    rows += make_hourly_series(
        flatline_across_blocks, "measured", 12, 3, BLOCK_BOUNDARY_HOUR - 4
    )
    rows += make_hourly_series(
        random_values(3, 30), "forecast", 12, 3, BLOCK_BOUNDARY_HOUR - 15
    )
    rows += make_hourly_series(
        [0.0, -0.0, 0.0, 0.0, -0.0, 0.0, None, *[0.0] * 5],
        "measured",
        12,
        6,
        BLOCK_BOUNDARY_HOUR - 3,
    )
    rows += make_hourly_series(
        [None, 500.0, *[None] * (BLOCK_HOURS + 9), 300.0, None],
        "measured",
        12,
        1,
        BLOCK_BOUNDARY_HOUR - 5,
    )
    rows += make_hourly_series(
        [300.0, 1.0, 1.0, 300.0, 1.0, 1.0, 1.0, 300.0],
        "measured",
        5,
        21,
        BLOCK_BOUNDARY_HOUR - 2,
    )
    rows += make_hourly_series([0.1] * 60, "measured", 3, 1) + make_hourly_series(
        [0.3] * 60, "forecast", 3, 1
    )
    rows += make_hourly_series([None] * 3, "measured", 4, 1) + make_hourly_series(
        [4.0], "forecast", 4, 1
    )
    rows += (
        make_hourly_series([2.0], "measured", 5, 1)
        + make_hourly_series([2.5], "forecast", 5, 1)
        + make_hourly_series([9.0], "forecast", 30, 6)
    )
    return [(*row, rng.choice([None, 1, 3, 6, 900])) for row in rows]


def _run_rows() -> list[tuple]:
    statuses = dict.fromkeys([1, 2, 3, 5, 6], "success") | {
        4: "failed",
        7: "running",
        101: "failed",
    }
    runs = [
        (
            i,
            "monitoring" if i % 2 else "forecast",
            at(i),
            None,
            statuses[i],
            5,
            None,
            "old",
        )
        for i in statuses
    ]
    return [
        *runs,
        (103, "monitoring", START, START, "success"),
        (50, "pollen", START, START, "failed"),
    ]


def _staging_rows(
    rng: random.Random, load_hour_by_run: dict[int, float], indicator_keys: list
) -> list[tuple]:
    """Build staging rows, some exactly at the lateness bound or years ahead. Runs 3 and 6 include an unknown station."""
    hours = [47.9, 48, 48.5, 49, 100, 100.25, 100.5, 101, 143.99, 144, 245, 250, 30_000]
    return [
        (
            run_id,
            at(load_hour),
            station_id,
            indicator_key,
            at(hour),
            rng.choice([None, -0.5, -0.6, -0.0, 0.0, 3.0, 3.0, 80.5]),
        )
        for run_id, load_hour in load_hour_by_run.items()
        for station_id in (1, 2, 12, *([99] if run_id in (3, 6) else []))
        for indicator_key in indicator_keys
        if run_id != 5 or indicator_key != 777
        for hour in (hours if station_id != 2 else hours[:8])
        if rng.random() < 0.8
    ]


def _measurement_payloads() -> list[tuple]:
    noon = "2025-10-30 12:00:00"
    dst_readings = [
        (f"2025-{day} 0{hour}:30:00", hour)
        for day in ("03-30", "10-26")
        for hour in (2, 3, 4)
    ]
    valid = [
        make_measurement_response(
            1,
            101,
            [(noon, "1.5"), (noon, 2), ("2025-10-30 12:20:00", None), *dst_readings],
        ),
        make_measurement_response(2, 101, [(noon, 9), ("2025-10-23 03:00:00", -0.3)]),
        make_measurement_response(3, 101, " [ ] ", station_id=2),
        make_measurement_response(
            4,
            102,
            '[{"measured":"2025-10-23 04:00:00","note":{"a":["]"]}}]',
            station_id=40,
        ),
        make_measurement_response(5, 104, [(noon, 1)], station_id=98),
        make_measurement_response(
            6, 105, [("2025-10-23 03:00:00", None), ("2025-10-30 12:20:00", "1e2")]
        ),
    ]
    invalid_bodies = [
        *(
            None,
            "",
            "null",
            "7",
            '{"measured":"2025-10-30 12:00:00"}',
            "[1]",
            "[null]",
            "[[]]",
            "[] []",
            "[]]",
        ),
        *(
            '[{"measured":"2025-10-30 12:00:00"},',
            "[{'measured':'2025-10-30 12:00:00'}]",
            "[{}]",
        ),
        *(
            [(time, 1)]
            for time in (
                "2025-02-29 12:00:00",
                "2025-10-30 7:00:00",
                "2025-10-30T12:00:00",
                f"{noon}\n",
                5,
            )
        ),
        *(
            [(noon, value)]
            for value in (
                "NaN",
                "Infinity",
                "1e999",
                "12,5",
                "",
                "1d",
                "0x10",
                True,
                [1],
                {},
            )
        ),
    ]
    invalid = [
        make_measurement_response(10 + i, 103 if i == 0 else 110 + i % 2, body)
        for i, body in enumerate(invalid_bodies)
    ]
    failed_requests = [
        make_measurement_response(60, 110, [(noon, 1)], 503, 3),
        make_measurement_response(61, 110, [(noon, 1)], None, 4),
    ]
    return [*valid, *invalid, *failed_requests, valid[0], valid[0], invalid[3]]


def _forecast_payloads() -> list[tuple]:
    times = [
        "2025-10-23T00:00",
        "2025-10-23T00:30",
        "2025-10-23T00:00",
        "2025-10-30T09:00",
    ]
    responses = [
        make_forecast_response(
            1,
            102,
            times,
            [1.5, None, 2.5, "-0.25", "beyond the times"],
            pm10=[],
            dust=["n/a"],
        ),
        make_forecast_response(2, 102, [*times, "beyond the values"], [8.5] * 4),
        make_forecast_response(3, 110, times, [1.0], ozone=None),
        make_forecast_response(4, 110, times, [1.0], ozone=3),
        make_forecast_response(5, 110, [None], ["n/a"]),
        make_forecast_response(6, 110, ["2025-10-23T00:00:00"], [1.0]),
        make_forecast_response(7, 110, times, [1.0], pm2_5=[1.0, "NaN"]),
    ]
    return [*responses, responses[0]]


def _station_payloads() -> list[tuple]:
    nested = {
        "a": {"b": {"c": {"d": {"e": [1]}, "empty": {}}, "Flag": False}},
        "a.b.Flag": 1,
        "none": None,
    }
    pages = [
        (
            9,
            1,
            make_station_page(
                make_station_feature(1, indicators=[1, 3]),
                make_station_feature(2, indicators=[1]),
                make_station_feature(12, TRICKY_TEXT),
            ),
        ),
        (
            2,
            2,
            make_station_page(
                make_station_feature(1, "Renamed"),
                make_station_feature(1, "Twice", type=None),
                make_station_feature(2, None, indicators="1,x"),
            ),
        ),
        (
            3,
            2,
            make_station_page(
                make_station_feature(3, indicators=" 1,, 3 ,6,21,23,3,"),
                make_station_feature(4, "", indicators="nAn", image=""),
            ),
        ),
        (
            4,
            3,
            make_station_page(
                make_station_feature(1, indicators=[23, 23]),
                make_station_feature(40, description=TRICKY_TEXT, inlet=nested),
            ),
        ),
        (
            5,
            4,
            make_station_page(
                make_station_feature(1),
                make_station_feature("5"),
                make_station_feature(6.5),
                make_station_feature(None),
                7,
                None,
                make_station_feature(8, inlet=2),
            ),
        ),
        (
            6,
            4,
            make_station_page(
                make_station_feature(5, "Short", [1]),
                make_station_feature(6, "Quoted", ["1", 2]),
                make_station_feature(7, "3D", [1, 2, 3]),
            ),
        ),
        (
            7,
            4,
            make_station_page(
                make_station_feature(8, "Tie", indicators=[1, None]),
                {"id": 41, "geometry": "here", "properties": []},
            ),
        ),
    ]
    truncated = make_station_page(
        make_station_feature(1, "Cut"), make_station_feature(2)
    )[:-40]
    bare_array = json.dumps([make_station_feature(1, "Bare")])
    invalid_bodies = [
        truncated,
        '"closed"',
        "null",
        "",
        '{"error": {"code": 503}}',
        bare_array,
        '{"features": {}}',
    ]
    pages += [
        (20 + i, 9, text)
        for i, text in enumerate(
            [
                *invalid_bodies,
                make_station_page(make_station_feature(1, "Tail")) + " tail",
            ]
        )
    ]
    return [
        (payload_id, at(hour), text) for payload_id, hour, text in [*pages, pages[0]]
    ]


def _indicator_payloads() -> list[tuple]:
    def make_indicator(indicator_id, name="Gas", unit="µg/m3", **extra_fields) -> dict:
        return {
            "id": indicator_id,
            "name": name,
            "formula": "X<sub>2</s",
            "unit": unit,
            **extra_fields,
        }

    documents = [
        [
            make_indicator(
                1, description=TRICKY_TEXT, levels=[{"limit": 2}, {}, {"limit": 2.5}]
            ),
            make_indicator(3, levels=[]),
            make_indicator(500),
        ],
        [
            make_indicator(1, None, " ΜG/M³ "),
            make_indicator(6, unit=" μG/m³ "),
            make_indicator(6, "Last", None),
            make_indicator("21"),
            4,
            make_indicator(23, unit="g"),
        ],
        {"total": 1, "rows": [make_indicator(1, "Wrapped")], "errors": [{"code": 1}]},
        {"error": {"code": 503}},
        "closed",
    ]
    texts = [
        *map(json.dumps, documents),
        json.dumps([make_indicator(1, "Cut"), make_indicator(3)])[:-9],
    ]
    return [(i, at(i // 2), text) for i, text in enumerate(texts)] * 2


def _test_results(rng: random.Random) -> list[tuple]:
    names = ["fact_pk_unique"] * 8 + ["Fact_pk_unique", "given up"]
    statuses = ["passed", "failed", "failed"]
    return [
        (
            test_id,
            at(rng.randrange(40)),
            rng.choice(names),
            rng.choice(statuses),
            9,
            rng.choice([None, 1, 4]),
        )
        for test_id in rng.sample(range(1000), 150)
    ]


def _fact_imports(rng: random.Random) -> list[tuple]:
    """Build import rows with many duplicate keys, some keys already in the fact table, and some pre-1970 timestamps."""
    column_choices = (
        [1, 1, 1, 2, 12, 99, None],
        [23, 23, 23, 1, 777, None],
        [*map(at, (0, 0.5, 60, 60.99, 61, 400, -489_300.5, -489_301)), None],
        [*["measured", "forecast"] * 4, "Measured", "forecast ", "", None],
        [None, -0.6, -0.5, -0.1, 0.0, 7.5],
    )
    return [
        (row_id, *map(rng.choice, column_choices))
        for row_id in rng.sample(range(-50, 5000), 400)
    ]


def write_tables(
    spark: SparkSession, data_dir: str, tables: dict[str, list[tuple]]
) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            table(spark, name, tables.get(name, [])).toArrow(),
            table_path(data_dir, name),
        )
    return data_dir


def build_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "dim_station": _station_rows(),
        "dim_indicator": [
            *indicators(),
            (24, "Dust again", "<su<sub>b>1</</sub>sub>", None, "pm2_5", None, START),
            (25, "Wind", None, "m/s", None, None, START),
        ],
        "hourly_facts": _fact_rows(rng),
        "load_runs": _run_rows(),
        "stg_measurements": _staging_rows(
            rng,
            {1: 150, 2: 160, 3: 240.5, 5: 240, 7: 251, 9: 252, 103: 140},
            [23, 1, 777],
        ),
        "stg_forecasts": _staging_rows(
            rng, {1: 150, 2: 99, 4: 200, 6: 240.5}, [*FORECAST_CODES.values(), "PM10"]
        ),
        "measurement_payloads": _measurement_payloads(),
        "forecast_payloads": _forecast_payloads(),
        "station_payloads": _station_payloads(),
        "indicator_payloads": _indicator_payloads(),
        "test_results": _test_results(rng),
        "fact_imports": _fact_imports(rng),
    }
