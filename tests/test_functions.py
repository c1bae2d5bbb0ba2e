import json
from datetime import UTC, date, datetime
from itertools import compress, filterfalse
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, sqrt

from airskill.domain import BREAKPOINTS, LEVEL_LABELS, LOCAL_ZONE
from airskill.functions import documents, levels, numbers, text, times
from airskill.functions.scores import pearson_corr
from airskill.operators.reports import bias_verdict, correlation_verdict
from tests.building import table


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(column_fn, data_type: str, values, indicator: int = 23) -> list:
        df = table(
            spark,
            f"x {data_type}, indicator_id int",
            [(value, indicator) for value in values],
        )
        return df.select(column_fn(col("x"))).toArrow()[0].to_pylist()

    return evaluate


def test_clamp_noise_zeroes_only_small_negative_values(apply):
    assert apply(
        numbers.clamp_noise, "double", [None, -0.75, -0.5, -0.25, 0.0, 3.0]
    ) == [None, -0.75, 0, 0, 0, 3]


def test_parse_finite_double_accepts_only_finite_decimals(apply):
    valid = {"1.5": 1.5, "-2": -2.0, "1e3": 1000.0, " .5 ": 0.5}
    invalid = ["12,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", "<0.5", "", None]
    assert apply(numbers.parse_finite_double, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_coordinates_requires_exactly_two_numbers(apply):
    invalid = [
        "[1]",
        "[1, 2, 3]",
        "[]",
        "1; 2",
        '["1", 2]',
        "[1, null]",
        "[1, 2] x",
        None,
    ]
    parsed = apply(numbers.parse_coordinates, "string", ["[24.5, -59]", *invalid])
    assert parsed == [{"lon": 24.5, "lat": -59.0}, *[None] * len(invalid)]


def test_parse_id_list_skips_blanks_and_rejects_invalid_tokens(apply):
    assert apply(numbers.parse_id_list, "string", ["1, 3,,6", "nan", " ", None]) == [
        [1, 3, 6],
        [],
        [],
        [],
    ]
    assert apply(
        lambda x: numbers.parse_id_list(x, strict=False), "string", ["1,nan", "1.0"]
    ) == [None, None]
    with pytest.raises(PySparkException, match="not a list of ids"):
        apply(numbers.parse_id_list, "string", ["[1, 3]"])


def test_value_at_breakpoint_maps_to_higher_level(apply):
    values = [None, -1.0, 4.75, 5.0, 15.0, 50.0, 90.0, 139.75, 140.0]
    expected = [None, 1, 1, 2, 3, 4, 5, 5, 6]
    assert apply(lambda x: levels.index_level("x"), "double", values) == expected
    breakpoints = levels.get_breakpoints(lit(23))
    assert (
        apply(lambda x: levels.classify_by_boundaries(x, breakpoints), "double", values)
        == expected
    )
    assert apply(lambda x: levels.index_level("x"), "double", [10.0], indicator=4) == [
        None
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.sampled_from(list(BREAKPOINTS)),
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=2),
)
def test_index_level_and_log_bucket_are_non_decreasing(apply, indicator, values):
    for column_fn in (
        lambda x: levels.index_level("x"),
        lambda x: numbers.log_bucket(x, 16),
    ):
        results = apply(column_fn, "double", sorted(values), indicator)
        assert results == sorted(results)


def test_local_to_utc_matches_zoneinfo_across_dst_transitions(apply):
    local_times = [
        datetime(2024, *month_day, hour, 30)
        for month_day in ((3, 31), (10, 27), (10, 6))
        for hour in range(1, 6)
    ]
    expected = [
        local_time.replace(tzinfo=ZoneInfo(LOCAL_ZONE)).astimezone(UTC)
        for local_time in local_times
    ]
    assert apply(times.local_to_utc, "string", map(str, local_times)) == expected


@pytest.mark.parametrize(
    "bad", ["2025-10-32 01:00:00", "2025-10-30 24:00:00", "2025-10-30", None]
)
def test_invalid_timestamp_parses_to_null_and_raises_on_utc_conversion(apply, bad):
    assert apply(times.parse_timestamp_ntz, "string", [bad]) == [None]
    with pytest.raises(PySparkException, match="not a valid time"):
        apply(times.local_to_utc, "string", [bad])


def test_ambiguous_dst_hours_map_to_same_local_time(apply):
    utc_hours = [datetime(2025, 10, 26, hour, tzinfo=UTC) for hour in (0, 1, 22)]
    assert apply(times.utc_to_local, "timestamp", utc_hours) == [
        *[datetime(2025, 10, 26, 3)] * 2,
        datetime(2025, 10, 27),
    ]
    assert apply(times.local_hour, "timestamp", utc_hours) == [3, 3, 0]
    assert apply(times.utc_offset_hours, "timestamp", utc_hours) == [3, 2, 2]


def test_truncation_floors_pre_epoch_timestamps(apply):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)]
    assert apply(times.truncate_to_hour, "timestamp", timestamps) == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]
    assert apply(times.utc_date, "timestamp", timestamps) == [date(1969, 12, 31)]


def test_label_and_unit_formatting(apply):
    assert apply(
        text.strip_subscript_tags, "string", ["SO<sub>2</sub>", "WD<sub>30</s"]
    ) == ["SO2", "WD30</s"]
    assert apply(
        lambda x: text.decode_labels(x, LEVEL_LABELS), "int", [5, 7, None]
    ) == ["Väga halb", None, None]
    assert apply(text.normal_unit, "string", [" µG/m³ ", "μg/M3", None]) == [
        "ug/m3",
        "ug/m3",
        None,
    ]


def test_correlation_and_bias_verdicts_at_thresholds(apply):
    correlations = {
        None: "not computable",
        0.81: "very good",
        0.8 + 1e-12: "moderate",
        0.5: "weak",
        -0.9: "weak",
    }
    assert apply(correlation_verdict, "double", correlations) == list(
        correlations.values()
    )
    biases = {0.49: "none", 0.5 - 1e-12: "overestimates", -0.5: "underestimates"}
    assert apply(bias_verdict, "double", biases) == list(biases.values())


def test_correlation_with_constant_is_null_across_multiple_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(
        lit(0.1).alias("x"), sqrt("id").alias("y")
    )
    assert tuple(
        df.agg(pearson_corr("x", "y"), pearson_corr("y", -col("y"))).first()
    ) == (None, pytest.approx(-1))


def test_parse_json_strict_requires_single_value_matching_schema(apply):
    invalid = [
        '{"a":1}',
        '[{"a":1}] x',
        '[{"a":1}]]',
        '[{"a":1},',
        "[],[]",
        "[{'a':1}]",
        "[1]",
        "",
        None,
    ]
    parsed = apply(
        lambda x: documents.parse_json_strict(x, "array<struct<a:string>>"),
        "string",
        ['\n[{"a":1}] ', *invalid],
    )
    assert parsed == [[{"a": "1"}], *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("schema", "document"),
    [
        (
            "array<struct<value:string>>",
            '[{"id":10,"value":1.5,"note":{"a":[true,"x"]}},{"value":null,"id":"7"}]',
        ),
        (
            "struct<hourly:struct<time:array<string>>>",
            '{"lat":1.5,"hourly":{"time":["a",null,2],"x":[1,2]},"z":{}}',
        ),
        (
            "struct<features:array<variant>>",
            '{"type":"a","features":[{"id":1,"b":[null]},2],"bbox":[1.5,true]}',
        ),
        ("variant", '{"a":[{"id":1,"b":[null]},2],"c":"x"}'),
    ],
    ids=["measurements", "forecasts", "stations", "any"],
)
def test_parse_json_strict_rejects_malformed_json(apply, schema, document):
    def is_valid_json(candidate: str) -> bool:
        try:
            json.loads(candidate)
        except ValueError:
            return False
        return True

    # Mutate the synthetic document at every offset: truncate it, delete a character, or insert one.
    splits = [
        (document[:offset], document[offset:]) for offset in range(len(document) + 1)
    ]
    mutations = {
        head + suffix
        for head, tail in splits
        for suffix in ("", tail[1:], *(c + tail for c in '[]{},:"x0'))
    }
    malformed = sorted(filterfalse(is_valid_json, mutations))
    accepted = apply(
        lambda x: documents.parse_json_strict(x, schema).isNotNull(),
        "string",
        [document, *malformed],
    )
    assert list(compress([document, *malformed], accepted)) == [document]


def test_to_raw_json_preserves_nulls(apply):
    assert apply(lambda x: documents.to_raw_json(value=x), "double", [None, 1.5]) == [
        '{"value":null}',
        '{"value":1.5}',
    ]
