"""Test exports and imports against Python's standard CSV and JSON modules."""

import csv
import io
import json
from itertools import product

import pytest
from pyspark.errors import PySparkException

from airskill.jobs.export import export_catalog, to_typed_stations
from airskill.plans import catalogs, steps
from airskill.sources.catalogs import STATION_CSV_COLUMNS, parse_stations
from airskill.sources.exchange import bundle_csv_files, export_csv, read_catalog_csv
from airskill.sources.flatten import profile_fields
from airskill.sources.flatten import flatten_json
from airskill.sources.layers import read_layer
from airskill.sources.responses import validate_measurements
from tests.awkward import TRICKY_TEXT, write_tables
from tests.building import START, compact, make_measurement_response, table
from tests.comparing import assert_same_rows, collect_sorted_rows


def documents(spark, *payloads: str):
    return table(
        spark,
        "station_payloads",
        [(payload_id, START, payload) for payload_id, payload in enumerate(payloads)],
    )


def read_csv_records(directory, pattern: str = "*.csv") -> list[dict]:
    contents = (file.read_bytes().decode() for file in directory.glob(pattern))
    return [
        record
        for content in contents
        for record in csv.DictReader(io.StringIO(content, newline=""))
    ]


def test_export_writes_raw_archive_error_report_records_and_column_names(
    spark, tmp_path
):
    payloads = [
        json.dumps(
            [{"id": 1, "a": {"b": TRICKY_TEXT, "c": [1, {"d": None}]}}],
            ensure_ascii=False,
        ),
        "7",
        "[{",
    ]
    exported_df = export_catalog(documents(spark, *payloads), str(tmp_path))

    def read_json_lines(subdir: str) -> list[str]:
        files = (tmp_path / subdir).glob("*.json")
        return sorted(
            line for file in files for line in file.read_text("utf-8").splitlines()
        )

    assert [json.loads(line)["payload"] for line in read_json_lines("raw")] == payloads
    assert "Õ" in read_json_lines("raw")[0]
    assert [json.loads(line)["problem"] for line in read_json_lines("unreadable")] == [
        "scalar",
        "invalid_json",
    ]
    record = {
        "payload_id": "0",
        "position": "0",
        "a.b": TRICKY_TEXT,
        "a.c": '[1,{"d":null}]',
        "id": "1",
    }
    assert read_csv_records(tmp_path / "csv") == [record]
    assert (tmp_path / "csv" / "_columns.txt").read_text().splitlines() == list(record)
    assert collect_sorted_rows(exported_df) == [tuple(record.values())]


def test_export_round_trips_special_character_combinations(spark, tmp_path):
    alphabet = [
        "a",
        " ",
        "\t",
        "\r",
        "\n",
        '"',
        ",",
        "\\",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    payload = json.dumps([{"inner": text, "last": text} for text in texts])
    exported_df = export_catalog(documents(spark, payload), str(tmp_path))
    expected = sorted((text, text) for text in texts)
    assert collect_sorted_rows(exported_df, "inner", "last") == expected
    assert (
        sorted(
            (record["inner"], record["last"])
            for record in read_csv_records(tmp_path / "csv")
        )
        == expected
    )


def test_export_disambiguates_conflicting_field_names(spark, tmp_path):
    payloads_df = documents(
        spark, '{"Name": "a", "name": "b", "position": 9, "x`, y": "c"}'
    )
    exported_df = export_catalog(payloads_df, str(tmp_path))
    expected = {
        "payload_id": "0",
        "position": "0",
        "Name": "a",
        "name#2": "b",
        "position#2": "9",
        "x`, y": "c",
    }
    assert exported_df.first().asDict() == expected


def test_export_round_trips_record_with_thousands_of_fields(spark, tmp_path):
    fields = {f"k{i:04}": str(i) for i in range(2001)}
    exported_df = export_catalog(
        documents(spark, compact({"nested": fields})), str(tmp_path)
    )
    assert exported_df.columns[2:] == [f"nested.{name}" for name in fields]
    assert exported_df.first()[2:] == tuple(fields.values())


def test_duplicate_json_keys_use_last_value_without_dropping_records(spark, tmp_path):
    duplicate_key_feature = (
        '{"id": 9, "id": 2, "properties": {"name": "old", "name": "new"}}'
    )
    payload = f'{{"features": [], "features": [{{"id": 1}}, {duplicate_key_feature}, {{"id": 3}}]}}'
    parse_input_df, export_input_df, profile_input_df = (
        documents(spark.newSession(), payload).repartition(1) for _ in range(3)
    )
    expected = [(1, None), (2, "new"), (3, None)]
    assert (
        collect_sorted_rows(
            parse_stations(parse_input_df), "station_id", "station_name"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            to_typed_stations(export_catalog(export_input_df, str(tmp_path))),
            "station_id",
            "station_name",
        )
        == expected
    )
    profile_df = profile_fields({"stations": profile_input_df})
    assert collect_sorted_rows(profile_df, "field_name", "n_filled") == [
        ("id", 3),
        ("properties.name", 1),
    ]


def test_malformed_body_cannot_escape_json_wrapper(spark):
    # Synthetic response bodies; none is valid JSON.
    bodies = [
        '[]],"closed":true} junk',
        '[]],"other":[[]',
        '[]]},"sealed":{"a":[[]',
        "[]]}} junk",
        '[]]},"x":{"y":[',
    ]
    payloads_df = table(
        spark,
        "measurement_payloads",
        [make_measurement_response(1, 1, body) for body in bodies],
    )
    assert collect_sorted_rows(validate_measurements(payloads_df), "verdict") == [
        ("bad_shape",)
    ] * len(bodies)


def test_nested_columns_export_as_json_and_types_can_be_inferred(spark, tmp_path):
    export_csv(
        table(spark, "`a.b` int, list array<int>", [(1, [1, 2])]), f"{tmp_path}/out"
    )
    exported_df = read_catalog_csv(spark, f"{tmp_path}/out")
    assert (exported_df.dtypes, collect_sorted_rows(exported_df)) == (
        [("a.b", "int"), ("list", "string")],
        [(1, "[1,2]")],
    )


def test_bundling_writes_one_header_per_file_and_rejects_header_mismatch(
    spark, tmp_path
):
    csv_files_df = table(
        spark, "content string", [(f"a,b\n{i},x\n",) for i in range(50)]
    ).repartition(3)
    bundle_csv_files(csv_files_df, ["a", "b"], f"{tmp_path}/good", per_file=7)
    assert sorted(
        int(record["a"]) for record in read_csv_records(tmp_path / "good", "*.txt")
    ) == list(range(50))
    with pytest.raises(PySparkException, match="does not start with a,c"):
        bundle_csv_files(csv_files_df, ["a", "c"], f"{tmp_path}/bad")


def leaves(value, prefix: str = "") -> dict:
    if not isinstance(value, dict):
        return {prefix: value} if prefix and value is not None else {}
    flattened = {}
    for key in sorted(value):
        for path, leaf in leaves(
            value[key], f"{prefix}.{key}" if prefix else key
        ).items():
            flattened[f"{path}#2" if path in flattened else path] = leaf
    return flattened


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_flatten_json_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for payload_id, _, payload in collect_sorted_rows(
        read_layer(spark, data_dir, "station_payloads")
    ):
        try:
            records = json.loads(payload)
        except ValueError:
            continue
        if isinstance(records, dict):
            records = next(
                (member for member in records.values() if isinstance(member, list)),
                [records],
            )
        if isinstance(records, list):
            expected |= {
                (payload_id, position): leaves(record)
                for position, record in enumerate(records)
            }

    flattened_rows = steps.flatten_json(spark, data_dir).toArrow().to_pylist()
    assert len(flattened_rows) == len(expected)
    for row in flattened_rows:
        expected_fields = expected[row.pop("payload_id"), row.pop("position")]
        non_null_fields = {
            name: value for name, value in row.items() if value is not None
        }
        decoded = {
            name: value if isinstance(expected_fields[name], str) else json.loads(value)
            for name, value in non_null_fields.items()
        }
        assert decoded == expected_fields


def make_station_payloads(spark, *pages):
    return table(
        spark,
        "station_payloads",
        [
            (payload_id, START, json.dumps(page))
            for payload_id, page in enumerate(pages)
        ],
    )


def test_flatten_json_suffixes_duplicate_names_case_insensitively(spark):
    records = [
        {"a": {"b": {"c": 1}, "b.c": 2}, "a.b.c": 3, "Z": 4, "z": 5, "position": 6},
        {"a.b": {"c": 7}},
        8,
        {},
    ]
    flattened_df = flatten_json(make_station_payloads(spark, records))
    assert flattened_df.columns == [
        "payload_id",
        "position",
        "Z",
        "a.b.c",
        "a.b.c#2",
        "a.b.c#3",
        "position#2",
        "z#2",
    ]
    field_values = [row[2:] for row in collect_sorted_rows(flattened_df)]
    assert field_values == [
        ("4", "1", "2", "3", "6", "5"),
        (None, "7", *[None] * 4),
        (None,) * 6,
        (None,) * 6,
    ]


def test_flatten_json_moves_less_frequent_fields_to_overflow_column(spark):
    flattened_df = flatten_json(
        make_station_payloads(
            spark, [{"id": 1, "by": {"17": "x", "23": [1]}}, {"id": 2}]
        ),
        max_columns=1,
    )
    (*_, first_id, other_fields), second_row = collect_sorted_rows(flattened_df)
    assert flattened_df.columns[2:] == ["id", "other_fields"] and (
        first_id,
        second_row,
    ) == ("1", (0, 1, "2", None))
    assert json.loads(other_fields) == [
        {"field_name": "by.17", "value": "x"},
        {"field_name": "by.23", "value": "[1]"},
    ]


def test_flatten_json_preserves_all_fields_of_very_wide_record(spark):
    record = {f"k{i}": {"v": i} if i % 2 else i for i in range(30_000)}
    ((*_, first_value, other_fields),) = collect_sorted_rows(
        flatten_json(make_station_payloads(spark, record), max_columns=1)
    )
    actual = {"k0": int(first_value)} | {
        field["field_name"]: int(field["value"]) for field in json.loads(other_fields)
    }
    assert actual == leaves(record)


@pytest.fixture
def odd_csv_dir(spark, tmp_path):
    def to_csv(*records) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [STATION_CSV_COLUMNS, *records]
        )
        return buffer.getvalue()

    special_char_row = [
        "7",
        "Feature",
        "[1.5, -2]",
        "Point",
        " urban ",
        TRICKY_TEXT,
        TRICKY_TEXT,
        "",
        "back\\",
        "NaN",
    ]
    malformed_rows = [
        ["#new", "", "[1]", "", "", '"', "", "", "null", " "],
        ["1.0", "", "1; 2", *[""] * 7],
        [""] * 10,
    ]
    contents = [
        to_csv(),
        to_csv(
            special_char_row, special_char_row, *malformed_rows, STATION_CSV_COLUMNS
        ),
        to_csv(special_char_row).rstrip("\n"),
    ]
    return write_tables(
        spark,
        str(tmp_path),
        {"station_csv_files": [(i, START, c) for i, c in enumerate(contents)]},
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_csv_dir", "empty_dir"])
def test_read_station_csv_matches_python_csv_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for _, _, content in collect_sorted_rows(
        read_layer(spark, data_dir, "station_csv_files")
    ):
        for record in csv.DictReader(io.StringIO(content, newline="")):
            properties = [
                record[f"properties.{name}"] or None
                for name in ("name", "type", "station_code", "indicators")
            ]
            raw_coordinates = record["geometry.coordinates"]
            coordinates = (
                [float(n) for n in json.loads(raw_coordinates)]
                if raw_coordinates.startswith("[")
                else []
            )
            station_id = int(record["id"]) if record["id"].isdigit() else None
            lon_lat = coordinates if len(coordinates) == 2 else [None, None]
            expected.append(
                (station_id, *properties, raw_coordinates or None, *lon_lat)
            )
    assert_same_rows(
        collect_sorted_rows(catalogs.read_station_csv(spark, data_dir)), expected
    )


def test_reports_stations_with_malformed_indicator_list(spark, awkward_dir, tmp_path):
    catalogs.station_indicator_pairs(spark, awkward_dir, f"{tmp_path}/report")
    reported = {
        record["station_id"]: record["indicators"]
        for record in read_csv_records(tmp_path / "report")
    }
    assert reported == {"2": "1,x", "8": "[1,null]"}
