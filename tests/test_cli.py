import pytest

from airskill import cli
from airskill.plans import get_all_queries, warehouse_sql
from airskill.sources.layers import read_layer
from tests.building import START, at, make_hourly_series, table
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    described_queries = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    }
    assert described_queries == set(get_all_queries())


def test_init_repeated_refresh_query_and_compact_end_to_end(
    spark, awkward_dir, tmp_path, capsys
):
    root = f"{tmp_path}/warehouse"
    cli.main(["init", root, "--start-from", awkward_dir])
    for _ in range(2):
        cli.main(
            [
                "refresh",
                root,
                "--recordings",
                awkward_dir,
                "--as-of",
                "2025-10-30T16:00",
            ]
        )
    assert_matches_sql(
        read_layer(spark, root, "hourly_facts"),
        warehouse_sql.HOURLY_REFRESH,
        awkward_dir,
    )

    cli.main(["query", "merge_facts", root, "--parquet", f"{tmp_path}/merged"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/merged"),
        warehouse_sql.HOURLY_REFRESH,
        awkward_dir,
    )

    cli.main(
        [
            "sql",
            root,
            "SELECT station_code FROM dim_station WHERE station_id = :id",
            "--param",
            "id",
            "40",
        ]
    )
    assert "K40" in capsys.readouterr().out

    def read_stored_rows() -> list:
        return [
            collect_sorted_rows(read_layer(spark, root, name))
            for name in ("load_runs", "test_results")
        ]

    before = read_stored_rows()
    assert cli.main(["compact", root]) == 0 and read_stored_rows() == before


def test_query_covers_all_dates_unless_filtered(spark, warehouse, tmp_path):
    def query_paired_hours(*options: str) -> list[tuple]:
        output_dir = f"{tmp_path}/result-{len(options)}"
        cli.main(
            ["query", "index_kpis", warehouse.root, "--parquet", output_dir, *options]
        )
        return collect_sorted_rows(
            spark.read.parquet(output_dir), "station_id", "paired_hours"
        )

    station_hours = (1, 0), (1, 9000), (2, 9000)
    facts = [
        make_hourly_series([1.0], observation_type, station_id, 23, hour)[0]
        for observation_type in ("measured", "forecast")
        for station_id, hour in station_hours
    ]
    warehouse.hourly_facts.replace(table(spark, warehouse.hourly_facts.schema, facts))
    assert query_paired_hours() == [(1, 2), (2, 1)]
    assert query_paired_hours("--stations", "K1", "--start", "2026-01-01") == [(1, 1)]
    with pytest.raises(SystemExit, match="takes no selection"):
        cli.main(["query", "quality_status", warehouse.root, "--station-ids", "1"])


def test_report_sections_are_empty_when_filter_matches_no_pairs(
    spark, warehouse, tmp_path
):
    assert (
        cli.main(["report", warehouse.root, f"{tmp_path}/report", "--stations", "none"])
        == 0
    )
    assert [
        spark.read.parquet(str(section)).count()
        for section in (tmp_path / "report").iterdir()
    ] == [0] * 5


def test_failed_load_and_subsequent_refresh_return_exit_code_one(warehouse, empty_dir):
    assert (
        cli.main(
            [
                "load",
                warehouse.root,
                "forecast",
                "--recordings",
                empty_dir,
                "--stations",
                "none",
            ]
        )
        == 0
    )
    assert (
        cli.main(["load", warehouse.root, "monitoring", "--recordings", empty_dir]) == 1
    )
    assert cli.main(["refresh", warehouse.root, "--recordings", empty_dir]) == 1
    assert warehouse.test_results.read().count() == 4


def test_refresh_requires_recordings_or_urls(tmp_path):
    with pytest.raises(SystemExit, match="give --recordings"):
        cli.main(["refresh", str(tmp_path)])


def test_nonexistent_path_is_not_treated_as_empty_warehouse(tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        cli.main(["check", f"{tmp_path}/mistyped"])
    assert not list(tmp_path.iterdir())


def test_imported_rows_appear_in_change_log_and_date_filtered_sql(
    spark, warehouse, tmp_path, capsys
):
    def run_and_collect(*args: str) -> list[tuple]:
        assert cli.main([*args, "--parquet", f"{tmp_path}/{args[0]}"]) == 0
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{args[0]}"))

    import_rows = [
        (row_id, 1, 23, at(hour), "measured", 1.0)
        for row_id, hour in enumerate((0, 21))
    ]
    table(spark, "fact_imports", import_rows).write.parquet(
        source_path := f"{tmp_path}/by hand"
    )
    assert run_and_collect(
        "import", warehouse.root, source_path, "--as-of", "2025-10-21"
    ) == [(0, "added", 1.0), (1, "added", 1.0)]
    assert run_and_collect("changes", warehouse.root) == [
        (1, at(24), START.date(), 2, 0, 0, 2)
    ]
    hours_sql = "SELECT ts_hour FROM fact_pollutant_index"
    assert run_and_collect(
        "sql", warehouse.root, hours_sql, "--start", "2025-10-21"
    ) == [(at(21),)]
    sizes = {
        name: size for name, size, *_ in run_and_collect("storage", warehouse.root)
    }
    assert sizes["hourly_facts"] > 0 == sizes["test_results"]
    assert (
        cli.main(["merge", warehouse.root])
        == cli.main(["recover", warehouse.root])
        == 0
    )
    assert capsys.readouterr().out == "nothing to recover\n"


def test_load_into_unseeded_warehouse_reports_missing_dimension(tmp_path, empty_dir):
    cli.main(["init", str(tmp_path)])
    with pytest.raises(SystemExit, match="has no dim_station yet"):
        cli.main(["load", str(tmp_path), "monitoring", "--recordings", empty_dir])


def test_maintenance_commands_print_summaries(spark, warehouse, capsys):
    paired_rows = make_hourly_series([1.0]) + make_hourly_series([2.0], "forecast")
    warehouse.hourly_facts.replace(
        table(spark, warehouse.hourly_facts.schema, paired_rows)
    )
    warehouse.load_runs.append(
        table(
            spark, warehouse.load_runs.schema, [(1, "forecast", START, None, "running")]
        )
    )
    assert [
        cli.main([command, warehouse.root])
        for command in ("score", "release", "abandon")
    ] == [0, 0, 0]
    stdout = capsys.readouterr().out
    assert (
        stdout.startswith("scored 1 weeks\nreleased rows of 0 runs\n")
        and "abandoned: still running" in stdout
    )
