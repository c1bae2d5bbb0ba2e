from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from airskill.jobs.drill import crash_after_renames
from airskill.session import get_shared_dir
from airskill.sources import folders
from airskill.sources.folders import TableUnavailableError
from airskill.sources.tables import (
    DayPartitioning,
    NumericPartitioning,
    PartitionedTable,
    Table,
)
from tests.building import at, table
from tests.comparing import collect_sorted_rows

SCHEMA = "run_id bigint, moment timestamp, value double"


def failing(df: DataFrame) -> DataFrame:
    return df.repartition(2).withColumn(
        "value", when(col("value") > 5, raise_error("lost")).otherwise(1.0)
    )


def runs(spark, *keys: int, value: float) -> DataFrame:
    return table(
        spark, SCHEMA, [(run_id, at(0), value) for run_id in keys]
    ).repartition(2)


def list_data_files(directory) -> set[str]:
    return {path.name for path in directory.rglob("*.parquet")}


def test_append_then_overwrite_from_self_retains_replaced_files(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/values", SCHEMA)
    assert target.read().isEmpty()
    for value in (1.0, 2.0):
        target.append(table(spark, SCHEMA, [(1, at(0), value)]))
        target.create()
    target.replace(target.read().withColumn("value", col("value") * 10))
    assert collect_sorted_rows(spark.read.parquet(target.path), "value") == [
        (10.0,),
        (20.0,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/_replaced/values/*"), "value"
    ) == [(1.0,), (2.0,)]


def test_merge_is_readable_as_plain_parquet_and_leaves_other_partitions_untouched(
    spark, tmp_path
):
    target = PartitionedTable(
        spark, f"{tmp_path}/a table", SCHEMA, DayPartitioning("moment"), ["moment"]
    )
    target.replace(
        table(spark, SCHEMA, [(1, at(hour), 1.0) for hour in (23, 24, 47, 48)])
    )
    untouched_files = set(target.read(["2025-10-20", "2025-10-22"]).inputFiles())
    for hour in (30, 31):
        assert target.merge(
            table(spark, SCHEMA, [(2, at(hour), 2.0)]), DataFrame.union
        ) == ["2025-10-21"]

    assert collect_sorted_rows(target.read(), "moment") == [
        (at(hour),) for hour in (23, 24, 30, 31, 47, 48)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(target.path).drop("day")
    ) == collect_sorted_rows(target.read())
    assert target.read(["2025-10-21", "2025-10-22", "2025-10-23"]).count() == 5
    assert target.partitions() == ["2025-10-20", "2025-10-21", "2025-10-22"]
    assert len(untouched_files) == 2 and untouched_files < set(
        target.read().inputFiles()
    )


def test_failed_write_leaves_table_unchanged_and_partitions_can_be_cleared(
    spark, tmp_path
):
    target = PartitionedTable(
        spark, f"{tmp_path}/runs", SCHEMA, NumericPartitioning("run_id"), ["moment"]
    )
    rows = [(1, at(0), 2.0), (2, at(0), 9.0), (3, at(0), 3.0)]
    target.replace_partitions(table(spark, SCHEMA, rows), [1, 2, 3])
    with pytest.raises(PySparkException, match="lost"):
        target.replace_partitions(failing(target.read()), [1, 2, 3], rebalance=False)
    assert collect_sorted_rows(target.read()) == rows

    target.replace_partitions(None, [1])
    target.replace_partitions(table(spark, SCHEMA), [2])
    assert collect_sorted_rows(target.read()) == rows[2:]
    assert target.read([1]).isEmpty() and target.partitions() == [3]


WRITE_CASES = {
    "replace": (lambda target, df: target.replace(df), [(2, 2.0), (4, 2.0)]),
    "append": (
        lambda target, df: target.append(df),
        [(1, 1.0), (2, 1.0), (2, 2.0), (3, 1.0), (4, 2.0)],
    ),
    "partitions": (
        lambda target, df: target.replace_partitions(df, [1, 2, 4]),
        [(2, 2.0), (3, 1.0), (4, 2.0)],
    ),
}


@pytest.mark.parametrize(
    ("kind", "partitioned"),
    [*((kind, True) for kind in WRITE_CASES), ("replace", False), ("append", False)],
)
def test_readers_see_complete_write_after_crash_at_any_rename(
    spark, tmp_path, kind, partitioned
):
    def open_table(n_renames: int) -> Table:
        path = f"{tmp_path}/{n_renames}/values"
        return (
            PartitionedTable(spark, path, SCHEMA, NumericPartitioning("run_id"))
            if partitioned
            else Table(spark, path, SCHEMA)
        )

    write, expected = WRITE_CASES[kind]
    for n_renames in count(1):
        interrupted_table, reopened_table = open_table(n_renames), open_table(n_renames)
        interrupted_table.replace(runs(spark, 1, 2, 3, value=1.0))
        if not crash_after_renames(
            n_renames,
            interrupted_table,
            lambda: write(interrupted_table, runs(spark, 2, 4, value=2.0)),
        ):
            break
        assert collect_sorted_rows(reopened_table.read(), "run_id", "value") == expected
        if partitioned:
            assert reopened_table.partitions() == sorted(
                {run_id for run_id, _ in expected}
            )
            assert collect_sorted_rows(
                reopened_table.read([1, 2]), "run_id", "value"
            ) == [row for row in expected if row[0] <= 2]
        while crash_after_renames(1, reopened_table, reopened_table.recover):
            pass
        assert (
            not reopened_table.recover()
            and collect_sorted_rows(
                spark.read.parquet(reopened_table.path), "run_id", "value"
            )
            == expected
        )
    assert n_renames > 3


def test_next_merge_recovers_partition_moved_by_interrupted_merge(spark, tmp_path):
    target = PartitionedTable(
        spark, f"{tmp_path}/days", SCHEMA, DayPartitioning("moment")
    )
    rows = [(run_id, at(run_id), 1.0) for run_id in (1, 2, 3)]
    target.replace(table(spark, SCHEMA, rows[:1]))
    assert crash_after_renames(
        2,
        target,
        lambda: target.merge(table(spark, SCHEMA, rows[1:2]), DataFrame.union),
    )
    assert not list_data_files(tmp_path / "days")

    target.merge(table(spark, SCHEMA, rows[2:]), DataFrame.union)
    assert collect_sorted_rows(spark.read.parquet(target.path).drop("day")) == rows


def test_uncommitted_write_is_not_recovered(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/values", SCHEMA)
    rows = [(1, at(0), 2.0), (2, at(0), 9.0)]
    for write in (target.replace, target.append):
        with pytest.raises(PySparkException, match="lost"):
            write(failing(table(spark, SCHEMA, rows)))
        assert not target.recover() and not target.is_written()
    target.append(table(spark, SCHEMA, rows[:1]))
    assert collect_sorted_rows(target.read()) == rows[:1]


def test_table_with_deleted_directory_is_not_treated_as_empty(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/values", SCHEMA)
    runs(spark, 1, value=1.0).write.parquet(f"{tmp_path}/_replaced/values/1")
    for operation in (target.read, target.create):
        with pytest.raises(TableUnavailableError, match="folder is gone"):
            operation()


def test_interrupted_empty_first_write_recovers_to_empty_table(spark, tmp_path):
    target = PartitionedTable(
        spark, f"{tmp_path}/runs", SCHEMA, NumericPartitioning("run_id")
    )
    assert crash_after_renames(1, target, lambda: target.replace_partitions(None, [1]))
    assert target.recover() and target.read().isEmpty()


def test_reader_retries_when_writer_moves_partition_during_listing(spark, tmp_path):
    writer, reader = (
        PartitionedTable(
            spark, f"{tmp_path}/runs", SCHEMA, NumericPartitioning("run_id")
        )
        for _ in range(2)
    )
    writer.replace(runs(spark, 1, 2, value=1.0))
    find_paths = reader._paths

    def find_paths_with_concurrent_write(*args):
        paths, reader._paths = find_paths(*args), find_paths
        assert crash_after_renames(
            2, writer, lambda: writer.replace_partitions(runs(spark, 1, value=2.0), [1])
        )
        return paths

    reader._paths = find_paths_with_concurrent_write
    assert collect_sorted_rows(reader.read(), "run_id", "value") == [(1, 2.0), (2, 1.0)]


def test_replace_deletes_only_files_written_by_current_process(
    spark, tmp_path, monkeypatch
):
    target = PartitionedTable(
        spark, f"{tmp_path}/runs", SCHEMA, NumericPartitioning("run_id")
    )
    target.replace(runs(spark, 1, 2, value=0.0))
    previous_process_files = list_data_files(tmp_path)
    monkeypatch.setattr(folders, "_own_folders", {})
    for value in (1.0, 2.0, 3.0):
        target.replace_partitions(runs(spark, 1, 2, value=value), [1, 2])
        assert (
            list_data_files(tmp_path) - list_data_files(tmp_path / "runs")
            == previous_process_files
        )
    assert len(list((tmp_path / "_replaced/runs").iterdir())) == 1

    (tmp_path / "runs/run_id=1/_notes.txt").write_text("left here by hand")
    target.replace_partitions(None, [1, 2])
    assert (
        len(list(tmp_path.rglob("_notes.txt"))) == 1
        and len(list_data_files(tmp_path) - previous_process_files) == 1
    )


def test_rejects_rows_outside_specified_partitions(spark, tmp_path):
    target = PartitionedTable(
        spark, f"{tmp_path}/runs", SCHEMA, NumericPartitioning("run_id")
    )
    with pytest.raises(ValueError, match="run_id=2"):
        target.replace_partitions(runs(spark, 1, 2, value=1.0), [1])
    assert not target.is_written()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
