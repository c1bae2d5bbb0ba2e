"""Physical plan checks for properties that query results on small tables cannot reveal."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from airskill.operators.series import Selection
from airskill.plans import (
    feeds,
    index,
    pinned,
    get_area_queries,
    reports,
    steps,
    verification,
)
from airskill.sources.warehouse import Warehouse

ANALYSIS_QUERIES = {
    name: query
    for area in ("verification", "index", "reports", "staging")
    for name, query in get_area_queries(area).items()
}
FILTERABLE_QUERIES = [
    "forecast_metrics",
    "forecast_scorecard",
    "hourly_error",
    "overall_index",
    "index_match",
    "index_series",
]
SINGLE_SHUFFLE_TRANSFORMS = [
    verification.forecast_comparison,
    index.index_match,
    steps.measured_facts,
    feeds.payload_schema_check,
]


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, data_root, plan_of, name
):
    plan = plan_of(ANALYSIS_QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert not ("Window" in plan and "SinglePartition" in plan)


def test_pollutant_series_pushes_filters_down_to_single_scan(
    spark, sample_dir, plan_of
):
    series_df = reports.pollutant_series(
        spark, sample_dir, Selection([12], [23], date(2025, 10, 1), date(2025, 10, 2))
    )
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan_of(series_df))
    assert (
        "EqualTo(station_id,12)" in pushed_filters
        and "EqualTo(indicator_id,23)" in pushed_filters
    )
    assert (
        "GreaterThanOrEqual(ts_hour" in pushed_filters
        and "LessThan(ts_hour" in pushed_filters
    )


@pytest.mark.parametrize("name", FILTERABLE_QUERIES)
def test_reports_push_down_selection_filters(spark, sample_dir, plan_of, name):
    plan = plan_of(
        ANALYSIS_QUERIES[name](
            spark, sample_dir, Selection(["K12"], start=date(2025, 10, 1))
        )
    )
    assert "EqualTo(station_id,12)" in plan and "GreaterThanOrEqual(ts_hour" in plan


def test_date_range_prunes_warehouse_day_partitions(
    spark, data_root, tmp_path, plan_of
):
    Warehouse(spark, str(tmp_path)).take_over(f"{data_root}/sf0.001", ["hourly_facts"])
    one_day = Selection(start=date(2025, 10, 26), end=date(2025, 10, 26))
    warehouse_df = reports.pollutant_series(spark, str(tmp_path), one_day)
    source_df = reports.pollutant_series(spark, f"{data_root}/sf0.001", one_day)
    (partition_filters,) = re.findall("PartitionFilters: (.*)", plan_of(warehouse_df))
    assert ">= 2025-10-25" in partition_filters and "<= 2025-10-26" in partition_filters
    assert warehouse_df.count() == source_df.count() > 0


def test_date_range_sql_scans_facts_once_with_dynamic_partition_pruning(
    spark, data_root, plan_of
):
    plan = plan_of(pinned.network_hours_sql(spark, f"{data_root}/sf0.001"))
    (partition_filters,) = re.findall("PartitionFilters: (.*)", plan)
    assert (
        "dynamicpruningexpression(day" in partition_filters and "NestedLoop" not in plan
    )


def test_level_segments_builds_pairs_once(spark, sample_dir, plan_of):
    segments_df = reports.level_segments(spark, sample_dir)
    segments_df.collect()
    final_plan = plan_of(segments_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("- Exchange"), final_plan.count("Scan parquet")) == (2, 2)


def test_station_and_latest_run_filters_are_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(station_id,12)" in plan_of(
        reports.station_series_lookup(spark, sample_dir)
    )
    assert "EqualTo(run_id," in plan_of(steps.measured_facts(spark, sample_dir))


def test_forecast_metrics_pushes_down_not_null_filter(spark, sample_dir, plan_of):
    assert "IsNotNull(value)" in plan_of(
        verification.forecast_metrics(spark, sample_dir)
    )


def test_unused_columns_are_pruned(spark, sample_dir, plan_of):
    assert "source_run_id" not in plan_of(
        verification.forecast_metrics(spark, sample_dir)
    )
    assert "raw" not in plan_of(steps.combine_observations(spark, sample_dir))


@pytest.mark.parametrize("query", SINGLE_SHUFFLE_TRANSFORMS)
def test_plan_has_single_shuffle(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("hashpartitioning") == 1


def test_response_body_is_parsed_once(spark, sample_dir, plan_of):
    assert plan_of(feeds.harvest_readings(spark, sample_dir)).count("from_json") == 1


@pytest.mark.parametrize(
    "query", [feeds.load_measurements, feeds.load_forecasts, feeds.station_last_hour]
)
def test_job_scans_response_bodies_once(spark, data_root, plan_of, monkeypatch, query):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(plan_of(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(plan_of(query(spark, f"{data_root}/sf0.001")))
    assert len(re.findall("ReadSchema: .*body:string", "".join(plans))) == 1
