"""Check that each query with a SQL equivalent matches it on edge-case, sample and empty tables."""

import threading
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from airskill.plans import AREAS, get_all_queries, get_area_queries
from tests.comparing import assert_matches_sql

QUERIES = get_all_queries() | get_area_queries("pinned")
SQL_STATEMENTS = {
    name: sql
    for area in AREAS
    for name in get_area_queries(area)
    if (sql := getattr(import_module(f"airskill.plans.{area}_sql"), name.upper(), None))
}

# Disable automatic broadcasts for the edge-case tables to exercise the joins used at scale.
BROADCAST_THRESHOLDS = {"awkward_dir": "-1"}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected case, running four at a time because a query on small tables uses only one core."""
    thread_local = threading.local()

    def init_session():
        thread_local.spark = spark.newSession()

    def compare_with_sql(query_name: str, fixture_name: str, data_dir: str) -> None:
        thread_local.spark.conf.set(
            "spark.sql.autoBroadcastJoinThreshold",
            BROADCAST_THRESHOLDS.get(fixture_name, "10m"),
        )
        assert_matches_sql(
            QUERIES[query_name](thread_local.spark, data_dir),
            SQL_STATEMENTS[query_name],
            data_dir,
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(4, initializer=init_session) as pool:
        yield {
            (fixture_name, query_name): pool.submit(
                compare_with_sql,
                query_name,
                fixture_name,
                request.getfixturevalue(fixture_name),
            )
            for fixture_name, query_name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
