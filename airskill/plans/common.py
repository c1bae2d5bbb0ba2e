"""Shared constants and helpers for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airskill.operators.relational import drop_null_rows
from airskill.operators.series import SELECT_ALL, Selection, build_pairs
from airskill.session import new_scratch_path
from airskill.sources.layers import read_layer, read_selected_facts
from airskill.sources.warehouse import Warehouse

# Fixed default timestamps keep results reproducible. Every query that uses one accepts an override, and
# the CLI passes the current time.
TEST_FROM = datetime(2025, 10, 24, tzinfo=UTC)
CHECK_TIME = datetime(2025, 10, 27, 11, tzinfo=UTC)
STREAM_TIME = datetime(2025, 10, 30, 11, tzinfo=UTC)
REFRESH_TIME = datetime(2025, 10, 30, 16, tzinfo=UTC)
REQUEST_TIME = datetime(2025, 10, 30, 22, 30, tzinfo=UTC)
MERGE_TIMES = tuple(
    datetime(2025, 10, *day_hour, tzinfo=UTC)
    for day_hour in ((27, 19), (28, 7), (29, 8), (30, 7), (30, 8))
)
DELIVERY_TIMES = tuple(datetime(2025, 10, day, tzinfo=UTC) for day in (28, 30))

STAGING_TABLES = ("stg_measurements", "stg_forecasts")


def read_facts(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Read the fact table, optionally filtered by ``selection``."""
    return read_selected_facts(spark, data_dir, selection)


def read_pairs(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Read the selected facts and pair their measured and forecast values by hour."""
    return build_pairs(read_facts(spark, data_dir, selection))


def read_complete_pairs(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Read the pairs where both values are non-null. Nulls are filtered at the scan, before the shuffle."""
    return build_pairs(
        drop_null_rows(read_facts(spark, data_dir, selection), ["value"])
    )


def count_max_pairs(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> int:
    """Return an upper bound on the number of pairs in the selected facts, without building the pairs."""
    return read_facts(spark, data_dir, selection).count() // 2


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station dimension table."""
    return read_layer(spark, data_dir, "dim_station")


def create_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a warehouse in a new shared scratch directory, seeded with copies of ``tables`` from ``data_dir``."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse")).take_over(
        data_dir, tables
    )
