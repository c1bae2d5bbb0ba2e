"""Query plans for inspecting the output of individual job steps. None of them writes to a table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airskill.domain import MONITORING_SOURCE
from airskill.operators import facts, profiling, relational
from airskill.plans.common import REFRESH_TIME, read_facts
from airskill.schemas import FACT_COLUMNS, FACT_KEY, READING_KEY
from airskill.sources import catalogs, flatten, responses
from airskill.sources.layers import read_layer, read_payloads, read_tables


def _read_distinct_payloads(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return responses.deduplicate_payloads(
        read_payloads(spark, data_dir, f"{feed}_payloads")
    )


def parse_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all features of the recorded station catalogues, including invalid ones, as input to seeding."""
    return catalogs.parse_stations(
        _read_distinct_payloads(spark, data_dir, "station")
    ).drop("indicator_ids")


def parse_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded catalogue items for the five pollutants and add their forecast codes."""
    return catalogs.parse_indicators(
        _read_distinct_payloads(spark, data_dir, "indicator")
    )


def parse_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid measurement responses, before run-level validation and deduplication by key."""
    validated = responses.validate_measurements(
        _read_distinct_payloads(spark, data_dir, "measurement")
    )
    return responses.parse_measurements(
        responses.with_raw_items(responses.filter_valid_responses(validated))
    )


def parse_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid forecast responses, before run-level validation and deduplication by key."""
    validated = responses.validate_forecasts(
        _read_distinct_payloads(spark, data_dir, "forecast")
    )
    return responses.parse_forecasts(responses.filter_valid_responses(validated))


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the station catalogue records into one string column per field, named by its dotted path."""
    return flatten.flatten_json(read_payloads(spark, data_dir, "station_payloads"))


def append_staging(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Return the staged readings combined with those from all valid responses, regardless of run status."""
    staged = read_layer(spark, data_dir, "stg_measurements")
    parsed = parse_measurements(spark, data_dir)
    return facts.append_staging(
        staged, parsed, ["run_id", *READING_KEY], ["payload_id", "position"], as_of
    )


def latest_successful_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged readings of the latest successful run, which the next merge would consume."""
    tables = read_tables(spark, data_dir, "stg_measurements", "load_runs")
    return facts.get_latest_successful_batch(*tables, MONITORING_SOURCE)


def measured_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate measured facts for the next merge."""
    tables = read_tables(spark, data_dir, "stg_measurements", "load_runs")
    return facts.measured_facts(*tables, on_collision="latest").select(FACT_COLUMNS)


def forecast_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate forecast facts for the next merge."""
    tables = read_tables(spark, data_dir, "stg_forecasts", "load_runs", "dim_indicator")
    return facts.forecast_facts(*tables, on_collision="latest").select(FACT_COLUMNS)


def combine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the candidate measured and forecast facts for the next merge."""
    return facts.combine_observations(
        measured_facts(spark, data_dir), forecast_facts(spark, data_dir)
    )


def distinct_count(
    spark: SparkSession,
    data_dir: str,
    table: str = "hourly_facts",
    column: str = "indicator_id",
) -> DataFrame:
    """Return the exact distinct count of a column, by default ``hourly_facts.indicator_id``."""
    return profiling.count_distinct_values(
        read_layer(spark, data_dir, table, [column]), column
    )


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the fact table, globally ordered by primary key."""
    return relational.preview(read_facts(spark, data_dir), n, FACT_KEY)
