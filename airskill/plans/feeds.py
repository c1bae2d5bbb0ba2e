"""Queries that build feed requests and fetch, validate and load the responses."""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from airskill.domain import LOOKBACK_DAYS, POLLUTANTS
from airskill.jobs import fetch
from airskill.jobs.load import (
    FORECAST_FEED,
    MEASUREMENT_FEED,
    Feed,
    load_and_log_failures,
)
from airskill.jobs.providers import WebServices
from airskill.operators.dimensions import advertised_indicators, station_indicator_pairs
from airskill.plans.common import (
    REFRESH_TIME,
    REQUEST_TIME,
    create_warehouse,
    read_stations,
)
from airskill.schemas import DIMENSIONS
from airskill.session import create_literal_df
from airskill.sources import harvest, requests
from airskill.sources.catalogs import parse_stations
from airskill.sources.layers import read_layer, read_payloads, read_tables
from airskill.sources.responses import classify_http_status, validate_payloads
from airskill.sources.transports import RecordedTransport


def _create_recorded_transport(
    spark: SparkSession, data_dir: str, feed: Feed = MEASUREMENT_FEED
) -> RecordedTransport:
    return RecordedTransport(
        read_layer(spark, data_dir, feed.raw_table), feed.request_columns
    )


def measurement_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REQUEST_TIME,
    station_codes: Collection[str] | None = None,
) -> DataFrame:
    """Build the requests for a single measurement load."""
    return requests.build_measurement_requests(
        read_stations(spark, data_dir), as_of, station_codes
    )


def forecast_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REQUEST_TIME,
    station_codes: Collection[str] | None = None,
) -> DataFrame:
    """Build the requests for a single forecast load."""
    return requests.build_forecast_requests(
        *read_tables(spark, data_dir, *DIMENSIONS), as_of, station_codes
    )


def fetch_recorded_payloads(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REFRESH_TIME,
    strict: bool = False,
) -> DataFrame:
    """Fetch all stations' measurements for the ``as_of`` day by replaying recorded responses."""
    requests_df = requests.build_measurement_requests(
        read_stations(spark, data_dir), as_of, days=0
    )
    responses_df = requests.fetch_payloads(
        requests_df, _create_recorded_transport(spark, data_dir), strict=strict
    )
    return responses_df.select(
        "station_id", "indicator_id", "payload_id", "http_status", "outcome", "body"
    )


def fetch_live_feeds(
    spark: SparkSession,
    data_dir: str,
    services: WebServices | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Fetch both catalogs and all stations' measurements and forecasts, and return the recorded responses.

    By default, endpoints come from the ``spark.airskill.url.*`` settings and the lookback window ends now.
    """
    services, as_of = services or WebServices.from_settings(
        spark
    ), as_of or datetime.now(UTC)
    warehouse = create_warehouse(spark, data_dir, *DIMENSIONS)
    response_dfs = [
        catalog_df.select(
            "payload_id", lit(200).alias("http_status"), col("payload").alias("body")
        )
        for catalog_df in services.catalogs(warehouse, as_of)
    ]
    dimensions = read_tables(spark, data_dir, *DIMENSIONS)
    for run_id, feed in enumerate((MEASUREMENT_FEED, FORECAST_FEED), 1):
        requests_df = fetch.plan_requests(
            feed.source, *dimensions, as_of, None, POLLUTANTS, services.days
        )
        raw_table = warehouse.tables[feed.raw_table]
        transport = services.transport(feed.source)
        response_dfs.append(
            fetch.fetch_and_record_responses(
                raw_table, run_id, requests_df, transport, services.max_in_flight
            )
        )
    feed_names = ("stations", "indicators", "measurements", "forecasts")
    feed_dfs = [
        df.withColumn("feed", lit(name)) for name, df in zip(feed_names, response_dfs)
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
    ).select(
        "feed",
        "payload_id",
        "station_id",
        "indicator_id",
        "http_status",
        "error_text",
        "body",
        classify_http_status().alias("outcome"),
    )


def fetch_and_load(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Run each feed's one-week and same-day scheduled loads against recorded responses, and return one row per run."""
    warehouse = create_warehouse(spark, data_dir, "load_runs", *DIMENSIONS)
    run_summaries = []
    for days, feed in product((LOOKBACK_DAYS, 0), (MEASUREMENT_FEED, FORECAST_FEED)):
        run = fetch.fetch_and_load(
            warehouse,
            feed.source,
            as_of,
            _create_recorded_transport(spark, data_dir, feed),
            days,
        )
        outcome = {
            "run_id": run.run_id,
            "n_requests": run.n_responses,
            "exit_code": run.exit_code,
        }
        run_summaries.append({"source": feed.source, "look_back_days": days, **outcome})
    schema = "source string, look_back_days int, run_id bigint, n_requests bigint, exit_code int"
    staged_df = (
        warehouse.stg_measurements.read()
        .select("run_id")
        .union(warehouse.stg_forecasts.read().select("run_id"))
    )
    runs_df = create_literal_df(spark, schema, run_summaries).join(
        warehouse.load_runs.read(), ["source", "run_id"]
    )
    return runs_df.join(staged_df.groupBy("run_id").count(), "run_id", "left").select(
        "source",
        "look_back_days",
        "run_id",
        "n_requests",
        "status",
        "rows_loaded",
        coalesce("count", lit(0)).alias("rows_staged"),
        "error_message",
        "exit_code",
    )


def payload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every recorded response, reporting whether it would fail its load and why."""
    tables = ("measurement_payloads", "forecast_payloads")
    return validate_payloads(
        *(read_payloads(spark, data_dir, table) for table in tables)
    )


def load_measurements(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Load all recorded measurement runs into an empty staging table, and return its rows."""
    warehouse = create_warehouse(spark, data_dir)
    load_and_log_failures(
        warehouse,
        MEASUREMENT_FEED,
        read_payloads(spark, data_dir, "measurement_payloads"),
        as_of,
    )
    return warehouse.stg_measurements.read().drop("loaded_at")


def load_forecasts(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Load all recorded forecast runs into an empty staging table, and return its rows."""
    warehouse = create_warehouse(spark, data_dir)
    load_and_log_failures(
        warehouse,
        FORECAST_FEED,
        read_payloads(spark, data_dir, "forecast_payloads"),
        as_of,
    )
    return warehouse.stg_forecasts.read().drop("loaded_at")


def audited_load_ledger(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Load all recorded runs of both feeds, and return the updated ``load_runs`` audit table."""
    warehouse = create_warehouse(spark, data_dir, "load_runs")
    load_and_log_failures(
        warehouse,
        MEASUREMENT_FEED,
        read_payloads(spark, data_dir, "measurement_payloads"),
        as_of,
    )
    load_and_log_failures(
        warehouse,
        FORECAST_FEED,
        read_payloads(spark, data_dir, "forecast_payloads"),
        as_of,
    )
    return warehouse.load_runs.read().select(
        "source", "run_id", "status", "rows_loaded", "error_message"
    )


def harvest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all recorded readings permissively, emitting an error row for each failed request."""
    payloads_df = read_payloads(spark, data_dir, "measurement_payloads")
    return harvest.harvest_readings(payloads_df, read_stations(spark, data_dir))


def harvest_advertised(
    spark: SparkSession, data_dir: str, as_of: datetime = REFRESH_TIME
) -> DataFrame:
    """Fetch the ``as_of`` day's readings for every indicator the stations advertise by replaying recorded responses."""
    advertised_df = advertised_indicators(
        parse_stations(read_payloads(spark, data_dir, "station_payloads"))
    )
    requests_df = requests.build_series_requests(
        station_indicator_pairs(advertised_df), as_of, days=0
    )
    return harvest.harvest_requests(
        requests_df,
        _create_recorded_transport(spark, data_dir),
        read_stations(spark, data_dir),
    )


def station_last_hour(
    spark: SparkSession, data_dir: str, station: int | str | None = None
) -> DataFrame:
    """Return the recorded readings at the network's latest timestamp, optionally filtered by station ID or code."""
    payloads_df = read_payloads(spark, data_dir, "measurement_payloads")
    return harvest.station_last_hour(
        payloads_df, *read_tables(spark, data_dir, *DIMENSIONS), station
    )
