"""Test fetching with the real HTTP transport on the executors, stubbing only the call that opens a connection."""

import io
import json
import time
from dataclasses import replace
from itertools import accumulate
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark.errors import PySparkException

from airskill.jobs.fetch import fetch_and_load, fetch_and_record_responses
from airskill.jobs.providers import URL_CONFIG_KEYS, WebServices
from airskill.jobs.refresh import run_hourly_refresh
from airskill.plans import feeds
from airskill.session import register_pickle_by_value
from airskill.sources.harvest import harvest_requests
from airskill.sources.requests import fetch_payloads, build_measurement_requests
from airskill.sources.transports import (
    MEASUREMENT_PARAMETERS,
    HttpTransport,
    RecordedTransport,
)
from tests.awkward import write_tables
from tests.building import (
    at,
    make_station_feature,
    indicators,
    make_measurement_response,
    station,
    make_station_page,
    table,
)
from tests.comparing import collect_sorted_rows

register_pickle_by_value(__name__)

CATALOG = make_station_page(
    make_station_feature(1), make_station_feature(2), make_station_feature(3)
)


def make_http_response(body: str):
    return addinfourl(io.BytesIO(body.encode()), {}, "", 200)


def fake_urlopen(url: str, timeout: float):
    path = urlsplit(url).path
    query_params = dict(parse_qsl(urlsplit(url).query))
    if path == "/stations":
        return make_http_response(CATALOG)
    if path == "/indicators":
        return make_http_response(
            '[{"id": 23, "name": "Fine dust"}, {"id": 6, "name": "Ozone"}]'
        )
    if path == "/forecasts":
        values = {code: [7.0] for code in query_params["hourly"].split(",")}
        return make_http_response(
            json.dumps(
                {"hourly": {"time": [f"{query_params['end_date']}T00:00"], **values}}
            )
        )
    if query_params["stations"] == "2":
        raise HTTPError(url, 404, "Not Found", {}, io.BytesIO())
    if query_params["stations"] == "3":
        raise TimeoutError(f"no answer in {timeout:.0f} s")
    return make_http_response(
        json.dumps(
            [{"measured": "2025-10-20 03:00:00", "value": 5, "asked": query_params}]
        )
    )


def make_measurement_requests(spark, n_stations: int):
    stations_df = table(spark, "dim_station", map(station, range(1, n_stations + 1)))
    return build_measurement_requests(stations_df, at(22), indicator_ids=[23], days=1)


def transport(open_url, **settings) -> HttpTransport:
    url = "https://feed.invalid/readings"
    return HttpTransport(
        url, MEASUREMENT_PARAMETERS, pause_seconds=0, open_url=open_url, **settings
    )


def test_fetch_returns_one_row_per_request_and_strict_mode_raises_on_failure(spark):
    requests_df = make_measurement_requests(spark, 3)
    ok_row, http_error_row, timeout_row = (
        fetch_payloads(requests_df, transport(fake_urlopen))
        .orderBy("station_id")
        .collect()
    )
    expected_params = {
        "type": "INDICATOR",
        "stations": "1",
        "indicators": "23",
        "range": "20.10.2025,21.10.2025",
    }
    assert (ok_row.outcome, json.loads(ok_row.body)[0]["asked"]) == (
        "ok",
        expected_params,
    )
    assert (
        http_error_row.outcome,
        http_error_row.http_status,
        http_error_row.body,
    ) == ("http_error", 404, None)
    assert (timeout_row.outcome, timeout_row.error_text) == (
        "no_answer",
        "TimeoutError: no answer in 60 s",
    )
    with pytest.raises(PySparkException, match="for request"):
        fetch_payloads(requests_df, transport(fake_urlopen), strict=True).count()


def test_harvest_returns_error_rows_for_failed_requests(spark):
    measurements_df = harvest_requests(
        make_measurement_requests(spark, 3),
        transport(fake_urlopen),
        table(spark, "dim_station"),
    )
    assert collect_sorted_rows(
        measurements_df, "station_id", "value", "error_status"
    ) == [
        (1, 5.0, None),
        (2, None, "404"),
        (3, None, "TimeoutError: no answer in 60 s"),
    ]


def test_retries_transient_http_errors(spark):
    error_statuses = [503, 429]

    def flaky_urlopen(url: str, timeout: float):
        if error_statuses:
            raise HTTPError(url, error_statuses.pop(), "Busy", {}, io.BytesIO())
        return make_http_response("[]")

    for attempts, status in ((2, 503), (3, 200)):
        responses_df = fetch_payloads(
            make_measurement_requests(spark, 1),
            transport(flaky_urlopen, attempts=attempts),
        )
        assert collect_sorted_rows(responses_df, "http_status") == [(status,)]


def test_concurrent_requests_do_not_exceed_max_in_flight(spark):
    def slow_urlopen(url: str, timeout: float):
        start_time = time.time()
        time.sleep(0.03)
        return make_http_response(json.dumps([[start_time, 1], [time.time(), -1]]))

    bodies = collect_sorted_rows(
        fetch_payloads(
            make_measurement_requests(spark, 30),
            transport(slow_urlopen),
            max_in_flight=2,
        ),
        "body",
    )
    events = sorted(event for (body,) in bodies for event in json.loads(body))
    assert len(bodies) == 30
    assert max(accumulate(delta for _, delta in events)) <= 2


@pytest.fixture
def services():
    names = ("stations", "indicators", "measurements", "forecasts")
    web_services = WebServices.at(
        *(f"https://feed.invalid/{name}" for name in names), max_in_flight=1
    )
    return replace(
        web_services,
        **{
            name: replace(getattr(web_services, name), open_url=fake_urlopen)
            for name in names
        },
    )


def test_hourly_refresh_populates_empty_warehouse_from_web_services(
    spark, tmp_path, services
):
    run_hourly_refresh(
        spark, str(tmp_path), at(5), services, station_codes=["K1"], indicator_ids=[23]
    )
    assert collect_sorted_rows(spark.table("fact_air_quality_metrics")) == [
        (1, 23, 1, 2.0, 2.0, None)
    ]

    result = run_hourly_refresh(
        spark,
        str(tmp_path),
        at(6),
        services,
        station_codes=["K1", "K2"],
        indicator_ids=[23],
    )
    assert (result.exit_code, result.failed_feeds) == (1, ["monitoring"])
    warehouse = result.warehouse
    run_statuses = collect_sorted_rows(warehouse.load_runs.read(), "run_id", "status")
    assert run_statuses == [
        (1, "success"),
        (2, "success"),
        (3, "failed"),
        (4, "success"),
    ]
    assert collect_sorted_rows(
        warehouse.measurement_payloads.read(), "run_id", "http_status"
    ) == [(1, 200), (3, 200), (3, 404)]
    assert collect_sorted_rows(
        warehouse.hourly_facts.read(), "station_id", "source_run_id"
    ) == [(1, 1), (1, 4), (2, 4)]
    assert collect_sorted_rows(warehouse.test_results.read(), "test_id", "status") == [
        (i, "passed") for i in range(1, 9)
    ]


def test_run_is_marked_running_before_fetch_and_failed_on_fetch_error(warehouse):
    def failing_transport(requests_df, max_in_flight):
        (run,) = warehouse.load_runs.read().collect()
        assert (run.status, json.loads(run.params)["stations"]) == ("running", ["K1"])
        raise ConnectionError("unplugged")

    with pytest.raises(ConnectionError):
        fetch_and_load(
            warehouse, "monitoring", at(5), failing_transport, station_codes=["K1"]
        )
    assert collect_sorted_rows(
        warehouse.load_runs.read(), "status", "error_message"
    ) == [("failed", "ConnectionError: unplugged")]


def test_retry_sends_only_unfinished_chunks(spark, warehouse):
    sent_chunks = []

    def flaky_transport(requests_df, max_in_flight):
        sent_chunks.append(
            [
                station_id
                for (station_id,) in collect_sorted_rows(requests_df, "station_id")
            ]
        )
        if len(sent_chunks) == 2:
            raise ConnectionError("unplugged")
        return transport(fake_urlopen)(requests_df, max_in_flight)

    args = (
        warehouse.measurement_payloads,
        1,
        make_measurement_requests(spark, 5),
        flaky_transport,
    )
    with pytest.raises(ConnectionError):
        fetch_and_record_responses(*args, chunk_requests=2)
    assert collect_sorted_rows(
        fetch_and_record_responses(*args, chunk_requests=2), "station_id"
    ) == [(station_id,) for station_id in range(1, 6)]
    assert sent_chunks == [[1, 2], [3, 4], [3, 4], [5]]


def test_resumed_run_sends_each_request_once_when_new_station_sorts_first(
    spark, warehouse
):
    payload_table = warehouse.measurement_payloads
    requests_df = make_measurement_requests(spark, 4)
    fetch_and_record_responses(
        payload_table,
        1,
        requests_df.filter("station_id IN (2, 3)"),
        transport(fake_urlopen),
    )
    responses = collect_sorted_rows(
        fetch_and_record_responses(
            payload_table, 1, requests_df, transport(fake_urlopen)
        ),
        "payload_id",
        "station_id",
    )
    assert [
        (payload_id - responses[0][0], station_id)
        for payload_id, station_id in responses
    ] == [(0, 2), (1, 3), (2, 1), (3, 4)]


def test_recorded_responses_are_scanned_once_regardless_of_request_count(
    spark, warehouse
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    recorded_df = table(
        spark,
        "measurement_payloads",
        [make_measurement_response(i, 1, [], station_id=i) for i in range(9)],
    )
    recorded_transport = RecordedTransport(
        recorded_df.mapInArrow(count_scanned_rows, recorded_df.schema), ["station_id"]
    )
    responses_df = fetch_and_record_responses(
        warehouse.measurement_payloads,
        1,
        make_measurement_requests(spark, 20),
        recorded_transport,
        chunk_requests=2,
    )
    assert collect_sorted_rows(responses_df, "station_id", "http_status") == [
        (i, 200 if i < 9 else None) for i in range(1, 21)
    ]
    assert rows_scanned.value == 9


def test_scheduled_loads_require_valid_responses_for_all_active_stations(
    spark, tmp_path
):
    duplicate_measurements = [("2025-10-30 03:00:00", 1), ("2025-10-30 03:00:00", 2)]
    bodies = [(23, "cut"), *((row[0], duplicate_measurements) for row in indicators())]
    responses = [
        (
            payload_id,
            1,
            1,
            indicator_id,
            *make_measurement_response(payload_id, 1, body)[4:],
        )
        for payload_id, (indicator_id, body) in enumerate(bodies)
    ]
    tables = {
        "dim_station": [station(1), (*station(2)[:6], False)],
        "dim_indicator": indicators(),
        "load_runs": [(7, "forecast", at(0), None, "running")],
        "measurement_payloads": responses,
    }
    loads_df = feeds.fetch_and_load(spark, write_tables(spark, str(tmp_path), tables))
    assert collect_sorted_rows(
        loads_df.withColumn("error_message", loads_df.error_message.isNotNull())
    ) == [
        ("forecast", 0, 11, 1, "failed", None, 0, True, 1),
        ("forecast", 7, 9, 1, "failed", None, 0, True, 1),
        ("monitoring", 0, 10, 5, "success", 10, 5, False, 0),
        ("monitoring", 7, 8, 5, "failed", None, 0, True, 1),
    ]


def test_from_settings_requires_all_four_urls(spark):
    session = spark.newSession()
    for config_key in URL_CONFIG_KEYS:
        with pytest.raises(ValueError, match=config_key):
            WebServices.from_settings(session)
        session.conf.set(config_key, f"https://feed.invalid/{config_key}")
    assert WebServices.from_settings(session).forecasts.url.endswith("url.forecasts")


def test_live_fetch_records_response_for_every_request(spark, warehouse, services):
    responses_df = feeds.fetch_live_feeds(spark, warehouse.root, services, at(5))
    assert collect_sorted_rows(responses_df, "feed", "station_id", "outcome") == [
        ("forecasts", 1, "ok"),
        ("forecasts", 2, "ok"),
        ("indicators", None, "ok"),
        *[("measurements", 1, "ok")] * 5,
        *[("measurements", 2, "http_error")] * 5,
        ("stations", None, "ok"),
    ]
    assert collect_sorted_rows(responses_df.filter("feed = 'stations'"), "body") == [
        (CATALOG,)
    ]
