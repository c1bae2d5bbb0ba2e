"""Replay and live HTTP transports for :func:`airskill.sources.requests.fetch_payloads`."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit, url_encode, when
from pyspark.sql.types import StructType

from airskill.operators.relational import keep_last, lookup_join
from airskill.schemas import RESPONSE_SCHEMA
from airskill.session import register_pickle_by_value

# Map each service's query parameters to the request columns that supply their values.
CATALOG_PARAMETERS = {"type": "request_type"}
MEASUREMENT_PARAMETERS = {
    "type": "request_type",
    "stations": "station_id",
    "indicators": "indicator_id",
    "range": "date_range",
}
FORECAST_PARAMETERS = {
    name: name
    for name in (
        "latitude",
        "longitude",
        "hourly",
        "start_date",
        "end_date",
        "timezone",
        "domains",
    )
}

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "error_text": pa.string(), "body": pa.string()}
)
_RETRYABLE_STATUSES = {None, 429, 500, 502, 503, 504}
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class RecordedTransport:
    """Joins each request to the latest recorded response that matches on ``keys``, and adds its ``payload_id``.

    Replay sends no requests, so it satisfies any concurrency limit.
    """

    recordings: DataFrame
    keys: Sequence[str]
    replays = True

    def __call__(self, requests_df: DataFrame, max_in_flight: int) -> DataFrame:
        join_keys = list(self.keys)
        request_types = dict(requests_df.dtypes)
        recordings_df = self.recordings.withColumns(
            {key: col(key).cast(request_types[key]) for key in join_keys}
        )
        matched_df = lookup_join(
            recordings_df,
            requests_df.select(join_keys),
            join_keys,
            "payload_id",
            "left_semi",
        )
        responses_df = matched_df.select(
            *join_keys, "fetched_at", "payload_id", *_RESPONSE_ARROW_SCHEMA.names
        )
        latest_df = keep_last(
            responses_df, join_keys, ["fetched_at", "payload_id"]
        ).drop("fetched_at")
        error_text = when(isnull("payload_id"), "not recorded").otherwise(
            col("error_text")
        )
        return requests_df.join(latest_df, join_keys, "left").withColumn(
            "error_text", error_text
        )


@dataclass(frozen=True)
class HttpTransport:
    """Sends each request as an HTTP GET from the executors. Failures are returned as rows instead of raised.

    Each task sends one request at a time, so the task count limits concurrency. Every evaluation of the
    DataFrame resends the requests, so write the result to a table before using it.
    """

    url: str
    parameters: Mapping[str, str]
    timeout_seconds: float = 60.0
    attempts: int = 3
    pause_seconds: float = 1.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self, requests_df: DataFrame, max_in_flight: int) -> DataFrame:
        register_pickle_by_value(__name__)
        with_url_df = requests_df.withColumn("url", self._address()).repartition(
            max_in_flight, "url"
        )
        schema = StructType([*with_url_df.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
        return with_url_df.mapInArrow(self._answer_batches, schema)

    def _address(self) -> Column:
        query_params = [
            concat(lit(f"{name}="), url_encode(col(column).cast("string")))
            for name, column in self.parameters.items()
        ]
        return concat(
            lit(self.url + ("&" if "?" in self.url else "?")),
            concat_ws("&", *query_params),
        )

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                requests = batch.slice(offset, _RESPONSES_PER_BATCH)
                responses = pa.RecordBatch.from_pylist(
                    [self._get(url.as_py()) for url in requests["url"]],
                    _RESPONSE_ARROW_SCHEMA,
                )
                yield pa.record_batch(
                    requests.columns + responses.columns,
                    requests.column_names + responses.column_names,
                )

    def _get(self, url: str) -> dict:
        response = self._get_once(url)
        for retry in range(self.attempts - 1):
            if response.get("http_status") not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.pause_seconds * 2**retry)
            response = self._get_once(url)
        return response

    def _get_once(self, url: str) -> dict:
        try:
            with self.open_url(url, timeout=self.timeout_seconds) as response:
                return {
                    "http_status": response.status,
                    "body": response.read().decode("utf-8-sig"),
                }
        except urllib.error.HTTPError as http_error:
            http_error.close()
            return {"http_status": http_error.code}
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as error:
            return {"error_text": f"{type(error).__name__}: {error}"}
