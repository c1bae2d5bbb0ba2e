"""Recorded responses of the measurement and the forecast feed: judging them and taking them apart.

``decode_*`` reads each body once, with a declared schema. ``inspect_*`` decodes and adds a ``verdict`` and
``n_entries``. ``parse_*`` turns decoded responses that are known to be good into rows. Times and values are
declared as text, because the feeds quote some numbers and a bad entry must be told from a bad document.
"""

from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_zip,
    col,
    exists,
    forall,
    from_json,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from airskill.domain import (
    FORECAST_CODES,
    FORECAST_SOURCE,
    LOCAL_ZONE,
    MONITORING_SOURCE,
)
from airskill.functions.documents import parse_json_strict, to_raw_json
from airskill.functions.numbers import parse_finite_double
from airskill.functions.times import (
    TIMESTAMP_MINUTES_PATTERN,
    local_to_utc,
    parse_timestamp_ntz,
)
from airskill.operators.relational import with_columns_evaluated_once

OK = "ok"
ALL_FORECAST_CODES = tuple(FORECAST_CODES.values())


def classify_http_status() -> Column:
    """``no_answer``, ``http_error`` or ``ok``, from ``http_status`` alone."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .otherwise(OK)
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Each recorded payload once, however often it was delivered."""
    return payloads.dropDuplicates(["payload_id"])


def filter_valid_responses(inspected: DataFrame) -> DataFrame:
    """The inspected responses that can be parsed."""
    return inspected.filter(col("verdict") == OK)


def _parse_response_body(schema: str) -> Column:
    return when(col("http_status") == 200, parse_json_strict(col("body"), schema))


def _is_invalid_value(text: Column) -> Column:
    return text.isNotNull() & parse_finite_double(text).isNull()


def _with_validation_result(
    rows: DataFrame,
    shaped: Column,
    bad_time: Column,
    bad_value: Column,
    n_entries: Column,
) -> DataFrame:
    verdict = (
        when(classify_http_status() != OK, classify_http_status())
        .when(~shaped, "bad_shape")
        .when(bad_time, "bad_time")
        .when(bad_value, "bad_value")
        .otherwise(OK)
    )
    return with_columns_evaluated_once(
        rows, verdict=verdict, n_entries=when(shaped, n_entries).cast("bigint")
    )


def decode_measurements(
    payloads: DataFrame, fields: Collection[str] = ("measured", "value")
) -> DataFrame:
    """Add ``items``, which is null unless the response was delivered and is a JSON array of objects."""
    item = ", ".join(f"{name}:string" for name in fields)
    parsed = with_columns_evaluated_once(
        payloads, items=_parse_response_body(f"array<struct<{item}>>")
    )
    return parsed.withColumn("items", when(forall("items", isnotnull), col("items")))


def validate_measurements(payloads: DataFrame) -> DataFrame:
    """Judge measurement responses. Every item needs a valid time, and a finite value if it has one."""
    items = col("items")
    return _with_validation_result(
        decode_measurements(payloads),
        shaped=items.isNotNull(),
        bad_time=exists(
            items["measured"], lambda text: parse_timestamp_ntz(text).isNull()
        ),
        bad_value=exists(items["value"], _is_invalid_value),
        n_entries=array_size(items),
    )


def with_raw_items(inspected: DataFrame) -> DataFrame:
    """Add ``raw_items``: the JSON text of each item of a good measurement response."""
    return inspected.withColumn(
        "raw_items", when(col("verdict") == OK, from_json("body", "array<string>"))
    )


def parse_measurements(decoded: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per item of each good response, with its time in UTC and, given ``raw_items``, its text as ``raw``.

    Station and indicator are those of the request, whatever the item claims.
    """
    lists = [col("items.measured").alias("time"), col("items.value").alias("text")]
    if keep_raw := "raw_items" in decoded.columns:
        lists.append(col("raw_items").alias("raw"))
    entries = decoded.select(
        "payload_id",
        "run_id",
        "station_id",
        "indicator_id",
        posexplode(arrays_zip(*lists)).alias("position", "entry"),
    )
    return entries.select(
        "payload_id",
        "position",
        "run_id",
        "station_id",
        "indicator_id",
        local_to_utc(col("entry.time"), zone).alias("measured_at"),
        col("entry.text").cast("double").alias("value"),
        *(["entry.raw"] if keep_raw else []),
    )


def decode_forecasts(
    payloads: DataFrame, codes: Collection[str] = ALL_FORECAST_CODES
) -> DataFrame:
    """Add ``hourly``, with the array ``time`` and one array per code; null if the body is unreadable."""
    arrays = ", ".join(f"`{name}`:array<string>" for name in ("time", *codes))
    return with_columns_evaluated_once(
        payloads,
        hourly=_parse_response_body(f"struct<hourly:struct<{arrays}>>")["hourly"],
    )


def validate_forecasts(
    payloads: DataFrame, codes: Collection[str] = ALL_FORECAST_CODES
) -> DataFrame:
    """Judge forecast responses. Each code's array is matched with ``time`` up to the shorter of the two."""
    times = col("hourly.time")
    series = [col("hourly")[code] for code in codes]
    lengths = [least(array_size(times), array_size(values)) for values in series]
    matched_times = F.slice(times, 1, array_max(array(*lengths)))
    return _with_validation_result(
        decode_forecasts(payloads, codes),
        shaped=reduce(
            and_, (values.isNotNull() for values in series), times.isNotNull()
        ),
        bad_time=exists(
            matched_times,
            lambda text: parse_timestamp_ntz(text, TIMESTAMP_MINUTES_PATTERN).isNull(),
        ),
        bad_value=reduce(
            or_,
            (
                exists(F.slice(v, 1, n), _is_invalid_value)
                for v, n in zip(series, lengths)
            ),
        ),
        n_entries=sum(lengths),
    )


def parse_forecasts(
    decoded: DataFrame, codes: Collection[str] = ALL_FORECAST_CODES
) -> DataFrame:
    """Unpivot the parallel arrays of each good response into one row per code and time."""
    times = col("hourly.time")

    def series(code: str) -> Column:
        values = col("hourly")[code]
        zipped = arrays_zip(times.alias("time"), values.alias("text"))
        matched = F.slice(zipped, 1, least(array_size(times), array_size(values)))
        return struct(lit(code).alias("indicator_code"), matched.alias("entries"))

    request = ["payload_id", "run_id", "station_id"]
    per_code = decoded.select(*request, inline(array(*map(series, codes))))
    entries = per_code.select(
        *request, "indicator_code", posexplode("entries").alias("position", "entry")
    )
    time = col("entry.time")
    value = col("entry.text").cast("double")
    return entries.select(
        *request,
        "position",
        "indicator_code",
        local_to_utc(time, "UTC", TIMESTAMP_MINUTES_PATTERN).alias("forecast_at"),
        value.alias("value"),
        to_raw_json(time=time, value=value, code=col("indicator_code")).alias("raw"),
    )


def validate_payloads(
    measurement_payloads: DataFrame, forecast_payloads: DataFrame
) -> DataFrame:
    """The verdict on every response of both feeds, which tells what would fail a load and why."""

    def verdicts(inspected: DataFrame, source: str) -> DataFrame:
        columns = ["payload_id", "run_id", "station_id", "verdict", "n_entries"]
        return inspected.select(lit(source).alias("source"), *columns)

    measurements = verdicts(
        validate_measurements(measurement_payloads), MONITORING_SOURCE
    )
    # Repeated deliveries are dropped last, so that verdicts are shuffled rather than bodies.
    return measurements.unionByName(
        verdicts(validate_forecasts(forecast_payloads), FORECAST_SOURCE)
    ).distinct()
