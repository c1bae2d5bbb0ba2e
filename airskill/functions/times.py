"""Epoch hour helpers, time zone conversion and strict timestamp parsing.

Everything is computed from epoch offsets, so results are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    raise_error,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from airskill.domain import LOCAL_ZONE

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Accepted timestamp formats: yyyy-MM-dd HH:mm:ss for readings, yyyy-MM-ddTHH:mm for forecasts.
TIMESTAMP_SECONDS_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
TIMESTAMP_MINUTES_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"

_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return lit(as_utc(dt))


def to_epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor(unix_seconds(ts) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the start timestamp of an hour produced by :func:`to_epoch_hour`."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(ts))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def to_epoch_week(day: Column) -> Column:
    """Return the number of whole weeks from Monday 1969-12-29 to ``day``."""
    return floor((unix_date(day) + 3) / 7)


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date of ``ts`` in ``zone``."""
    return utc_date(from_utc_timestamp(ts, zone))


def local_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour of day (0 to 23) of ``ts`` in ``zone``."""
    return pmod(to_epoch_hour(from_utc_timestamp(ts, zone)), lit(24)).cast("int")


def utc_offset_hours(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the UTC offset (local time minus UTC) of ``zone`` at ``ts``, in whole hours."""
    offset = unix_seconds(from_utc_timestamp(ts, zone)) - unix_seconds(ts)
    return (offset / SECONDS_PER_HOUR).cast("int")


def utc_to_local(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert ``ts`` to the local time in ``zone``, as a ``timestamp_ntz``."""
    micros = unix_micros(from_utc_timestamp(ts, zone))
    return timestamp_add("MICROSECOND", micros, expr(_NTZ_EPOCH_SQL))


def parse_timestamp_ntz(
    text: Column, layout: str = TIMESTAMP_SECONDS_PATTERN
) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``, returning null unless it matches ``layout`` and is a valid datetime."""
    return when(text.rlike(layout), text.try_cast("timestamp_ntz"))


def local_to_utc(
    text: Column, zone: str = LOCAL_ZONE, layout: str = TIMESTAMP_SECONDS_PATTERN
) -> Column:
    """Parse ``text`` as a local time in ``zone`` and convert it to UTC, raising an error on invalid input.

    Ambiguous times in the autumn DST overlap resolve to their first occurrence. Nonexistent times in the
    spring DST gap use the standard-time offset.
    """
    parse_error = raise_error(
        concat(lit("not a valid time: "), coalesce(text, lit("null")))
    )
    seconds = (parse_timestamp_ntz(text, layout) - expr(_NTZ_EPOCH_SQL)).cast("bigint")
    return to_utc_timestamp(timestamp_seconds(coalesce(seconds, parse_error)), zone)
