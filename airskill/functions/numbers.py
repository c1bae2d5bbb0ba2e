"""Number parsing and numeric helpers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    floor,
    forall,
    lit,
    log1p,
    raise_error,
    regexp_extract,
    signum,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from airskill.domain import NOISE_TOLERANCE

_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_INTEGER_PATTERN = r"[+-]?\d+"


def parse_finite_double(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null for invalid input such as ``12,5`` or ``NaN``."""
    number = text.try_cast("double")
    return when(
        text.rlike(rf"^\s*{_NUMBER_PATTERN}\s*\z")
        & (F.abs(number) <= sys.float_info.max),
        number,
    )


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null for invalid input."""
    return when(text.rlike(rf"^{_INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def parse_coordinates(text: Column) -> Column:
    """Parse a ``[lon, lat]`` string into a struct, returning null unless it contains exactly two numbers."""
    pattern = rf"^\s*\[\s*({_NUMBER_PATTERN})\s*,\s*({_NUMBER_PATTERN})\s*\]\s*\z"
    lon, lat = (
        regexp_extract(text, pattern, group).try_cast("double") for group in (1, 2)
    )
    return when(text.rlike(pattern), struct(lon.alias("lon"), lat.alias("lat")))


def parse_id_list(text: Column, strict: bool = True) -> Column:
    """Parse comma-separated integers into an array, skipping blank tokens.

    Null, blank and ``nan`` input yields an empty array. Any other non-integer token raises an error, or makes
    the result null if ``strict`` is false.
    """
    cleaned = when(~text.rlike(r"(?i)^ *nan *\z"), text).otherwise("")
    tokens = array_remove(transform(split(cleaned, ","), lambda token: trim(token)), "")
    ids = transform(tokens, parse_long)
    valid_ids = when(forall(ids, lambda x: x.isNotNull()), ids)
    return (
        valid_ids.otherwise(raise_error(concat(lit("not a list of ids: "), text)))
        if strict
        else valid_ids
    )


def clamp_noise(value: Column, tolerance: float = NOISE_TOLERANCE) -> Column:
    """Clamp negatives within ``tolerance`` to zero. Lower values are real faults, left for the quality checks."""
    return when((value < 0) & (value >= -tolerance), 0.0).otherwise(value)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def log_bucket(value: Column, resolution: int) -> Column:
    """Return a monotonically non-decreasing log-scale bucket index, with ``resolution`` buckets per factor of e.

    Concentrations and delays span orders of magnitude, so log-scale buckets distribute them evenly.
    """
    return floor(signum(value) * log1p(F.abs(value)) * resolution)
