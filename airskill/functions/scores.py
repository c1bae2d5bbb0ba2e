"""Aggregate expressions for scoring forecasts. Both values of each input pair must be non-null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def varies(column: Column | str) -> Column:
    """Return whether a group has at least two distinct values."""
    return F.min(column) < F.max(column)


def pearson_corr(x: Column | str, y: Column | str) -> Column:
    """Return Pearson's r, or null if either column is constant.

    The built-in ``corr`` fails on a constant column, and merging partial aggregates can leave its variance
    slightly nonzero due to rounding, so constant columns are detected by comparing min and max.
    """
    return when(
        varies(x) & varies(y),
        correlation_from_moments(covar_pop(x, y), var_pop(x), var_pop(y)),
    )


def correlation_from_moments(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Compute Pearson's r from second moments, clamped to [-1, 1] to guard against rounding errors."""
    r = try_divide(covariance, sqrt(variance_x * variance_y))
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def mean_error_metrics(error: Column | str = "diff") -> list[Column]:
    """Return the ``mae`` and ``bias`` aggregates of an error column."""
    return [avg(F.abs(error)).alias("mae"), avg(error).alias("bias")]
