"""Outlier-robust linear calibration using least absolute deviations (LAD) regression.

A full series is never collected into one task, regardless of its length: Spark aggregates it into weighted
grid-cell centroids. The optimal error on the centroids is a lower bound for the optimal error on the pairs, so
comparing it with the fitted line's actual error bounds the optimality gap. Until the gap is within tolerance,
every cell is split along the line and the fit is repeated. See Park and Klabjan, "An aggregate and iterative
disaggregate algorithm with proven optimality in machine learning" (2016).
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    signum,
    struct,
    transform,
    when,
)

from airskill.functions.numbers import log_bucket
from airskill.functions.scores import varies
from airskill.operators.corrections import corrected_error
from airskill.operators.relational import lookup_join
from airskill.operators.series import filter_complete_pairs
from airskill.schemas import SERIES_KEY
from airskill.session import create_literal_df, materialize, register_pickle_by_value

_FIT_SCHEMA = "station_id bigint, indicator_id bigint, intercept double, slope double, mae_fitted double"
_POINT_COLUMNS = ["forecast_value", "measured_value"]
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def fit_lad_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the intercept, slope and weighted mean absolute error (MAE) of the LAD line, within 0.01% of optimal.

    Uses golden-section search: for a fixed slope the optimal intercept is a median, and the MAE is convex in the slope.
    """
    normalized_weights = weights / weights.sum()

    def compute_mae_and_median(values: np.ndarray) -> tuple[float, float]:
        order = np.argsort(values)
        median = values[
            order[np.searchsorted(np.cumsum(normalized_weights[order]), 0.5)]
        ]
        return float((normalized_weights * np.abs(values - median)).sum()), float(
            median
        )

    def evaluate_slope(slope: float) -> tuple[float, float, float]:
        return *compute_mae_and_median(y - slope * x), slope

    # The MAE changes by at most x_spread per unit of slope, and no slope outside [low, high] improves on slope 0.
    x_spread = compute_mae_and_median(x)[0]
    y_spread = compute_mae_and_median(y)[0]
    high = 2 * y_spread / x_spread if x_spread else 0.0
    low = -high
    left = evaluate_slope(high - _INVERSE_GOLDEN_RATIO * (high - low))
    right = evaluate_slope(low + _INVERSE_GOLDEN_RATIO * (high - low))
    while (high - low) * x_spread > 1e-4 * min(left, right)[0] + 1e-12 * y_spread:
        if left < right:
            high, right = right[2], left
            left = evaluate_slope(high - _INVERSE_GOLDEN_RATIO * (high - low))
        else:
            low, left = left[2], right
            right = evaluate_slope(low + _INVERSE_GOLDEN_RATIO * (high - low))
    mae, intercept, slope = min(left, right)
    return intercept, slope, mae


def _fit_series(points: pa.Table) -> pa.Table:
    line = fit_lad_line(
        *(points[column].to_numpy() for column in (*_POINT_COLUMNS, "weight"))
    )
    key = {column: points[column][:1] for column in SERIES_KEY}
    return pa.table(
        key
        | {
            name: [value]
            for name, value in zip(("intercept", "slope", "mae_fitted"), line)
        }
    )


def _fit_lines(points: DataFrame) -> DataFrame:
    register_pickle_by_value(__name__)
    return (
        points.select(*SERIES_KEY, *_POINT_COLUMNS, "weight")
        .groupBy(*SERIES_KEY)
        .applyInArrow(_fit_series, _FIT_SCHEMA)
    )


def _filter_pairs_by_series(series_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    return lookup_join(pairs_df, series_df, SERIES_KEY, "ts_hour")


def _grid_index(column: str) -> Column:
    return greatest(lit(-160), least(lit(160), log_bucket(col(column), 16)))


def _residual_sign(line: Column) -> Column:
    return signum(
        line["intercept"]
        + line["slope"] * col("forecast_value")
        - col("measured_value")
    )


def _fit_to_tolerance(
    pairs_df: DataFrame, series_df: DataFrame, tolerance: float
) -> DataFrame:
    pending_df = series_df.select(
        *SERIES_KEY,
        array().cast("array<struct<intercept:double,slope:double>>").alias("cuts"),
    )
    converged_dfs = [create_literal_df(series_df.sparkSession, _FIT_SCHEMA)]
    while not pending_df.isEmpty():
        cell_key = [
            *map(_grid_index, _POINT_COLUMNS),
            transform("cuts", _residual_sign),
        ]
        centroids_df = (
            _filter_pairs_by_series(pending_df, pairs_df)
            .groupBy(*SERIES_KEY, *cell_key)
            .agg(
                count("*").alias("weight"),
                *(avg(column).alias(column) for column in _POINT_COLUMNS),
            )
        )
        fits_df = materialize(
            _fit_lines(centroids_df)
            .withColumnRenamed("mae_fitted", "mae_bound")
            .join(pending_df, SERIES_KEY)
        )
        errors_df = (
            _filter_pairs_by_series(fits_df, pairs_df)
            .groupBy(*SERIES_KEY)
            .agg(avg(F.abs(corrected_error())).alias("mae_fitted"))
        )
        evaluated_df = materialize(fits_df.join(errors_df, SERIES_KEY))

        has_converged = col("mae_fitted") <= (1 + tolerance) * col("mae_bound") + 1e-7
        converged_dfs.append(
            evaluated_df.filter(has_converged).drop("mae_bound", "cuts")
        )
        cuts = array_append("cuts", struct("intercept", "slope"))
        pending_df = evaluated_df.filter(~has_converged).select(
            *SERIES_KEY, cuts.alias("cuts")
        )
    return reduce(DataFrame.unionByName, converged_dfs)


def robust_calibration(
    pairs_df: DataFrame, min_pairs: int = 24, tolerance: float = 0.005
) -> DataFrame:
    """Fit ``intercept + slope * forecast`` to the measurements of each series, minimizing absolute error.

    ``mae_fitted`` is within a relative ``tolerance`` of the optimum and never exceeds ``mae_raw``. A series
    needs at least ``min_pairs`` complete pairs and two distinct forecasts. All complete pairs are used.
    """
    complete_df = materialize(
        filter_complete_pairs(pairs_df).select(
            *SERIES_KEY, "ts_hour", *_POINT_COLUMNS, "abs_error"
        )
    )
    stats_df = complete_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("n"),
        avg("abs_error").alias("mae_raw"),
        varies("forecast_value").alias("varies"),
    )
    series_df = materialize(
        stats_df.filter((col("n") >= min_pairs) & col("varies")).drop("varies")
    )
    fits_df = _fit_to_tolerance(complete_df, series_df, tolerance)

    improves_mae = col("mae_fitted") < col("mae_raw")
    return series_df.join(fits_df, SERIES_KEY).select(
        *series_df.columns,
        when(improves_mae, col("intercept")).otherwise(0.0).alias("intercept"),
        when(improves_mae, col("slope")).otherwise(1.0).alias("slope"),
        least("mae_fitted", "mae_raw").alias("mae_fitted"),
    )
