"""Forecast bias correction based on each series' own history."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    row_number,
    struct,
    try_divide,
    var_pop,
)

from airskill.functions.scores import varies
from airskill.functions.times import timestamp_lit
from airskill.operators.relational import lookup_join
from airskill.operators.sequences import BLOCK_HOURS, hour_block, rows_before
from airskill.operators.series import filter_complete_pairs
from airskill.schemas import PAIR_KEY, SERIES_KEY
from airskill.session import materialize


def corrected_error() -> Column:
    """Return the residual error after correcting the forecast with ``intercept`` and ``slope``."""
    return (
        col("intercept") + col("slope") * col("forecast_value") - col("measured_value")
    )


def linear_bias_correction(
    pairs_df: DataFrame, test_from: datetime, min_train: int = 24
) -> DataFrame:
    """Fit a least-squares line per series on the hours before ``test_from`` and evaluate it on the remaining hours.

    A series needs at least ``min_train`` training pairs containing at least two distinct forecasts.
    """
    complete_df = filter_complete_pairs(pairs_df)
    is_test = col("ts_hour") >= timestamp_lit(test_from)
    slope = try_divide(
        covar_pop("measured_value", "forecast_value"), var_pop("forecast_value")
    )
    fits_df = (
        complete_df.filter(~is_test)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_train"),
            varies("forecast_value").alias("varies"),
            (avg("measured_value") - slope * avg("forecast_value")).alias("intercept"),
            slope.alias("slope"),
        )
    )
    valid_fits_df = materialize(
        fits_df.filter((col("n_train") >= min_train) & col("varies")).drop("varies")
    )
    scores_df = (
        lookup_join(complete_df.filter(is_test), valid_fits_df, SERIES_KEY, "ts_hour")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_test"),
            avg("abs_error").alias("mae_raw"),
            avg(F.abs(corrected_error())).alias("mae_corrected"),
        )
    )
    return valid_fits_df.join(scores_df, SERIES_KEY, "left").select(
        *SERIES_KEY,
        "n_train",
        coalesce("n_test", lit(0)).alias("n_test"),
        "intercept",
        "slope",
        "mae_raw",
        "mae_corrected",
    )


def adaptive_bias_correction(pairs_df: DataFrame, decay: float = 0.9) -> DataFrame:
    """Correct each forecast by the exponentially weighted moving average (EWMA) of prior errors in its series.

    The estimate starts at 0 and is updated after each pair as ``next = decay * estimate + (1 - decay) * error``.
    This recurrence is linear, so it can be solved exactly in blocks: a running sum gives the contribution
    within each block, and a fold over one summary row per block gives each block's initial estimate.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    # Errors within a block are scaled by decay ** -step, so cap the block size to stay well clear of double overflow.
    block_hours = max(1, min(BLOCK_HOURS, int(-150 / math.log10(decay))))
    block_key = [*SERIES_KEY, "block"]
    step = col("step")

    blocked_df = filter_complete_pairs(pairs_df).withColumn(
        "block", hour_block(hours=block_hours)
    )
    numbered_df = blocked_df.withColumn(
        "step", row_number().over(Window.partitionBy(*block_key).orderBy("ts_hour"))
    )
    scaled_df = numbered_df.withColumn(
        "scaled", (1 - decay) * col("diff") * F.pow(decay, -step)
    )

    block_decay = F.pow(decay, count("*"))
    block_update = struct(
        block_decay.alias("kept"), (block_decay * F.sum("scaled")).alias("added")
    )
    prior_updates = collect_list("effect").over(rows_before(SERIES_KEY, "block"))
    block_updates_df = (
        scaled_df.groupBy(*block_key)
        .agg(block_update.alias("effect"))
        .withColumn("effects", prior_updates)
    )
    initial_estimate = aggregate(
        "effects", lit(0.0), lambda acc, update: acc * update["kept"] + update["added"]
    )

    running_sum = coalesce(
        F.sum("scaled").over(rows_before(block_key, "ts_hour")), lit(0.0)
    )
    joined_df = scaled_df.withColumn("within", running_sum).join(
        block_updates_df.select(*block_key, initial_estimate.alias("start")), block_key
    )
    bias_estimate = F.pow(decay, step - 1) * (col("start") + col("within"))
    corrected_value = col("forecast_value") - bias_estimate
    return joined_df.select(
        *PAIR_KEY,
        bias_estimate.alias("bias_estimate"),
        corrected_value.alias("corrected_value"),
        (corrected_value - col("measured_value")).alias("corrected_error"),
    )
