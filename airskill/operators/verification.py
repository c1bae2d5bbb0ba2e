"""Forecast error metrics by series, hour of day, period, station type and grid cell.

``pairs`` is always the result of :func:`airskill.operators.series.build_pairs`. Only complete pairs are
scored, and error is defined as the forecast minus the measured value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    create_map,
    date_add,
    desc,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from airskill.domain import FORECAST, LOCAL_ZONE, MEASURED
from airskill.functions.scores import (
    correlation_from_moments,
    mean_error_metrics,
    pearson_corr,
)
from airskill.functions.text import normalize_station_type
from airskill.functions.times import local_date, local_hour, utc_date
from airskill.operators.quantiles import classify_iqr_outlier, quartiles
from airskill.operators.relational import (
    drop_null_rows,
    repartition_by_keys,
    lookup_join,
    top_k_per_key,
)
from airskill.operators.sequences import with_block_overlap
from airskill.operators.series import filter_complete_pairs
from airskill.schemas import FACT_KEY, PAIR_KEY, SERIES_KEY
from airskill.session import materialize

_MOMENT_COLUMNS = ("ff", "fm", "mm")


def _correlation() -> Column:
    return pearson_corr("forecast_value", "measured_value").alias("correlation")


def forecast_metrics(pairs: DataFrame) -> DataFrame:
    """Compute observation count, mean absolute error, bias and correlation per station and indicator."""
    n_observations = count("*").alias("n_observations")
    return (
        filter_complete_pairs(pairs)
        .groupBy(*SERIES_KEY)
        .agg(n_observations, *mean_error_metrics(), _correlation())
    )


def hourly_error(pairs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the mean signed error per series and local hour of day, omitting hours with no complete pair."""
    by_hour = filter_complete_pairs(pairs).groupBy(
        *SERIES_KEY, local_hour("ts_hour", zone).alias("hour_local")
    )
    return by_hour.agg(avg("diff").alias("avg_error"), count("*").alias("n"))


def approx_error_quantiles(
    pairs: DataFrame, zone: str = LOCAL_ZONE, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the absolute error per indicator and local hour of day.

    The estimates come from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("abs_error", list(quantiles.values()), accuracy)
    by_hour = filter_complete_pairs(pairs).groupBy(
        "indicator_id", local_hour("ts_hour", zone).alias("hour_local")
    )
    return by_hour.agg(
        count("*").alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def screened_metrics(
    pairs: DataFrame, min_observations: int = 48, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Compute error metrics excluding measurement outliers, for series with at least ``min_observations`` pairs left.

    ``mae_all`` includes the outliers, to show the effect of removing them.
    """
    complete_pairs = materialize(filter_complete_pairs(pairs))
    with_quartiles = lookup_join(
        complete_pairs,
        quartiles(complete_pairs, SERIES_KEY, "measured_value"),
        SERIES_KEY,
        "ts_hour",
    )
    flagged = with_quartiles.withColumn(
        "is_kept", classify_iqr_outlier(col("measured_value"), iqr_multiplier).isNull()
    )

    def mask_outliers(column: str) -> Column:
        return when(col("is_kept"), col(column))

    metrics = flagged.groupBy(*SERIES_KEY).agg(
        count_if("is_kept").alias("n_observations"),
        count_if(~col("is_kept")).alias("n_outliers"),
        *mean_error_metrics(mask_outliers("diff")),
        pearson_corr(
            mask_outliers("forecast_value"), mask_outliers("measured_value")
        ).alias("correlation"),
        avg("abs_error").alias("mae_all"),
    )
    return metrics.filter(col("n_observations") >= min_observations)


def metrics_by_station_type(pairs: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Compute pooled error metrics per indicator, by station type (scope ``type``) and overall (scope ``network``)."""
    group_key = ["indicator_id", "scope", "station_type"]
    station_types = dim_station.select(
        "station_id", col("station_type").alias("stored_type")
    )
    scopes = create_map(
        lit("type"),
        normalize_station_type(col("stored_type")),
        lit("network"),
        lit("ALL"),
    )
    moments_with_type = score_moments(pairs).join(station_types, "station_id", "left")
    scoped_moments = materialize(
        moments_with_type.select("*", explode(scopes).alias("scope", "station_type"))
    )
    return pooled_scores(scoped_moments, group_key, "station_id").withColumnRenamed(
        "n_parts", "n_stations"
    )


def score_moments(pairs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute mergeable moments of the forecast (``f``) and measurement (``m``) per series and ``extra_keys``."""
    value_cols = {"f": "forecast_value", "m": "measured_value"}
    agg_funcs = {"mean": avg, "min": F.min, "max": F.max}
    return (
        filter_complete_pairs(pairs)
        .groupBy(*SERIES_KEY, *extra_keys)
        .agg(
            count("*").alias("n"),
            *mean_error_metrics(),
            avg(col("diff") * col("diff")).alias("mse"),
            *(
                agg_func(column).alias(f"{stat}_{suffix}")
                for suffix, column in value_cols.items()
                for stat, agg_func in agg_funcs.items()
            ),
            *(
                covar_pop(value_cols[a], value_cols[b]).alias(f"cov_{a}{b}")
                for a, b in _MOMENT_COLUMNS
            ),
        )
    )


def pooled_scores(
    moments: DataFrame, group_key: Sequence[str], salt_col: str
) -> DataFrame:
    """Merge :func:`score_moments` rows into error metrics per ``group_key``; ``salt_col`` varies within each group."""

    def weighted_mean(column: str) -> Column:
        return F.sum(col("n") * col(column)) / F.sum("n")

    def mean_offset(suffix: str) -> Column:
        return col(f"mean_{suffix}") - col(f"centre_{suffix}")

    # Recentre each row's covariances on the group means so that they can be merged with a weighted average.
    group_means = moments.groupBy(*group_key).agg(
        weighted_mean("mean_f").alias("centre_f"),
        weighted_mean("mean_m").alias("centre_m"),
    )
    recentred = lookup_join(moments, group_means, group_key, salt_col).withColumns(
        {
            f"cov_{a}{b}": col(f"cov_{a}{b}") + mean_offset(a) * mean_offset(b)
            for a, b in _MOMENT_COLUMNS
        }
    )
    both_vary = (F.min("min_f") < F.max("max_f")) & (F.min("min_m") < F.max("max_m"))
    correlation = correlation_from_moments(
        weighted_mean("cov_fm"), weighted_mean("cov_ff"), weighted_mean("cov_mm")
    )
    return recentred.groupBy(*group_key).agg(
        F.sum("n").alias("n"),
        count("*").alias("n_parts"),
        weighted_mean("mae").alias("mae"),
        weighted_mean("bias").alias("bias"),
        sqrt(weighted_mean("mse")).alias("rmse"),
        when(both_vary, correlation).alias("correlation"),
    )


def grid_cell_metrics(
    pairs: DataFrame,
    dim_station: DataFrame,
    cells_per_degree: int = 10,
    n_pairs: int | None = None,
) -> DataFrame:
    """Score the model at its native resolution, against the hourly mean of the stations in each grid cell.

    ``mean_spread`` is the mean hourly range of the measurements within a cell. Triggers an eager count to
    size the partitions, unless ``n_pairs`` gives the expected row count.
    """
    cell_key = ["cell_lat", "cell_lon", "indicator_id"]
    station_cells = dim_station.select(
        "station_id",
        *(
            floor(col(axis) * cells_per_degree + 0.5).alias(f"cell_{axis}")
            for axis in ("lat", "lon")
        ),
    )
    complete_pairs = filter_complete_pairs(pairs)
    pairs_with_cell = lookup_join(
        complete_pairs, station_cells, ["station_id"], "ts_hour"
    ).withColumn("day", utc_date("ts_hour"))
    # Partition by cell and day so that partial aggregation reduces each day to one row before the next shuffle.
    hourly = (
        repartition_by_keys(pairs_with_cell, *cell_key, "day", n_rows=n_pairs)
        .groupBy(*cell_key, "day", "ts_hour")
        .agg(
            avg("diff").alias("error"),
            (F.max("measured_value") - F.min("measured_value")).alias("spread"),
        )
    )
    metrics = hourly.groupBy(*cell_key).agg(
        count("*").alias("n_hours"),
        avg(F.abs("error")).alias("cell_mae"),
        avg("error").alias("cell_bias"),
        avg("spread").alias("mean_spread"),
    )
    series_cells = (
        complete_pairs.select(*SERIES_KEY).distinct().join(station_cells, "station_id")
    )
    return (
        series_cells.groupBy(*cell_key)
        .agg(count("*").alias("n_stations"))
        .join(metrics, cell_key)
    )


def calendar_trends(pairs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute mean values and errors per series and local day, month and year, with the previous period's ``mae``.

    Pairs are aggregated once into daily totals, which are then rolled up to months and years.
    """
    metric_sources = {
        "mean_measured": "measured_value",
        "mean_forecast": "forecast_value",
        "mae": "abs_error",
        "bias": "diff",
    }
    daily_totals = (
        filter_complete_pairs(pairs)
        .groupBy(*SERIES_KEY, local_date("ts_hour", zone).alias("day"))
        .agg(
            count("*").alias("n"),
            *(F.sum(column).alias(column) for column in metric_sources.values()),
        )
    )

    # At each grain, a day contributes to its own period and to the next period's previous_mae.
    month = trunc("day", "month")
    year = trunc("day", "year")
    period_starts = {
        "day": (col("day"), date_add("day", 1)),
        "month": (month, add_months(month, 1)),
        "year": (year, add_months(year, 12)),
    }
    periods = [
        struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            lit(is_current).alias("is_own"),
        )
        for grain, (current_start, next_start) in period_starts.items()
        for start, is_current in ((current_start, True), (next_start, False))
    ]

    def sum_period(column: str, is_current: bool = True) -> Column:
        return F.sum(when(col("is_own") == is_current, col(column)))

    trends = (
        daily_totals.select("*", inline(array(*periods)))
        .groupBy(*SERIES_KEY, "grain", "period_start")
        .agg(
            sum_period("n").alias("n"),
            *(
                (sum_period(column) / sum_period("n")).alias(name)
                for name, column in metric_sources.items()
            ),
            (
                sum_period("abs_error", is_current=False)
                / sum_period("n", is_current=False)
            ).alias("previous_mae"),
        )
    )
    return drop_null_rows(trends, ["n"])


def rolling_error(
    pairs: DataFrame, hours: int = 24, n_pairs: int | None = None
) -> DataFrame:
    """Compute mean absolute error and bias for each complete pair over the trailing ``hours`` of its series.

    Triggers an eager count to size the partitions, unless ``n_pairs`` gives the expected row count.
    """
    errors = filter_complete_pairs(pairs).select(*PAIR_KEY, "diff")
    padded, block_window = with_block_overlap(
        errors, SERIES_KEY, before=hours - 1, after=0, n_rows=n_pairs
    )
    trailing_window = block_window.rangeBetween(1 - hours, 0)
    rolling_metrics = padded.select(
        *PAIR_KEY,
        "in_margin",
        count("*").over(trailing_window).alias("n"),
        avg(F.abs("diff")).over(trailing_window).alias(f"mae_{hours}h"),
        avg("diff").over(trailing_window).alias(f"bias_{hours}h"),
    )
    return rolling_metrics.filter(~col("in_margin")).drop("in_margin")


def worst_forecast_misses(
    pairs: DataFrame, dim_station: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` largest absolute errors per indicator, breaking ties by earliest hour, then lowest station id."""
    top_errors = top_k_per_key(
        filter_complete_pairs(pairs),
        ["indicator_id"],
        [desc("abs_error"), "ts_hour", "station_id"],
        k,
    )
    return top_errors.join(dim_station, "station_id", "left").select(
        "indicator_id",
        "position",
        "station_id",
        "station_name",
        "ts_hour",
        "measured_value",
        "forecast_value",
        "abs_error",
    )


def _value_at_offset(
    block_window: WindowSpec, observation_type: str, offset_hours: int
) -> Column:
    """Return the series' ``observation_type`` value exactly ``offset_hours`` after the current row."""
    value = when(col("observation_type") == observation_type, col("value"))
    return F.max(value).over(block_window.rangeBetween(offset_hours, offset_hours))


def _measurements_with_offsets(
    facts: DataFrame, lookups: dict[str, tuple[str, int]]
) -> DataFrame:
    """Return each ``measured_value`` with time-shifted values from the same series.

    ``lookups`` maps each output column to an observation type and an offset in hours. All lookups share
    one shuffle, whereas joins would need one each.
    """
    offsets = [0, *(offset for _, offset in lookups.values())]
    non_null_facts = drop_null_rows(facts, ["value"]).select(*FACT_KEY, "value")
    padded, block_window = with_block_overlap(
        non_null_facts, SERIES_KEY, before=-min(offsets), after=max(offsets)
    )
    with_offsets = padded.withColumns(
        {
            name: _value_at_offset(block_window, *lookup)
            for name, lookup in lookups.items()
        }
    )
    measured = with_offsets.filter(
        (col("observation_type") == MEASURED) & ~col("in_margin")
    )
    return measured.select(*PAIR_KEY, col("value").alias("measured_value"), *lookups)


def persistence_skill(facts: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Compare the model with a persistence baseline that repeats the measurement from ``lag_hours`` earlier.

    ``skill`` is positive when the model outperforms the baseline, and null when the baseline has zero error.
    """
    lookups = {"model": (FORECAST, 0), "naive": (MEASURED, -lag_hours)}
    metrics = (
        drop_null_rows(_measurements_with_offsets(facts, lookups), list(lookups))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n"),
            *(
                avg(F.abs(col(name) - col("measured_value"))).alias(f"mae_{name}")
                for name in lookups
            ),
        )
    )
    return metrics.withColumn("skill", 1 - try_divide("mae_model", "mae_naive"))


def time_shift_scan(facts: DataFrame, max_shift_hours: int = 3) -> DataFrame:
    """Score each series against its forecast shifted by up to ``max_shift_hours`` in either direction.

    A correlation that peaks at a non-zero shift suggests a clock or time zone error.
    """
    shifts = {
        f"shifted_{i}": shift
        for i, shift in enumerate(range(-max_shift_hours, max_shift_hours + 1))
    }
    with_offsets = _measurements_with_offsets(
        facts, {name: (FORECAST, shift) for name, shift in shifts.items()}
    )
    unpivoted = with_offsets.select(
        *SERIES_KEY,
        "measured_value",
        posexplode(array(*shifts)).alias("step", "forecast_value"),
    )
    metrics = (
        filter_complete_pairs(unpivoted)
        .groupBy(*SERIES_KEY, (col("step") - max_shift_hours).alias("shift_hours"))
        .agg(
            count("*").alias("n"),
            avg(F.abs(col("forecast_value") - col("measured_value"))).alias("mae"),
            _correlation(),
        )
    )
    max_correlation = F.max("correlation").over(Window.partitionBy(*SERIES_KEY))
    return metrics.withColumn(
        "is_best", coalesce(max_correlation - col("correlation") <= 1e-9, lit(False))
    )
