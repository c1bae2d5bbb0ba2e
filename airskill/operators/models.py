"""Prediction models trained on the whole station network.

Both models are hierarchical: station estimates are shrunk towards the station type's estimate, which is in turn
shrunk towards the network's, with stronger shrinkage for smaller samples. They therefore also handle stations
without history. Training aggregates the facts once, and a fitted model consists of a few DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
)

from airskill.domain import FORECAST, LEVELS, MEASURED
from airskill.functions.text import normalize_station_type
from airskill.functions.times import timestamp_lit, local_hour
from airskill.operators.index import STATION_HOUR_KEY, index_match
from airskill.operators.relational import drop_null_rows, lookup_join
from airskill.operators.series import (
    build_pairs,
    filter_complete_pairs,
    select_values_by_type,
)
from airskill.schemas import PAIR_KEY, SERIES_KEY
from airskill.session import materialize

# Grouping keys for each model's layers, from coarse to fine. A group's own data outweighs the coarser
# estimate once it has more than PRIOR_HOURS hours.
CORRECTION_LAYERS = (
    ["indicator_id"],
    ["indicator_id", "station_type"],
    ["indicator_id", "station_type", "hour_local"],
    ["indicator_id", "station_id"],
)
LEVEL_LAYERS = (
    ["forecast_index"],
    ["forecast_index", "station_type"],
    ["forecast_index", "station_id"],
)
PRIOR_HOURS = 12.0

# Clip ratios at a factor of e ** 3 (about 20) to limit the influence of spikes and dead sensors.
_MAX_LOG_RATIO = 3.0
_LEVEL_COUNT_COLUMNS = [f"n_{level}" for level in LEVELS]


def _with_station_type(
    df: DataFrame, dim_station: DataFrame, salt_column: str = "ts_hour"
) -> DataFrame:
    joined = lookup_join(
        df,
        dim_station.select("station_id", "station_type"),
        ["station_id"],
        salt_column,
        "left",
    )
    return joined.withColumn(
        "station_type", normalize_station_type(col("station_type"))
    )


def _log_scale(column: str) -> Column:
    return log1p(greatest(column, lit(0.0)))


def _clip_log_ratio(log_ratio: Column) -> Column:
    return greatest(lit(-_MAX_LOG_RATIO), least(lit(_MAX_LOG_RATIO), log_ratio))


@dataclass(frozen=True)
class CorrectionModel:
    """Predicts the log ratio of measurement to forecast as a sum of per-layer linear fits on the log forecast."""

    layers: Sequence[DataFrame]

    @classmethod
    def fit(cls, pairs: DataFrame, dim_station: DataFrame) -> "CorrectionModel":
        """Fit each layer by ridge regression on the residuals of the coarser layers."""
        x = _log_scale("forecast_value")
        y = _clip_log_ratio(_log_scale("measured_value") - x)
        terms = {"n": lit(1.0), "x": x, "xx": x * x, "y": y, "xy": x * y}
        by_hour = filter_complete_pairs(pairs).groupBy(
            *SERIES_KEY, local_hour("ts_hour").alias("hour_local")
        )
        sums = by_hour.agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        sums = materialize(_with_station_type(sums, dim_station, "hour_local"))

        n, sx, sxx, sy, sxy = map(F.sum, terms)
        slope = (sxy - sx * sy / n) / (sxx - sx * sx / n + PRIOR_HOURS)
        intercept = sy / (n + PRIOR_HOURS) - slope * sx / n
        intercept_col = col("intercept")
        slope_col = col("slope")
        residual_sums = {
            "y": col("y") - intercept_col * col("n") - slope_col * col("x"),
            "xy": col("xy") - intercept_col * col("x") - slope_col * col("xx"),
        }
        layers = []
        for keys in CORRECTION_LAYERS:
            layers.append(
                materialize(
                    sums.groupBy(*keys).agg(
                        intercept.alias("intercept"), slope.alias("slope")
                    )
                )
            )
            sums = (
                sums.join(layers[-1], keys)
                .withColumns(residual_sums)
                .drop("intercept", "slope")
            )
        return cls(layers)

    def predict(self, forecasts: DataFrame, dim_station: DataFrame) -> DataFrame:
        """Add a finite, non-negative ``corrected_value`` to rows with a series key, hour and ``forecast_value``."""
        x = _log_scale("forecast_value")
        df = _with_station_type(forecasts, dim_station).withColumns(
            {"hour_local": local_hour("ts_hour"), "log_ratio": lit(0.0)}
        )
        for keys, layer in zip(CORRECTION_LAYERS, self.layers):
            term = coalesce(col("intercept") + col("slope") * x, lit(0.0))
            df = lookup_join(df, layer, keys, "ts_hour", "left").withColumn(
                "log_ratio", col("log_ratio") + term
            )
            df = df.drop("intercept", "slope")
        corrected = greatest(expm1(x + _clip_log_ratio(col("log_ratio"))), lit(0.0))
        return df.select(*forecasts.columns, corrected.alias("corrected_value"))


def learned_forecast_correction(
    facts: DataFrame, dim_station: DataFrame, test_from: datetime
) -> DataFrame:
    """Train a :class:`CorrectionModel` on facts before ``test_from`` and correct every forecast from then on.

    ``measured_value`` is included for evaluation only and is not used for prediction.
    """
    is_test = col("ts_hour") >= timestamp_lit(test_from)
    model = CorrectionModel.fit(build_pairs(facts.filter(~is_test)), dim_station)
    test_facts = drop_null_rows(facts.filter(is_test), ["value"])
    corrected = model.predict(
        select_values_by_type(test_facts, FORECAST, "forecast_value"), dim_station
    )
    joined = corrected.join(
        select_values_by_type(test_facts, MEASURED, "measured_value").hint("merge"),
        PAIR_KEY,
        "left",
    )
    return joined.select(
        *PAIR_KEY, "forecast_value", "measured_value", "corrected_value"
    )


@dataclass(frozen=True)
class LevelModel:
    """Predicts the measured overall index from its historical frequencies given the forecast level."""

    layers: Sequence[DataFrame]

    @classmethod
    def fit(cls, matches: DataFrame, dim_station: DataFrame) -> "LevelModel":
        """Count the measured levels in the output of :func:`index_match` for each group in each layer."""
        counts = matches.groupBy("station_id", "forecast_index").agg(
            *(
                count_if(col("measured_index") == level).alias(name)
                for level, name in zip(LEVELS, _LEVEL_COUNT_COLUMNS)
            )
        )
        enriched_counts = materialize(
            _with_station_type(counts, dim_station, "forecast_index")
        )
        totals = [F.sum(name).alias(name) for name in _LEVEL_COUNT_COLUMNS]
        return cls(
            [
                materialize(enriched_counts.groupBy(*keys).agg(*totals))
                for keys in LEVEL_LAYERS
            ]
        )

    def predict(self, hourly: DataFrame, dim_station: DataFrame) -> DataFrame:
        """Add the ``probabilities`` of levels 1 to 6 to rows with a station and a ``forecast_index``."""
        counts = [coalesce(name, lit(0)) for name in _LEVEL_COUNT_COLUMNS]
        posteriors = {
            f"p_{level}": (count + PRIOR_HOURS * col(f"p_{level}"))
            / (sum(counts) + PRIOR_HOURS)
            for level, count in zip(LEVELS, counts)
        }
        df = _with_station_type(hourly, dim_station).withColumns(
            dict.fromkeys(posteriors, lit(1 / len(LEVELS)))
        )
        for keys, layer in zip(LEVEL_LAYERS, self.layers):
            df = (
                lookup_join(df, layer, keys, "ts_hour", "left")
                .withColumns(posteriors)
                .drop(*_LEVEL_COUNT_COLUMNS)
            )
        return df.select(*hourly.columns, array(*posteriors).alias("probabilities"))


def index_level_probabilities(
    facts: DataFrame, dim_station: DataFrame, test_from: datetime
) -> DataFrame:
    """Train a :class:`LevelModel` on facts before ``test_from`` and predict every paired station hour from then on."""
    is_test = col("ts_hour") >= timestamp_lit(test_from)
    model = LevelModel.fit(index_match(facts.filter(~is_test)), dim_station)
    test_matches = index_match(facts.filter(is_test)).select(
        *STATION_HOUR_KEY, "measured_index", "forecast_index"
    )
    return model.predict(test_matches, dim_station)
