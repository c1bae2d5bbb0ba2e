"""Test the guarantees of approximate and model-based queries against brute-force results or holdout data."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from airskill.operators import clusters, models
from airskill.operators.calibration import robust_calibration
from airskill.operators.series import build_pairs
from airskill.plans import learning, staging, verification
from airskill.plans.common import TEST_FROM
from airskill.plans.common_sql import LEVELS_CTE, LOCAL_TIME, PAIRS_CTE
from airskill.sources.layers import read_tables
from tests.building import make_hourly_series, table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

HOLDOUT_PREDICATE = "ts_hour >= TIMESTAMPTZ '2025-10-24 00:00:00+00'"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_error_quantiles_are_within_half_a_percent_in_rank(spark, data_dir):
    sql = f"WITH {PAIRS_CTE} SELECT indicator_id, hour({LOCAL_TIME}), list_sort(list(abs_error)) FROM scored GROUP BY ALL"
    estimates = collect_sorted_rows(
        verification.approx_error_quantiles(spark, data_dir)
    )
    for (*key, errors), (indicator, hour, n, *quantiles) in zip(
        sorted(run_duckdb_query(data_dir, sql)), estimates, strict=True
    ):
        assert (key, len(errors)) == ([indicator, hour], n)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n))
            assert errors[min_rank - 1] <= estimate <= errors[max_rank - 1]


def test_distinct_readings_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT coalesce(measured_at::DATE::TEXT, 'all'), count(*),
               count(DISTINCT (station_id, indicator_id, measured_at)), count(DISTINCT station_id)
        FROM stg_measurements GROUP BY ROLLUP (measured_at::DATE) HAVING count(*) > 0"""
    estimates = collect_sorted_rows(staging.approx_distinct_readings(spark, data_dir))
    for exact, estimate in zip(
        sorted(run_duckdb_query(data_dir, sql)), estimates, strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def min_linear_fit_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum MAE of a linear fit by trying all point pairs, since some optimal line passes through two points."""
    lines = (
        ((y[j] - y[i]) / (x[j] - x[i]), i)
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    )
    return min(np.abs(y[i] + slope * (x - x[i]) - y).mean() for slope, i in lines)


def test_calibration_minimizes_mean_absolute_error(spark):
    rng = np.random.default_rng(2)
    x = rng.lognormal(2, 0.7, 60).round(1)
    spikes = np.where(rng.random(60) < 0.1, 4000.0, 0.0)
    cases = {
        1: (x, 3 + 0.5 * x + rng.normal(0, 1, 60) + spikes),
        2: (x, x),
        3: (x, np.full(60, 7.0)),
        4: (x + spikes, 100 - 40 * x),
        5: (np.append(np.full(59, 5.0), 5.1), rng.normal(0, 3, 60)),
        6: (x.round(-1), rng.integers(0, 3, 60).astype(float)),
    }
    ineligible_cases = {7: (x[:23], x[:23]), 8: (np.full(60, 0.1), x)}
    rows = [
        row
        for station_id, (forecast, measured) in (cases | ineligible_cases).items()
        for row in make_hourly_series([*measured.tolist(), None], station=station_id)
        + make_hourly_series([*forecast.tolist(), 1.0], "forecast", station_id)
    ]
    fitted = collect_sorted_rows(
        robust_calibration(build_pairs(table(spark, "hourly_facts", rows)))
    )

    assert [row[0] for row in fitted] == list(cases)
    for (forecast, measured), (_, _, n, mae_raw, intercept, slope, mae_fitted) in zip(
        cases.values(), fitted
    ):
        assert (n, mae_raw) == (60, pytest.approx(np.abs(forecast - measured).mean()))
        assert mae_fitted == pytest.approx(
            np.abs(intercept + slope * forecast - measured).mean(), abs=1e-9
        )
        assert mae_fitted <= min(
            mae_raw, 1.005 * min_linear_fit_error(forecast, measured) + 1e-6
        )


def test_calibration_covers_every_eligible_series(spark, data_dir):
    sql = f"""
        WITH {PAIRS_CTE} SELECT station_id, indicator_id, count(*) AS n, avg(abs_error) AS mae_raw FROM scored
        GROUP BY ALL HAVING n >= 24 AND count(DISTINCT forecast_value) > 1"""
    is_valid_fit = "mae_fitted <= mae_raw AND abs(intercept + slope) < 1e9"
    fitted_df = learning.robust_calibration(spark, data_dir).filter(is_valid_fit)
    assert_matches_sql(
        fitted_df.drop("intercept", "slope", "mae_fitted"), sql, data_dir
    )


def test_every_holdout_forecast_has_valid_correction(spark, data_dir):
    sql = f"""
        WITH {PAIRS_CTE} SELECT station_id, indicator_id, ts_hour, f.value AS forecast_value, m.value AS measured_value
        FROM forecast f LEFT JOIN measured m USING (station_id, indicator_id, ts_hour)
        WHERE f.value IS NOT NULL AND {HOLDOUT_PREDICATE}"""
    corrected_df = learning.learned_forecast_correction(spark, data_dir).filter(
        "corrected_value BETWEEN 0 AND 1e6"
    )
    assert_matches_sql(corrected_df.drop("corrected_value"), sql, data_dir)


def test_every_paired_holdout_hour_has_valid_probability_distribution(spark, data_dir):
    sql = f"WITH {LEVELS_CTE} SELECT * EXCLUDE (levels_match) FROM matches WHERE {HOLDOUT_PREDICATE}"
    predictions_df = learning.index_level_probabilities(spark, data_dir).filter(
        "size(probabilities) = 6 AND array_min(probabilities) >= 0 "
        "AND abs(aggregate(probabilities, -1D, (total, p) -> total + p)) < 1e-9"
    )
    assert_matches_sql(predictions_df.drop("probabilities"), sql, data_dir)


def test_correction_reduces_holdout_mae_including_at_unseen_stations(spark, data_root):
    facts_df, stations_df = read_tables(
        spark, f"{data_root}/sf0.1", "hourly_facts", "dim_station"
    )
    is_unseen_station = col("station_id") % 3 == 0
    cold_start_df = facts_df.filter(~is_unseen_station | (col("ts_hour") >= TEST_FROM))
    corrected_df = models.learned_forecast_correction(
        cold_start_df, stations_df, TEST_FROM
    )
    mae_exprs = [
        avg(F.abs(col(column) - col("measured_value")))
        for column in ("corrected_value", "forecast_value")
    ]
    mae_ratios = dict(
        corrected_df.groupBy(is_unseen_station)
        .agg(mae_exprs[0] / mae_exprs[1])
        .collect()
    )
    assert mae_ratios[False] < mae_ratios[True] < 0.9


def test_level_probabilities_outperform_training_frequency_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions_df = learning.index_level_probabilities(spark, data_dir)
    levels, predicted = zip(
        *collect_sorted_rows(predictions_df, "measured_index", "probabilities")
    )
    training_levels = np.ravel(
        run_duckdb_query(
            data_dir,
            f"WITH {LEVELS_CTE} SELECT measured_index FROM matches WHERE NOT {HOLDOUT_PREDICATE}",
        )
    )

    def ranked_probability_score(probabilities) -> float:
        observed_cdf = np.array(levels)[:, None] <= np.arange(1, 7)
        return (
            ((np.cumsum(probabilities, axis=-1) - observed_cdf) ** 2).sum(axis=1).mean()
        )

    assert ranked_probability_score(predicted) < 0.9 * ranked_probability_score(
        np.bincount(training_levels, minlength=7)[1:] / len(training_levels)
    )


@pytest.mark.parametrize(
    ("model", "measured"),
    [
        (models.learned_forecast_correction, "measured_value"),
        (models.index_level_probabilities, "measured_index"),
    ],
)
def test_holdout_measurements_do_not_leak_into_predictions(
    spark, awkward_dir, model, measured
):
    facts_df, stations_df = read_tables(
        spark, awkward_dir, "hourly_facts", "dim_station"
    )
    is_holdout_measurement = (col("ts_hour") >= TEST_FROM) & (
        col("observation_type") == "measured"
    )
    perturbed_df = facts_df.withColumn(
        "value", col("value") + when(is_holdout_measurement, 99).otherwise(0)
    )
    before, after = (
        collect_sorted_rows(model(df, stations_df, TEST_FROM).drop(measured))
        for df in (facts_df, perturbed_df)
    )
    assert_same_rows(after, before)


def assert_clusters_converged(rows: list[tuple], k: int) -> None:
    profiles, cluster_ids, distances = (
        np.array(column) for column in list(zip(*rows))[2:]
    )
    assert list(dict.fromkeys(cluster_ids)) == list(range(1, k + 1))
    centroids = np.array(
        [profiles[cluster_ids == cluster].mean(axis=0) for cluster in range(1, k + 1)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(rows)), cluster_ids - 1], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 0.002).all()


def test_profiles_match_reference_sql_and_clusters_converge(spark, data_dir):
    sql = f"""
        WITH {PAIRS_CTE},
        scaled AS (SELECT *, avg(abs_error) OVER (PARTITION BY station_id, indicator_id) AS mae FROM scored),
        by_hour AS (
            SELECT station_id, indicator_id, hour({LOCAL_TIME}) AS h, avg(diff / mae) AS error
            FROM scaled WHERE mae > 0 GROUP BY ALL)
        SELECT station_id, indicator_id, list(error ORDER BY h) FROM by_hour GROUP BY ALL HAVING count(*) = 24"""
    rows = collect_sorted_rows(learning.daily_profile_clusters(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], run_duckdb_query(data_dir, sql))
    if rows:
        assert_clusters_converged(rows, 4)


@pytest.mark.parametrize("n_shapes", [1, 3, 5])
def test_duplicate_profiles_do_not_produce_empty_clusters(spark, n_shapes):
    rows = []
    for station_id in range(40):
        errors = [float(hour == min(station_id, n_shapes - 1)) for hour in range(24)]
        rows += make_hourly_series([0.0] * 24, station=station_id) + make_hourly_series(
            errors, "forecast", station_id
        )
    clusters_df = clusters.daily_profile_clusters(
        build_pairs(table(spark, "hourly_facts", rows))
    )
    assert_clusters_converged(collect_sorted_rows(clusters_df), min(4, n_shapes))
