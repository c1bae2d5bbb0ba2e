"""Those results of :mod:`airskill.plans.learning` that are unique, in DuckDB SQL."""

from airskill.plans.common_sql import PAIRS_CTE

LINEAR_BIAS_CORRECTION = f"""
WITH {PAIRS_CTE},
lines AS (
    SELECT station_id, indicator_id, count(*) AS n_train,
           regr_intercept(measured_value, forecast_value) AS intercept,
           regr_slope(measured_value, forecast_value) AS slope
    FROM scored WHERE ts_hour < TIMESTAMPTZ '2025-10-24 00:00:00+00'
    GROUP BY ALL HAVING count(*) >= 24 AND count(DISTINCT forecast_value) > 1),
unseen AS (SELECT * FROM scored WHERE ts_hour >= TIMESTAMPTZ '2025-10-24 00:00:00+00')
SELECT station_id, indicator_id, n_train, count(diff) AS n_test, intercept, slope, avg(abs_error) AS mae_raw,
       avg(abs(intercept + slope * forecast_value - measured_value)) AS mae_corrected
FROM lines LEFT JOIN unseen USING (station_id, indicator_id) GROUP BY ALL"""

ADAPTIVE_BIAS_CORRECTION = f"""
WITH {PAIRS_CTE},
histories AS (
    SELECT *, list(diff) OVER (PARTITION BY station_id, indicator_id ORDER BY ts_hour
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM scored),
estimates AS (
    SELECT *, list_reduce(list_concat([0::DOUBLE], earlier), lambda b, e: 0.9 * b + 0.1 * e) AS bias_estimate
    FROM histories)
SELECT station_id, indicator_id, ts_hour, bias_estimate, forecast_value - bias_estimate AS corrected_value,
       corrected_value - measured_value AS corrected_error
FROM estimates"""
