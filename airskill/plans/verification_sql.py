"""The results of :mod:`airskill.plans.verification` in DuckDB SQL."""

from airskill.plans.common_sql import CORRELATION, LOCAL_TIME, PAIRS_CTE

FORECAST_COMPARISON = f"WITH {PAIRS_CTE} SELECT * FROM pairs"

FORECAST_METRICS = f"""
WITH {PAIRS_CTE}
SELECT station_id, indicator_id, count(*) AS n_observations, avg(abs_error) AS mae, avg(diff) AS bias,
       {CORRELATION} AS correlation
FROM scored GROUP BY ALL"""

HOURLY_ERROR = f"""
WITH {PAIRS_CTE}
SELECT station_id, indicator_id, hour({LOCAL_TIME})::INT AS hour_local, avg(diff) AS avg_error, count(*) AS n
FROM scored GROUP BY ALL"""

SCREENED_METRICS = f"""
WITH {PAIRS_CTE},
series AS (
    SELECT station_id, indicator_id, count(*) AS n, avg(abs_error) AS mae_all,
           list_sort(list(measured_value))[ceil(count(*) / 4)::INT] AS q1,
           list_sort(list(measured_value))[ceil(3 * count(*) / 4)::INT] AS q3
    FROM scored GROUP BY ALL)
SELECT station_id, indicator_id, count(*) AS n_observations, any_value(n) - count(*) AS n_outliers,
       avg(abs_error) AS mae, avg(diff) AS bias, {CORRELATION} AS correlation, any_value(mae_all) AS mae_all
FROM scored JOIN series USING (station_id, indicator_id)
WHERE measured_value BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9
GROUP BY ALL HAVING count(*) >= 48"""

METRICS_BY_STATION_TYPE = f"""
WITH {PAIRS_CTE},
scoped AS (
    SELECT s.*, 'type' AS scope,
           coalesce(nullif(translate(trim(station_type, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), 'UNKNOWN') AS station_type
    FROM scored s LEFT JOIN dim_station USING (station_id)
    UNION ALL
    SELECT *, 'network', 'ALL' FROM scored)
SELECT indicator_id, scope, station_type, count(*) AS n, count(DISTINCT station_id) AS n_stations,
       avg(abs_error) AS mae, avg(diff) AS bias, sqrt(avg(diff * diff)) AS rmse, {CORRELATION} AS correlation
FROM scoped GROUP BY ALL"""

GRID_CELL_METRICS = f"""
WITH {PAIRS_CTE},
hours AS (
    SELECT floor(10 * lat + 0.5)::BIGINT AS cell_lat, floor(10 * lon + 0.5)::BIGINT AS cell_lon, indicator_id,
           ts_hour, list(station_id) AS stations, avg(diff) AS cell_error,
           max(measured_value) - min(measured_value) AS spread
    FROM scored JOIN dim_station USING (station_id) GROUP BY ALL)
SELECT cell_lat, cell_lon, indicator_id, len(list_distinct(flatten(list(stations)))) AS n_stations,
       count(*) AS n_hours, avg(abs(cell_error)) AS cell_mae, avg(cell_error) AS cell_bias,
       avg(spread) AS mean_spread
FROM hours GROUP BY ALL"""

CALENDAR_TRENDS = f"""
WITH {PAIRS_CTE},
grained AS (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM scored),
periods AS (
    SELECT station_id, indicator_id, grain, date_trunc(grain, {LOCAL_TIME})::DATE AS period_start,
           count(*) AS n, avg(measured_value) AS mean_measured, avg(forecast_value) AS mean_forecast,
           avg(abs_error) AS mae, avg(diff) AS bias
    FROM grained GROUP BY ALL),
following AS (
    SELECT station_id, indicator_id, grain, (period_start + ('1 ' || grain)::INTERVAL)::DATE AS period_start,
           mae AS previous_mae
    FROM periods)
SELECT * FROM periods LEFT JOIN following USING (station_id, indicator_id, grain, period_start)"""

ROLLING_ERROR = f"""
WITH {PAIRS_CTE}
SELECT station_id, indicator_id, ts_hour, count(*) OVER last_day AS n,
       avg(abs_error) OVER last_day AS mae_24h, avg(diff) OVER last_day AS bias_24h
FROM scored
WINDOW last_day AS (PARTITION BY station_id, indicator_id ORDER BY epoch(ts_hour) RANGE 23 * 3600 PRECEDING)"""

WORST_FORECAST_MISSES = f"""
WITH {PAIRS_CTE}
SELECT indicator_id,
       (row_number() OVER (PARTITION BY indicator_id ORDER BY abs_error DESC, ts_hour, station_id))::INT AS position,
       station_id, station_name, ts_hour, measured_value, forecast_value, abs_error
FROM scored LEFT JOIN dim_station USING (station_id)
QUALIFY position <= 100"""

PERSISTENCE_SKILL = f"""
WITH {PAIRS_CTE},
naive AS (
    SELECT station_id, indicator_id, ts_hour + INTERVAL 24 HOUR AS ts_hour, value
    FROM measured WHERE value IS NOT NULL)
SELECT station_id, indicator_id, count(*) AS n, avg(abs_error) AS mae_model,
       avg(abs(value - measured_value)) AS mae_naive, 1 - mae_model / nullif(mae_naive, 0) AS skill
FROM scored JOIN naive USING (station_id, indicator_id, ts_hour)
GROUP BY station_id, indicator_id"""

TIME_SHIFT_SCAN = f"""
WITH {PAIRS_CTE},
shifts AS (SELECT *, unnest(range(-3, 4))::INT AS shift_hours FROM measured WHERE value IS NOT NULL),
shifted AS (
    SELECT m.station_id, m.indicator_id, shift_hours, m.value AS measured_value, f.value AS forecast_value
    FROM shifts m JOIN forecast f
      ON f.station_id = m.station_id AND f.indicator_id = m.indicator_id
     AND f.ts_hour = m.ts_hour + to_hours(shift_hours)
    WHERE f.value IS NOT NULL),
scores AS (
    SELECT station_id, indicator_id, shift_hours, count(*) AS n,
           avg(abs(forecast_value - measured_value)) AS mae, {CORRELATION} AS correlation
    FROM shifted GROUP BY ALL)
SELECT *, (correlation >= max(correlation) OVER (PARTITION BY station_id, indicator_id) - 1e-9) IS TRUE AS is_best
FROM scores"""
