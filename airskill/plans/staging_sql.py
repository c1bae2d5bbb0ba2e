"""The exact results of :mod:`airskill.plans.staging` in DuckDB SQL."""

from airskill.plans.common_sql import SUCCESSFUL_ROWS_CTE

LOAD_RUN_HEALTH = """
WITH staged AS (
    SELECT 'monitoring' AS source, run_id FROM stg_measurements UNION ALL SELECT 'forecast', run_id FROM stg_forecasts),
feeds AS (
    SELECT source, count(*) AS n_runs, count(*) FILTER (status = 'success') AS n_success,
           count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'running') AS n_running,
           max(run_id) FILTER (status = 'success') AS last_success_run_id
    FROM load_runs GROUP BY ALL),
leftovers AS (SELECT * FROM staged ANTI JOIN (FROM load_runs WHERE status = 'success') USING (source, run_id))
SELECT *, (SELECT finished_at FROM load_runs WHERE run_id = last_success_run_id) AS last_success_at,
       (SELECT count(*) FROM load_runs r
        WHERE r.source = f.source AND (run_id > last_success_run_id) IS NOT FALSE) AS runs_since_success,
       (SELECT count(*) FROM staged s WHERE s.source = f.source AND run_id = last_success_run_id) AS last_success_rows,
       (SELECT count(*) FROM leftovers s WHERE s.source = f.source) AS leftover_rows
FROM feeds f"""

RUN_CHANGE_REPORT = f"""
WITH {SUCCESSFUL_ROWS_CTE},
staged AS (
    SELECT 'monitoring' AS source, run_id, station_id, indicator_id::TEXT AS indicator, measured_at AS moment, value
    FROM good_measurements
    UNION ALL
    SELECT 'forecast', run_id, station_id, indicator_code, forecast_at, value FROM good_forecasts),
changes AS (
    SELECT *, CASE WHEN row_number() OVER copies = 1 THEN 'new'
                   WHEN value IS DISTINCT FROM lag(value) OVER copies THEN 'revised' ELSE 'unchanged' END AS change
    FROM staged WINDOW copies AS (PARTITION BY source, station_id, indicator, moment ORDER BY run_id))
SELECT source, run_id, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       count(*) FILTER (change = 'new') AS n_new, count(*) FILTER (change = 'unchanged') AS n_unchanged,
       count(*) FILTER (change = 'revised') AS n_revised
FROM changes GROUP BY ALL"""

READING_REVISION_HISTORY = f"""
WITH {SUCCESSFUL_ROWS_CTE},
changes AS (
    SELECT *, row_number() OVER copies = 1 OR value IS DISTINCT FROM lag(value) OVER copies AS changed
    FROM good_measurements WINDOW copies AS (PARTITION BY station_id, indicator_id, measured_at ORDER BY run_id)),
numbered AS (
    SELECT *, (sum(changed::INT) OVER copies)::INT AS version
    FROM changes WINDOW copies AS (PARTITION BY station_id, indicator_id, measured_at ORDER BY run_id))
SELECT station_id, indicator_id, measured_at, version, min(value) AS value, min(run_id) AS from_run_id,
       lead(min(run_id)) OVER (PARTITION BY station_id, indicator_id, measured_at ORDER BY version) AS to_run_id,
       count(*) AS n_runs
FROM numbered GROUP BY station_id, indicator_id, measured_at, version
QUALIFY max(version) OVER (PARTITION BY station_id, indicator_id, measured_at) > 1"""

READING_ARRIVAL_DELAY = f"""
WITH {SUCCESSFUL_ROWS_CTE},
readings AS (
    SELECT station_id, (epoch_us(min(loaded_at) FILTER (value IS NOT NULL)) - epoch_us(measured_at)) / 3600e6 AS delay
    FROM good_measurements GROUP BY station_id, indicator_id, measured_at)
SELECT station_id, count(*) AS n_readings, count(*) - count(delay) AS n_without_value,
       count(*) FILTER (delay > 192) AS n_late, median(delay) AS median_delay_hours, max(delay) AS max_delay_hours
FROM readings GROUP BY ALL"""

FORECAST_RUN_SCORES = f"""
WITH {SUCCESSFUL_ROWS_CTE}
SELECT run_id, i.indicator_id,
       ((loaded_at AT TIME ZONE 'UTC')::DATE - (forecast_at AT TIME ZONE 'UTC')::DATE)::INT AS age_days,
       count(*) AS n, avg(abs(f.value - m.value)) AS mae, avg(f.value - m.value) AS bias
FROM good_forecasts f
JOIN dim_indicator i ON forecast_code = indicator_code
JOIN hourly_facts m ON m.station_id = f.station_id AND m.indicator_id = i.indicator_id
                   AND epoch(ts_hour) = floor(epoch(forecast_at) / 3600) * 3600
WHERE observation_type = 'measured' AND f.value - m.value IS NOT NULL
GROUP BY ALL"""

STAGING_PROFILE = "\nUNION ALL".join(
    f"""
SELECT '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows, count({column}) AS n_filled,
       count(DISTINCT {column}) AS n_distinct
FROM stg_measurements"""
    for data_type, columns in {
        "bigint": ("run_id", "station_id", "indicator_id"),
        "timestamp": ("loaded_at", "measured_at"),
        "double": ("value",),
        "string": ("raw",),
    }.items()
    for column in columns
)
