"""The final results of :mod:`airskill.plans.streams` in DuckDB SQL."""

from airskill.plans.common_sql import (
    CLAMPED_VALUE,
    LEVELS_CTE,
    SUCCESSFUL_ROWS_CTE,
    observations,
    build_reconciliation_sql,
    winners,
)
from airskill.plans.steps_sql import PARSE_MEASUREMENTS
from airskill.plans.warehouse_sql import REPLAY_STAGED_RUNS

STREAM_INCREMENTAL_REFRESH = REPLAY_STAGED_RUNS

_TIMELY_ROWS = f"""
{SUCCESSFUL_ROWS_CTE},
timely_measurements AS (SELECT * FROM good_measurements WHERE measured_at >= loaded_at - INTERVAL 192 HOUR),
timely_forecasts AS (SELECT * FROM good_forecasts WHERE forecast_at >= loaded_at - INTERVAL 192 HOUR)"""


def _live_pairs_sql(loaded_before: str = "infinity") -> str:
    cutoff_filter = f"WHERE loaded_at < TIMESTAMPTZ '{loaded_before}'"
    return f"""(
    WITH {observations(f"(FROM timely_measurements {cutoff_filter})", f"(FROM timely_forecasts {cutoff_filter})")},
    {winners("observations")}
    SELECT station_id, indicator_id, ts_hour, m.value AS measured_value, f.value AS forecast_value,
           f.value - m.value AS diff, abs(diff) AS abs_error
    FROM winners m JOIN winners f USING (station_id, indicator_id, ts_hour)
    WHERE m.observation_type = 'measured' AND f.observation_type = 'forecast')"""


STREAM_LIVE_COMPARISON = f"WITH {_TIMELY_ROWS} FROM {_live_pairs_sql()}"

STREAM_PAIR_UPDATES = f"""
WITH {_TIMELY_ROWS},
states AS (
    SELECT 1 AS step, * FROM {_live_pairs_sql("2025-10-28 00:00:00+00")} UNION ALL
    SELECT 2, * FROM {_live_pairs_sql("2025-10-30 00:00:00+00")} UNION ALL
    SELECT 3, * FROM {_live_pairs_sql()}),
changes AS (
    SELECT *, lag(diff) OVER history AS previous_diff,
           CASE WHEN lag(step) OVER history IS NULL THEN 'paired'
                WHEN lag(measured_value) OVER history IS DISTINCT FROM measured_value
                  OR lag(forecast_value) OVER history IS DISTINCT FROM forecast_value THEN 'revised' END AS change
    FROM states WINDOW history AS (PARTITION BY station_id, indicator_id, ts_hour ORDER BY step))
SELECT dense_rank() OVER (ORDER BY step) AS update_id, station_id, indicator_id, ts_hour, change, previous_diff,
       measured_value, forecast_value, diff, abs_error
FROM changes WHERE change IS NOT NULL"""

STREAM_LATE_HOURS = f"""
WITH {_TIMELY_ROWS},
late_measurements AS (SELECT * FROM good_measurements WHERE measured_at < loaded_at - INTERVAL 192 HOUR),
late_forecasts AS (SELECT * FROM good_forecasts WHERE forecast_at < loaded_at - INTERVAL 192 HOUR),
timely AS (WITH {observations("timely_measurements", "timely_forecasts")} FROM observations),
late AS (WITH {observations("late_measurements", "late_forecasts")} FROM observations)
{build_reconciliation_sql("timely", "late")}"""

STREAM_PAYLOAD_INGEST = f"SELECT * EXCLUDE (raw) FROM ({PARSE_MEASUREMENTS})"

STREAM_RUNNING_METRICS = f"""
WITH {SUCCESSFUL_ROWS_CTE}, {observations("good_measurements", "good_forecasts")}, {winners("observations")}
SELECT station_id, indicator_id, count(*) AS n_observations, avg(abs(f.value - m.value)) AS mae,
       avg(f.value - m.value) AS bias
FROM winners m JOIN hourly_facts f USING (station_id, indicator_id, ts_hour)
WHERE m.observation_type = 'measured' AND f.observation_type = 'forecast' AND f.value - m.value IS NOT NULL
GROUP BY ALL"""

STREAM_HOURLY_ROLLUP = f"""
WITH {SUCCESSFUL_ROWS_CTE},
readings AS (
    SELECT station_id, indicator_id, measured_at, {CLAMPED_VALUE} AS value FROM good_measurements
    QUALIFY run_id = max(run_id) OVER (PARTITION BY station_id, indicator_id, measured_at))
SELECT station_id, indicator_id, to_timestamp(floor(epoch(measured_at) / 3600) * 3600) AS ts_hour,
       count(*) AS n_readings, count(value) AS n_values, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value, arg_max_null(value, measured_at) AS latest_value
FROM readings GROUP BY ALL"""

STREAM_STATION_FRESHNESS = f"""
WITH {SUCCESSFUL_ROWS_CTE}
SELECT station_id, to_timestamp(floor(epoch(max(measured_at)) / 3600) * 3600) AS newest_hour,
       max(run_id) AS last_run_id,
       if(newest_hour >= TIMESTAMPTZ '2025-10-30 05:00:00+00', 'passed', 'failed') AS status
FROM dim_station LEFT JOIN good_measurements USING (station_id) GROUP BY station_id"""

STREAM_POOR_AIR_EPISODES = f"""
WITH {LEVELS_CTE},
poor AS (
    SELECT *, lag(ts_hour) OVER (PARTITION BY station_id ORDER BY ts_hour) AS hour_before,
           (ts_hour > hour_before + INTERVAL 3 HOUR) IS TRUE AS begins
    FROM graded WHERE observation_type = 'measured' AND level >= 4),
episodes AS (SELECT *, sum(begins::INT) OVER (PARTITION BY station_id ORDER BY ts_hour) AS episode FROM poor)
SELECT station_id, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour, count(DISTINCT ts_hour) AS poor_hours,
       max(level) AS peak_index, count(DISTINCT indicator_id) AS n_pollutants
FROM episodes GROUP BY station_id, episode"""
