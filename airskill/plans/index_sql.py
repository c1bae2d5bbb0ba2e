"""The results of :mod:`airskill.plans.index` in DuckDB SQL, for the periods of :mod:`airskill.plans.pinned`."""

from airskill.plans.common_sql import (
    IN_REPORT_PERIOD,
    LEVEL_LABELS,
    LEVELS_CTE,
    LOCAL_TIME,
)

POLLUTANT_INDEX = f"""
WITH {LEVELS_CTE}
SELECT station_id, indicator_id, ts_hour, observation_type, value, level AS pollutant_index FROM levelled"""

OVERALL_INDEX = f"WITH {LEVELS_CTE} SELECT * FROM overall"

INDEX_MATCH = f"WITH {LEVELS_CTE} SELECT * FROM matches"

INDEX_SERIES = f"""
WITH {LEVELS_CTE}
SELECT station_id, ts_hour, {LOCAL_TIME} AS ts_local, m.overall_index AS measured_index,
       f.overall_index AS forecast_index, m.overall_index = f.overall_index AS levels_match
FROM (FROM overall WHERE observation_type = 'measured') m
FULL JOIN (FROM overall WHERE observation_type = 'forecast') f USING (station_id, ts_hour)
WHERE {IN_REPORT_PERIOD}"""

INDEX_KPIS = f"""
WITH {LEVELS_CTE},
stations AS (
    SELECT station_id,
           arg_max(overall_index, ts_hour) FILTER (observation_type = 'measured') AS latest_index,
           avg(overall_index) FILTER (observation_type = 'measured') AS mean_index
    FROM overall WHERE {IN_REPORT_PERIOD} GROUP BY ALL),
agreement AS (
    SELECT station_id, count(*) AS n, 100 * avg(levels_match::INT) AS match_pct
    FROM matches WHERE {IN_REPORT_PERIOD} GROUP BY ALL)
SELECT station_id, latest_index, {LEVEL_LABELS}[latest_index] AS latest_label, mean_index,
       coalesce(n, 0) AS paired_hours, match_pct
FROM stations LEFT JOIN agreement USING (station_id)"""

STATION_MAP_SNAPSHOT = f"""
WITH {LEVELS_CTE},
latest AS (
    SELECT station_id, ts_hour, overall_index AS measured_index, forecast_index
    FROM overall LEFT JOIN matches USING (station_id, ts_hour)
    WHERE observation_type = 'measured'
    QUALIFY ts_hour = max(ts_hour) OVER (PARTITION BY station_id))
SELECT station_id, station_name, lat, lon, ts_hour, measured_index, forecast_index,
       {LEVEL_LABELS}[measured_index] AS label,
       ['#50f0e6', '#50ccaa', '#f0e641', '#ff5050', '#960032', '#7d2181'][measured_index] AS colour
FROM dim_station LEFT JOIN latest USING (station_id)"""

FIVE_POLLUTANT_INDEX_MATCH = f"""
WITH {LEVELS_CTE},
whole AS (
    SELECT station_id, ts_hour FROM graded
    GROUP BY station_id, ts_hour HAVING count(DISTINCT (indicator_id, observation_type)) = 10)
SELECT station_id, count(*) AS full_hours, count(*) FILTER (levels_match) AS n_match,
       count(*) FILTER (forecast_index > measured_index) AS n_over,
       count(*) FILTER (forecast_index < measured_index) AS n_under, 100 * avg(levels_match::INT) AS match_pct
FROM matches JOIN whole USING (station_id, ts_hour) GROUP BY ALL"""

INDEX_CONFUSION_MATRIX = f"""
WITH {LEVELS_CTE},
cells AS (SELECT (range // 6 + 1)::INT AS measured_index, (range % 6 + 1)::INT AS forecast_index FROM range(36)),
counted AS (
    SELECT measured_index, forecast_index, count(ts_hour) AS n_hours
    FROM cells LEFT JOIN matches USING (measured_index, forecast_index) GROUP BY ALL)
SELECT *, 100 * n_hours / nullif(sum(n_hours) OVER (PARTITION BY measured_index), 0) AS row_pct FROM counted"""

POOR_AIR_WARNING_SKILL = f"""
WITH {LEVELS_CTE},
local_days AS (
    SELECT station_id, {LOCAL_TIME}::DATE, bool_or(measured_index >= 4) AS poor,
           bool_or(forecast_index >= 4) AS warned
    FROM matches GROUP BY ALL)
SELECT station_id, count(*) FILTER (poor AND warned) AS hits, count(*) FILTER (poor AND NOT warned) AS misses,
       count(*) FILTER (warned AND NOT poor) AS false_alarms, count(*) FILTER (NOT (poor OR warned)) AS quiet_days,
       hits / nullif(hits + misses, 0) AS hit_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM local_days GROUP BY station_id"""

DOMINANT_POLLUTANT = f"""
WITH {LEVELS_CTE},
ranked AS (
    SELECT *, level = max(level) OVER (PARTITION BY station_id, ts_hour, observation_type) AS dominant,
           count(*) OVER (PARTITION BY station_id, ts_hour, observation_type, level) AS n_alike
    FROM graded)
SELECT station_id, observation_type, indicator_id, count(*) AS n_hours, count(*) FILTER (dominant) AS n_dominant,
       count(*) FILTER (dominant AND n_alike = 1) AS n_sole
FROM ranked GROUP BY ALL"""

INDEX_VERSION_CHANGE = f"""
WITH {LEVELS_CTE},
versions AS (SELECT *, unnest(['current', 'strict']) AS index_version, unnest([1, 0.75]) AS factor FROM graded),
regraded AS (SELECT *, 1 + len(list_filter(limits, lambda b: b * factor <= value)) AS new_level FROM versions),
station_hours AS (
    SELECT index_version, station_id, ts_hour, max(new_level) FILTER (observation_type = 'measured') AS m,
           max(new_level) FILTER (observation_type = 'forecast') AS f
    FROM regraded GROUP BY ALL)
SELECT index_version, station_id, count(*) AS paired_hours, avg(m) AS mean_measured_index,
       avg(f) AS mean_forecast_index, 100 * avg((m = f)::INT) AS match_pct,
       count(*) FILTER (m <> measured_index) AS n_changed
FROM station_hours JOIN matches USING (station_id, ts_hour) GROUP BY ALL"""
