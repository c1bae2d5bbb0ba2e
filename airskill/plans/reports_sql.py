"""The results of :mod:`airskill.plans.reports` in DuckDB SQL, for the periods of :mod:`airskill.plans.pinned`."""

from airskill.plans.common_sql import (
    FACT_KEY,
    IN_REPORT_PERIOD,
    IN_REPORT_WEEK,
    LEVELS_CTE,
    LOCAL_TIME,
    PAIRS_CTE,
)
from airskill.plans.index_sql import INDEX_KPIS
from airskill.plans.quality_sql import QUALITY_STATUS
from airskill.plans.verification_sql import FORECAST_METRICS

_BOUNDARY_CTES = """
ranges AS (SELECT indicator_id, level, min(value) AS lower_bound, max(value) AS upper_bound FROM graded GROUP BY ALL),
observed AS (
    SELECT indicator_id, coalesce(list(lower_bound ORDER BY level) FILTER (level >= 2), []) AS boundaries
    FROM ranges GROUP BY ALL)"""

DIMENSION_LABELS = """
SELECT 'station' AS kind, station_id AS member_id, station_name || ' (' || station_code || ')' AS label,
       row_number() OVER (ORDER BY station_name, station_id) AS position
FROM dim_station
UNION ALL
SELECT 'indicator', indicator_id,
       indicator_name || ' (' || replace(replace(formula, '<sub>', ''), '</sub>', '') || ')',
       row_number() OVER (ORDER BY indicator_id)
FROM dim_indicator"""

SERIES_EXTENT = f"""
WITH {PAIRS_CTE}
SELECT station_id, indicator_id, count(*) AS n_pairs, min({LOCAL_TIME}::DATE) AS first_date,
       max({LOCAL_TIME}::DATE) AS last_date
FROM pairs GROUP BY ALL"""

POLLUTANT_SERIES = f"""
WITH {LEVELS_CTE}
SELECT station_id, indicator_id, ts_hour, {LOCAL_TIME} AS ts_local, m.value AS measured_value,
       f.value AS forecast_value, f.value - m.value AS error, abs(f.value - m.value) AS abs_error,
       m.level AS measured_index, f.level AS forecast_index
FROM levelled m JOIN levelled f USING (station_id, indicator_id, ts_hour)
WHERE m.observation_type = 'measured' AND f.observation_type = 'forecast' AND {IN_REPORT_PERIOD}"""

FORECAST_SCORECARD = f"""
SELECT station_id, indicator_id, station_name, indicator_name, unit, n_observations, mae, bias, correlation,
       CASE WHEN round(correlation, 9) > 0.8 THEN 'very good' WHEN round(correlation, 9) > 0.5 THEN 'moderate'
            WHEN correlation IS NOT NULL THEN 'weak' ELSE 'not computable' END AS correlation_verdict,
       CASE WHEN round(bias, 9) >= 0.5 THEN 'overestimates' WHEN round(bias, 9) <= -0.5 THEN 'underestimates'
            ELSE 'none' END AS bias_verdict
FROM ({FORECAST_METRICS}) JOIN dim_station USING (station_id) JOIN dim_indicator USING (indicator_id)"""

STATION_SERIES_LOOKUP = f"""
SELECT station_id, ts_hour, {LOCAL_TIME} AS ts_local, value,
       row_number() OVER (PARTITION BY station_id ORDER BY ts_hour) AS position
FROM hourly_facts JOIN dim_station USING (station_id)
WHERE station_code = 'K12' AND indicator_id = 23 AND observation_type = 'measured' AND value IS NOT NULL"""

OBSERVED_LEVEL_RANGES = f"WITH {LEVELS_CTE}, {_BOUNDARY_CTES} SELECT * FROM ranges"

OBSERVED_BOUNDARIES = f"""
WITH {LEVELS_CTE}, {_BOUNDARY_CTES},
charted AS (
    SELECT *, 1 + len(list_filter(boundaries, lambda b: b <= value)) AS chart_level
    FROM graded JOIN observed USING (indicator_id))
SELECT indicator_id, boundaries, count(*) AS n_values, count(*) FILTER (chart_level <> level) AS n_renumbered
FROM charted GROUP BY ALL"""

THRESHOLD_CROSSINGS = f"""
WITH {LEVELS_CTE},
lines AS (
    SELECT *, lead(value) OVER series AS y2, epoch(lead(ts_hour) OVER series) - epoch(ts_hour) AS duration
    FROM levelled WINDOW series AS (PARTITION BY station_id, indicator_id, observation_type ORDER BY ts_hour)),
crossings AS (
    SELECT *, duration * (b - value) / (y2 - value) AS offset_seconds, unnest([-1e-9, 1e-9]) AS nudge
    FROM (SELECT *, unnest(limits) AS b FROM lines)
    WHERE (value < b AND b < y2) OR (y2 < b AND b < value))
SELECT {FACT_KEY}, 0 AS point, 0::DOUBLE AS offset_seconds, value FROM hourly_facts
UNION ALL
SELECT {FACT_KEY}, (row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY offset_seconds, nudge))::INT,
       offset_seconds, b + nudge
FROM crossings"""

LEVEL_SEGMENTS = f"""
WITH {PAIRS_CTE}, {LEVELS_CTE}, {_BOUNDARY_CTES},
lines AS (
    SELECT {FACT_KEY}, boundaries, value AS y1, lead(value) OVER series AS y2,
           epoch(lead(ts_hour) OVER series) - epoch(ts_hour) AS duration
    FROM hourly_facts SEMI JOIN pairs USING (station_id, indicator_id, ts_hour) JOIN observed USING (indicator_id)
    WINDOW series AS (PARTITION BY station_id, indicator_id, observation_type ORDER BY ts_hour)
    QUALIFY y1 + y2 IS NOT NULL),
starts AS (
    SELECT *, y1 AS y, 0::DOUBLE AS start_seconds FROM lines
    UNION ALL
    SELECT *, duration * (y - y1) / (y2 - y1) FROM (SELECT *, unnest(boundaries) AS y FROM lines)
    WHERE y > least(y1, y2) AND y < greatest(y1, y2)),
pieces AS (
    SELECT *, (row_number() OVER line - 1)::INT AS piece,
           coalesce(lead(start_seconds) OVER line, duration) AS end_seconds,
           (y + coalesce(lead(y) OVER line, y2)) / 2 AS middle
    FROM starts WINDOW line AS (PARTITION BY {FACT_KEY} ORDER BY start_seconds))
SELECT {FACT_KEY}, piece, start_seconds, end_seconds,
       (1 + len(list_filter(boundaries, lambda b: b <= middle)))::INT AS segment_level
FROM pieces"""

STATION_REPORT = f"""
WITH {PAIRS_CTE},
pages AS (
    SELECT station_id, indicator_id, count(*) AS n_pairs, count(*) FILTER ({IN_REPORT_WEEK}) AS period_pairs,
           max(ts_hour) FILTER ({IN_REPORT_WEEK}) AS last_hour
    FROM pairs GROUP BY ALL HAVING period_pairs > 0),
drawn AS (
    SELECT station_id, indicator_id, count(*) AS n FROM ({LEVEL_SEGMENTS}) JOIN pages USING (station_id, indicator_id)
    WHERE {IN_REPORT_WEEK} AND ts_hour < last_hour GROUP BY ALL),
names AS ({DIMENSION_LABELS})
SELECT station_id, indicator_id, s.label AS station_label, i.label AS indicator_label, n_pairs, period_pairs, mae, bias,
       correlation, correlation_verdict, bias_verdict, latest_index, mean_index, match_pct,
       coalesce(n, 0) AS n_segments, (SELECT count(*) FROM ({QUALITY_STATUS}) WHERE status = 'failed') AS failed_checks
FROM pages
JOIN names s ON s.kind = 'station' AND s.member_id = station_id
JOIN names i ON i.kind = 'indicator' AND i.member_id = indicator_id
LEFT JOIN ({FORECAST_SCORECARD}) USING (station_id, indicator_id)
LEFT JOIN drawn USING (station_id, indicator_id)
LEFT JOIN ({INDEX_KPIS.replace(IN_REPORT_PERIOD, IN_REPORT_WEEK)}) USING (station_id)"""
