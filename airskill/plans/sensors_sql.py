"""The results of :mod:`airskill.plans.sensors` in DuckDB SQL."""

from airskill.plans.common_sql import PAIRS_CTE

_READINGS_CTE = "readings AS (SELECT * FROM hourly_facts WHERE observation_type = 'measured' AND value IS NOT NULL)"


def _neighbour_pairs_cte(radius_km: float) -> str:
    return f"""
links AS (
    SELECT a.station_id, b.station_id AS other_id
    FROM dim_station a JOIN dim_station b ON b.lat BETWEEN a.lat - {radius_km} / 110 AND a.lat + {radius_km} / 110
    WHERE a.station_id <> b.station_id AND 2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) <= {radius_km})"""


SERIES_COVERAGE = """
WITH series_hours AS (
    SELECT station_id, indicator_id, ts_hour, count(value) FILTER (observation_type = 'measured') AS m,
           count(value) FILTER (observation_type = 'forecast') AS f
    FROM hourly_facts GROUP BY ALL)
SELECT station_id, indicator_id, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour,
       ((epoch(last_hour) - epoch(first_hour)) / 3600 + 1)::BIGINT AS span_hours,
       sum(m)::BIGINT AS measured_hours, sum(f)::BIGINT AS forecast_hours, sum(m * f)::BIGINT AS shared_hours,
       100 * (span_hours - measured_hours) / span_hours AS missing_pct,
       100 * shared_hours / span_hours AS shared_pct
FROM series_hours GROUP BY station_id, indicator_id"""

MEASUREMENT_OUTAGES = f"""
WITH {PAIRS_CTE}, {_READINGS_CTE},
stretches AS (
    SELECT station_id, indicator_id, ts_hour + INTERVAL 1 HOUR AS first_hour,
           coalesce(lead(ts_hour) OVER (PARTITION BY station_id, indicator_id ORDER BY ts_hour) - INTERVAL 1 HOUR,
                    (SELECT max(ts_hour) FROM measured)) AS last_hour
    FROM readings QUALIFY first_hour <= last_hour)
SELECT *, ((epoch(last_hour) - epoch(first_hour)) / 3600 + 1)::BIGINT AS n_hours,
       (SELECT count(*) FROM measured m
        WHERE m.station_id = s.station_id AND m.indicator_id = s.indicator_id
          AND m.ts_hour BETWEEN first_hour AND last_hour) AS n_null_rows,
       last_hour = (SELECT max(ts_hour) FROM measured) AS ongoing
FROM stretches s"""

OUTLIER_FLAGS = f"""
WITH {_READINGS_CTE},
series AS (
    SELECT station_id, indicator_id, list_sort(list(value))[ceil(count(*) / 4)::INT] AS q1,
           list_sort(list(value))[ceil(3 * count(*) / 4)::INT] AS q3
    FROM readings GROUP BY ALL)
SELECT station_id, indicator_id, ts_hour, value, q1, q3, if(value > q3, 'high', 'low') AS direction
FROM readings JOIN series USING (station_id, indicator_id)
WHERE value NOT BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9"""

STUCK_SENSOR_SPELLS = f"""
WITH {PAIRS_CTE}, {_READINGS_CTE},
steps AS (
    SELECT *, (lag(value) OVER series = value
               AND lag(ts_hour) OVER series = ts_hour - INTERVAL 1 HOUR) IS NOT TRUE AS begins
    FROM readings WINDOW series AS (PARTITION BY station_id, indicator_id ORDER BY ts_hour)),
spells AS (SELECT *, sum(begins::INT) OVER (PARTITION BY station_id, indicator_id ORDER BY ts_hour) AS spell FROM steps)
SELECT station_id, indicator_id, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour, count(*) AS n_hours,
       min(s.value) AS value, max(f.value) - min(f.value) AS forecast_range
FROM spells s LEFT JOIN forecast f USING (station_id, indicator_id, ts_hour)
GROUP BY station_id, indicator_id, spell HAVING count(*) >= 6"""

FILL_SHORT_GAPS = f"""
WITH {_READINGS_CTE},
gaps AS (
    SELECT *, lead(value) OVER series AS next_value,
           ((epoch(lead(ts_hour) OVER series) - epoch(ts_hour)) / 3600)::BIGINT AS distance
    FROM readings WINDOW series AS (PARTITION BY station_id, indicator_id ORDER BY ts_hour)
    QUALIFY distance <= 4)
SELECT station_id, indicator_id, ts_hour, value, false AS is_filled FROM readings
UNION ALL
SELECT station_id, indicator_id, ts_hour + to_hours(step), value + (next_value - value) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps)"""

NEIGHBOUR_CONSISTENCY = f"""
WITH {_READINGS_CTE}, {_neighbour_pairs_cte(10)},
around AS (
    SELECT l.station_id, indicator_id, ts_hour, median(value) AS typical
    FROM links l JOIN readings r ON r.station_id = l.other_id GROUP BY ALL HAVING count(*) >= 2)
SELECT station_id, indicator_id, count(*) AS n_hours, avg(value - typical) AS mean_deviation,
       avg(abs(value - typical)) AS mean_abs_deviation
FROM readings JOIN around USING (station_id, indicator_id, ts_hour) GROUP BY ALL"""

STATION_SITE_GROUPS = f"""
WITH RECURSIVE {_neighbour_pairs_cte(5)},
reachable(station_id, other_id) AS (
    SELECT station_id, station_id FROM dim_station
    UNION
    SELECT r.station_id, l.other_id FROM reachable r JOIN links l ON l.station_id = r.other_id)
SELECT station_id, min(other_id) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.station_id = r.station_id) AS n_links
FROM reachable r GROUP BY station_id"""
