"""The results of :mod:`airskill.plans.feeds` in DuckDB SQL."""

from airskill.plans.catalogs_sql import STATION_INDICATOR_PAIRS
from airskill.plans.common_sql import unnest_json_array

FORECAST_RAW_JSON = (
    "json_object('time', time_text, 'value', value, 'code', indicator_code)::TEXT"
)

_FORECAST_CODES = "['sulphur_dioxide', 'nitrogen_dioxide', 'ozone', 'pm10', 'pm2_5']"

_PARSED_VALUE = r"""
CASE WHEN regexp_full_match(value_text, '\s*[-+.\deE]+\s*') AND isfinite(TRY_CAST(value_text AS DOUBLE))
     THEN TRY_CAST(value_text AS DOUBLE) END"""


def _parse_timestamp_sql(time_format: str) -> str:
    parsed = f"try_strptime(time_text, '{time_format}')"
    return (
        f"CASE WHEN strftime({parsed}, '{time_format}') = time_text THEN {parsed} END"
    )


# Local time is UTC+3 during daylight saving time (DST) and UTC+2 otherwise; the DST offset is tried first.
MEASUREMENT_ITEMS = f"""
measurement_responses AS (
    SELECT *, (http_status = 200 AND json_type(doc) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))) IS TRUE AS shaped
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM measurement_payloads)),
measurement_items AS (
    SELECT *, (item ->> 'measured') AS time_text, (item ->> 'value') AS value_text,
           {_parse_timestamp_sql("%Y-%m-%d %H:%M:%S")} AS measured, {_PARSED_VALUE} AS value,
           (measured - INTERVAL 3 HOUR) AT TIME ZONE 'UTC' AS in_summer,
           if(in_summer AT TIME ZONE 'Europe/Tallinn' = measured, in_summer, in_summer + INTERVAL 1 HOUR) AS measured_at
    FROM (SELECT payload_id, run_id, station_id, indicator_id, {unnest_json_array("doc")}
          FROM measurement_responses WHERE shaped))"""

VALIDATION_CTES = f"""
{MEASUREMENT_ITEMS},
forecast_responses AS (
    SELECT *, (http_status = 200 AND list_bool_and(list_transform(
                  ['time'] || {_FORECAST_CODES}, lambda c: (json_type(doc, '$.hourly.' || c) = 'ARRAY') IS TRUE))
              ) IS TRUE AS shaped
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM forecast_payloads)),
forecast_series AS (
    SELECT *, (doc ->> '$.hourly.time[*]') AS times, ((doc -> 'hourly' -> indicator_code) ->> '$[*]') AS texts,
           least(len(times), len(texts)) AS n
    FROM (SELECT *, unnest({_FORECAST_CODES}) AS indicator_code FROM forecast_responses WHERE shaped)),
forecast_items AS (
    SELECT *, {_parse_timestamp_sql("%Y-%m-%dT%H:%M")} AT TIME ZONE 'UTC' AS forecast_at, {_PARSED_VALUE} AS value
    FROM (SELECT payload_id, run_id, station_id, indicator_code, unnest(range(n)) AS position,
                 unnest(times[:n]) AS time_text, unnest(texts[:n]) AS value_text
          FROM forecast_series)),
responses AS (
    SELECT 'monitoring' AS source, payload_id, run_id, station_id, http_status, shaped FROM measurement_responses
    UNION ALL
    SELECT 'forecast', payload_id, run_id, station_id, http_status, shaped FROM forecast_responses),
entries AS (
    SELECT 'monitoring' AS source, payload_id, measured IS NULL AS bad_time, value_text, value FROM measurement_items
    UNION ALL
    SELECT 'forecast', payload_id, forecast_at IS NULL, value_text, value FROM forecast_items),
verdicts AS (
    SELECT source, payload_id, run_id, station_id,
           CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
                WHEN NOT shaped THEN 'bad_shape' WHEN bool_or(bad_time) THEN 'bad_time'
                WHEN count(value_text) > count(value) THEN 'bad_value' ELSE 'ok' END AS verdict,
           CASE WHEN shaped THEN count(bad_time) END AS n_entries
    FROM responses LEFT JOIN entries USING (source, payload_id)
    GROUP BY source, payload_id, run_id, station_id, http_status, shaped)"""

LOAD_CTES = f"""
{VALIDATION_CTES},
outcomes AS (
    SELECT source, run_id, if(bool_and(verdict = 'ok'), 'success', 'failed') AS status,
           CASE WHEN status = 'success' THEN sum(n_entries)::BIGINT END AS rows_loaded,
           count(*) FILTER (verdict <> 'ok') || ' of ' || count(*) || ' responses are unusable; the first is payload '
           || arg_min(payload_id || ' with ' || verdict, payload_id) FILTER (verdict <> 'ok') AS error_message
    FROM verdicts GROUP BY source, run_id),
ledger AS (
    SELECT * FROM outcomes
    UNION ALL
    SELECT source, run_id, status, rows_loaded, error_message FROM load_runs ANTI JOIN outcomes USING (source, run_id)),
loaded_measurements AS (
    SELECT run_id, station_id, indicator_id, measured_at, value, item::TEXT AS raw FROM measurement_items
    WHERE run_id IN (SELECT run_id FROM outcomes WHERE source = 'monitoring' AND status = 'success')
    QUALIFY row_number() OVER (PARTITION BY run_id, station_id, indicator_id, measured_at
                               ORDER BY payload_id, position) = 1),
loaded_forecasts AS (
    SELECT run_id, station_id, indicator_code, forecast_at, value, {FORECAST_RAW_JSON} AS raw
    FROM forecast_items
    WHERE run_id IN (SELECT run_id FROM outcomes WHERE source = 'forecast' AND status = 'success')
    QUALIFY row_number() OVER (PARTITION BY run_id, station_id, indicator_code, forecast_at
                               ORDER BY payload_id, position) = 1)"""

MEASUREMENT_REQUESTS = """
SELECT station_id, unnest([1, 3, 6, 21, 23])::BIGINT AS indicator_id, 'INDICATOR' AS request_type,
       '24.10.2025,31.10.2025' AS date_range
FROM dim_station"""

FORECAST_REQUESTS = """
SELECT station_id, lat AS latitude, lon AS longitude,
       (SELECT coalesce(string_agg(forecast_code, ',' ORDER BY indicator_id), '')
        FROM dim_indicator WHERE indicator_id IN (1, 3, 6, 21, 23)) AS hourly,
       '2025-10-23' AS start_date, '2025-10-30' AS end_date, 'UTC' AS timezone, 'cams_europe' AS domains
FROM dim_station"""

_RECORDED_RESPONSES_CTE = """
answers AS (
    SELECT * FROM measurement_payloads WHERE date_range = '30.10.2025,30.10.2025'
    QUALIFY row_number() OVER (PARTITION BY station_id, indicator_id ORDER BY fetched_at DESC, payload_id DESC) = 1)"""

FETCH_RECORDED_PAYLOADS = f"""
WITH {_RECORDED_RESPONSES_CTE}
SELECT station_id, indicator_id, payload_id, http_status,
       CASE WHEN http_status = 200 THEN 'ok' WHEN http_status <> 200 THEN 'http_error' ELSE 'no_answer' END AS outcome,
       CASE WHEN http_status = 200 THEN body END AS body
FROM ({MEASUREMENT_REQUESTS}) LEFT JOIN answers USING (station_id, indicator_id)"""

# Within a run, response IDs are assigned in request order, offset by run_id * 2^36.
FETCH_AND_LOAD = f"""
WITH {VALIDATION_CTES},
loads AS (
    SELECT *, step + (SELECT coalesce(max(run_id), 0) FROM load_runs) AS run_id,
           DATE '2025-10-30' - look_back_days AS first_date
    FROM (VALUES (1, 'monitoring', 7), (2, 'forecast', 7), (3, 'monitoring', 0), (4, 'forecast', 0))
         AS steps(step, source, look_back_days)),
requests AS (
    SELECT *, (run_id << 36) + row_number() OVER (PARTITION BY run_id ORDER BY station_id, indicator_id) AS answer_id
    FROM (SELECT source, run_id, station_id, unnest(if(source = 'forecast', [0], [1, 3, 6, 21, 23])) AS indicator_id,
                 strftime(first_date, '%d.%m.%Y') || ',30.10.2025' AS date_range
          FROM loads, dim_station WHERE is_active)),
recordings AS (
    FROM (SELECT 'monitoring' AS source, station_id, indicator_id, date_range, payload_id, fetched_at
          FROM measurement_payloads
          UNION ALL
          SELECT 'forecast', station_id, 0, strftime(start_date, '%d.%m.%Y,') || strftime(end_date, '%d.%m.%Y'),
                 payload_id, fetched_at
          FROM forecast_payloads)
    QUALIFY row_number() OVER (PARTITION BY source, station_id, indicator_id, date_range
                               ORDER BY fetched_at DESC, payload_id DESC) = 1),
answered AS (
    SELECT source, requests.run_id, answer_id, payload_id, coalesce(verdict, 'no_answer') AS verdict, n_entries
    FROM requests LEFT JOIN recordings USING (source, station_id, indicator_id, date_range)
    LEFT JOIN verdicts USING (source, payload_id)),
staged AS (
    SELECT run_id, count(DISTINCT (station_id, member, moment)) AS n_keys
    FROM answered JOIN (
        SELECT 'monitoring' AS source, payload_id, station_id, indicator_id::TEXT AS member, measured_at AS moment
        FROM measurement_items
        UNION ALL SELECT 'forecast', payload_id, station_id, indicator_code, forecast_at FROM forecast_items
    ) USING (source, payload_id)
    GROUP BY run_id)
SELECT source, look_back_days, run_id, count(answer_id) AS n_requests,
       if(bool_or(verdict <> 'ok'), 'failed', 'success') AS status,
       CASE WHEN status = 'success' THEN coalesce(sum(n_entries), 0)::BIGINT END AS rows_loaded,
       if(status = 'success', coalesce(any_value(n_keys), 0), 0) AS rows_staged,
       count(*) FILTER (verdict <> 'ok') || ' of ' || count(*) || ' responses are unusable; the first is payload '
       || arg_min(answer_id || ' with ' || verdict, answer_id) FILTER (verdict <> 'ok') AS error_message,
       (status = 'failed')::INT AS exit_code
FROM loads LEFT JOIN answered USING (source, run_id) LEFT JOIN staged USING (run_id)
GROUP BY source, look_back_days, run_id"""

PAYLOAD_SCHEMA_CHECK = f"WITH {VALIDATION_CTES} SELECT * FROM verdicts"

LOAD_MEASUREMENTS = f"WITH {LOAD_CTES} SELECT * FROM loaded_measurements"

LOAD_FORECASTS = f"WITH {LOAD_CTES} SELECT * FROM loaded_forecasts"

AUDITED_LOAD_LEDGER = f"WITH {LOAD_CTES} SELECT * FROM ledger"

HARVEST_READINGS = f"""
WITH {MEASUREMENT_ITEMS},
harvest AS (
    SELECT payload_id, position, station_id, TRY_CAST(item ->> 'indicator' AS BIGINT) AS indicator_id,
           TRY_CAST(item ->> 'id' AS BIGINT) AS monitoring_id, measured, value, NULL::TEXT AS error_status
    FROM measurement_items
    UNION ALL
    SELECT payload_id, 0, station_id, indicator_id, NULL, NULL, NULL,
           coalesce(nullif(http_status, 200)::TEXT, error_text, 'unreadable')
    FROM measurement_responses WHERE NOT shaped)
SELECT payload_id, position, station_id, station_name, station_type, station_code, indicator_id, monitoring_id,
       measured, value, error_status
FROM harvest LEFT JOIN dim_station USING (station_id)"""

HARVEST_ADVERTISED = f"""
WITH {_RECORDED_RESPONSES_CTE},
asked AS (SELECT * FROM ({STATION_INDICATOR_PAIRS}) LEFT JOIN answers USING (station_id, indicator_id))
SELECT * FROM ({HARVEST_READINGS}) SEMI JOIN asked USING (payload_id)
UNION ALL BY NAME
SELECT 0 AS position, station_id, station_name, station_type, station_code, indicator_id, 'not recorded' AS error_status
FROM asked LEFT JOIN dim_station USING (station_id) WHERE payload_id IS NULL"""

STATION_LAST_HOUR = f"""
SELECT payload_id, position, station_id, station_name, station_code, station_type, indicator_id, indicator_name,
       formula, unit, description, value, measured, monitoring_id
FROM ({HARVEST_READINGS}) LEFT JOIN dim_indicator USING (indicator_id)
QUALIFY measured = max(measured) OVER ()"""
