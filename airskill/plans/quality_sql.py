"""The results of :mod:`airskill.plans.quality` in DuckDB SQL."""

from airskill.plans.common_sql import FACT_KEY

RUN_QUALITY_CHECKS = f"""
WITH checks(test_name, rows_checked, rows_failing, details) AS (
    SELECT 'fact_no_negative_values', count(value), count(*) FILTER (value < 0),
           'A concentration cannot be negative.'
    FROM hourly_facts
    UNION ALL
    SELECT 'fact_pk_unique', count(*), count(*) FILTER (copies > 1), 'One row is expected per {FACT_KEY}.'
    FROM (SELECT count(*) OVER (PARTITION BY {FACT_KEY}) AS copies FROM hourly_facts)
    UNION ALL
    SELECT 'fact_indicators_have_dim', count(*),
           count(*) FILTER (indicator_id NOT IN (SELECT indicator_id FROM dim_indicator)),
           'Every indicator_id needs a row in its dimension.'
    FROM hourly_facts
    UNION ALL
    SELECT 'fact_measurements_recent', 1, (count(*) FILTER (ts_hour >= TIMESTAMPTZ '2025-10-27 05:00:00+00') = 0)::INT,
           'Measurements may be 6 hours old at most. Newest hour in UTC: '
           || coalesce((max(ts_hour) AT TIME ZONE 'UTC')::TEXT, 'puudub')
    FROM hourly_facts WHERE observation_type = 'measured')
SELECT test_name, TIMESTAMPTZ '2025-10-27 11:00:00+00' AS run_at, if(rows_failing = 0, 'passed', 'failed') AS status,
       rows_checked, rows_failing, details
FROM checks"""

QUALITY_STATUS = """
WITH latest AS (
    SELECT * FROM test_results
    QUALIFY row_number() OVER (PARTITION BY test_name ORDER BY run_at DESC, test_id DESC) = 1)
SELECT test_name, test_id, run_at, status,
       CASE status WHEN 'passed' THEN '✓ läbitud' WHEN 'failed' THEN '✗ ei ole läbitud' END AS status_text,
       rows_checked, rows_failing, details, count(*) FILTER (status = 'failed') OVER () AS failed_checks,
       failed_checks = 0 AS all_passed
FROM latest"""

QUALITY_INCIDENTS = """
WITH history AS (
    SELECT *, count(*) FILTER (status <> 'failed') OVER checks AS incident, lead(run_at) OVER checks AS next_at,
           row_number() OVER checks AS place
    FROM test_results WINDOW checks AS (PARTITION BY test_name ORDER BY run_at, test_id))
SELECT first(test_id ORDER BY place) AS first_test_id, test_name, min(run_at) AS started_at,
       count(*) AS n_failures, max(rows_failing) AS worst_rows_failing, last(next_at ORDER BY place) AS resolved_at
FROM history WHERE status = 'failed' GROUP BY test_name, incident"""

QUALITY_OFFENDERS = """
SELECT f.*,
       concat_ws(',', CASE WHEN value < 0 THEN 'negative_value' END,
                 CASE WHEN i.indicator_id IS NULL THEN 'unknown_indicator' END,
                 CASE WHEN s.station_id IS NULL THEN 'unknown_station' END) AS reasons,
       started_at AS run_started_at
FROM hourly_facts f
LEFT JOIN dim_indicator i ON i.indicator_id = f.indicator_id
LEFT JOIN dim_station s ON s.station_id = f.station_id
LEFT JOIN load_runs ON run_id = source_run_id
WHERE reasons <> ''"""

CHECK_STAGED_CONSTRAINTS = """
WITH staged AS (
    SELECT 'monitoring' AS source, run_id, station_id, indicator_id::TEXT AS indicator, measured_at AS moment,
           indicator_id IN (SELECT indicator_id FROM dim_indicator) AS indicator_known
    FROM stg_measurements
    UNION ALL
    SELECT 'forecast', run_id, station_id, indicator_code, forecast_at,
           EXISTS (SELECT 1 FROM dim_indicator WHERE forecast_code = indicator_code)
    FROM stg_forecasts),
judged AS (
    SELECT source, run_id, indicator_known, station_id IN (SELECT station_id FROM dim_station) AS station_known,
           EXISTS (SELECT 1 FROM load_runs r WHERE r.run_id = s.run_id AND r.source = s.source) AS run_known,
           count(*) OVER (PARTITION BY source, run_id, station_id, indicator, floor(epoch(moment) / 3600)) = 1
               AS hour_unique
    FROM staged s)
SELECT source, run_id, rule, if(bool_and(holds), 'passed', 'failed') AS status, count(*) AS rows_checked,
       count(*) FILTER (NOT holds) AS rows_failing
FROM judged UNPIVOT (holds FOR rule IN (run_known, station_known, indicator_known, hour_unique))
GROUP BY ALL"""

_RUN_EXISTS = "run_id IN (SELECT run_id FROM load_runs)"

# Table name -> (primary key, other non-null columns, predicates of additional rules by rule name).
_CONSTRAINTS = {
    "load_runs": (
        "run_id",
        "source, started_at, status",
        {"status_allowed": "status IN ('running', 'success', 'failed')"},
    ),
    "stg_measurements": (
        "run_id, station_id, indicator_id, measured_at",
        "loaded_at",
        {"run_id_known": _RUN_EXISTS},
    ),
    "stg_forecasts": (
        "run_id, station_id, indicator_code, forecast_at",
        "loaded_at",
        {"run_id_known": _RUN_EXISTS},
    ),
    "hourly_facts": (
        FACT_KEY,
        "",
        {
            "observation_type_allowed": "observation_type IN ('measured', 'forecast')",
            "station_id_known": "station_id IN (SELECT station_id FROM dim_station)",
            "indicator_id_known": "indicator_id IN (SELECT indicator_id FROM dim_indicator)",
        },
    ),
    "dim_station": ("station_id", "station_name, lat, lon, is_active, updated_at", {}),
    "dim_indicator": ("indicator_id", "indicator_name, updated_at", {}),
    "test_results": (
        "test_id",
        "run_at, test_name, status",
        {"status_allowed": "status IN ('passed', 'failed')"},
    ),
}

CHECK_TABLE_CONSTRAINTS = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{rule}' AS rule, if(bool_or(NOT holds), 'failed', 'passed') AS status,
       count(*) AS rows_checked, count(*) FILTER (NOT holds) AS rows_failing
FROM (SELECT {condition} AS holds FROM {table})"""
    for table, (primary_key, required_columns, extra_rules) in _CONSTRAINTS.items()
    for rule, condition in {
        "required_filled": " AND ".join(
            f"{c} IS NOT NULL"
            for c in f"{primary_key}, {required_columns}".split(", ")
            if c
        ),
        "key_unique": f"count(*) OVER (PARTITION BY {primary_key}) = 1",
        **extra_rules,
    }.items()
)
