"""The results of :mod:`airskill.plans.warehouse` in DuckDB SQL."""

from airskill.plans import index_sql, verification_sql
from airskill.plans.catalogs_sql import SEEDED_DIMENSIONS_CTE
from airskill.plans.common_sql import (
    CLAMPED_VALUE,
    CORRELATION,
    FACT_KEY,
    IN_REPORT_WEEK,
    LEVELS_CTE,
    LOCAL_TIME,
    PAIRS_CTE,
    SUCCESSFUL_ROWS_CTE,
    observations,
    winners,
)
from airskill.plans.feeds_sql import LOAD_CTES

_UPSERT_SQL = f"SELECT * FROM winners UNION ALL SELECT * FROM hourly_facts ANTI JOIN winners USING ({FACT_KEY})"


def latest_batch_sql(staging_table: str, runs_table: str, source: str) -> str:
    """Build a subquery for the staged rows of a source's latest successful run (highest ``run_id``)."""
    latest_run_sql = f"SELECT max(run_id) FROM {runs_table} WHERE source = '{source}' AND status = 'success'"
    return f"(SELECT * FROM {staging_table} WHERE run_id = ({latest_run_sql}))"


def _reloaded_staging_sql(feed: str, source: str) -> str:
    return f"""(
        SELECT * FROM stg_{feed} WHERE run_id NOT IN (SELECT run_id FROM outcomes WHERE source = '{source}')
        UNION ALL BY NAME SELECT * FROM loaded_{feed})"""


def _valid_observations_sql(stations_table: str, indicators_table: str) -> str:
    return f"""(
        SELECT * FROM observations
        QUALIFY bool_and(station_id IN (SELECT station_id FROM {stations_table})
                         AND indicator_id IN (SELECT indicator_id FROM {indicators_table}))
                OVER (PARTITION BY observation_type, source_run_id))"""


_LATEST_BATCHES = (
    latest_batch_sql("stg_measurements", "load_runs", "monitoring"),
    latest_batch_sql("stg_forecasts", "load_runs", "forecast"),
)
STORED_BATCHES = observations(*_LATEST_BATCHES)
_RELOADED_BATCHES = observations(
    latest_batch_sql(
        _reloaded_staging_sql("measurements", "monitoring"), "ledger", "monitoring"
    ),
    latest_batch_sql(
        _reloaded_staging_sql("forecasts", "forecast"), "ledger", "forecast"
    ),
    "seeded_indicators",
)

MERGE_FACTS = f"WITH {STORED_BATCHES}, {winners(_valid_observations_sql('dim_station', 'dim_indicator'))} {_UPSERT_SQL}"

_MERGE_TIMES = (
    "2025-10-27 19:00",
    "2025-10-28 07:00",
    "2025-10-29 08:00",
    "2025-10-30 07:00",
    "2025-10-30 08:00",
)


def _merge_step_ctes(step: int, merge_time: str) -> str:
    """Build the ``facts_<step>`` and ``changes_<step>`` CTEs for one merge into the previous step's facts."""
    merged_at = f"TIMESTAMPTZ '{merge_time}:00+00'"
    runs_sql = f"(FROM load_runs WHERE started_at < {merged_at})"
    batches = latest_batch_sql(
        "stg_measurements", runs_sql, "monitoring"
    ), latest_batch_sql("stg_forecasts", runs_sql, "forecast")
    return f"""
facts_{step} AS MATERIALIZED (
    WITH {observations(*batches)}, {winners(_valid_observations_sql("dim_station", "dim_indicator"))}
    FROM winners UNION ALL FROM facts_{step - 1} ANTI JOIN winners USING ({FACT_KEY})),
changes_{step} AS (
    SELECT {merged_at} AS merged_at, (ts_hour AT TIME ZONE 'UTC')::DATE AS day,
           count(*) FILTER (a.station_id IS NULL) AS n_added,
           count(a.station_id) FILTER (a.value IS DISTINCT FROM b.value) AS n_revised,
           count(a.station_id) FILTER (a.value IS NOT DISTINCT FROM b.value
                                       AND a.source_run_id IS DISTINCT FROM b.source_run_id) AS n_restamped,
           count(*) AS n_facts
    FROM facts_{step} b LEFT JOIN facts_{step - 1} a USING ({FACT_KEY}) GROUP BY day)"""


CHANGED_DAYS_LOG = f"""
WITH facts_0 AS (FROM hourly_facts), {",".join(_merge_step_ctes(*step) for step in enumerate(_MERGE_TIMES, 1))}
FROM ({" UNION ALL ".join(f"FROM changes_{step}" for step, _ in enumerate(_MERGE_TIMES, 1))})
WHERE n_added + n_revised + n_restamped > 0"""


def _recovery_summary_sql(table: str, final_table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
           (SELECT count(*) FROM {final_table}) AS rows_after,
           (SELECT count(*) FROM (FROM {final_table} EXCEPT FROM {table})) AS rows_changed"""


# Recovery rolls forward a write that was interrupted after its commit, so the next job reads the final rows.
RECOVER_WAREHOUSE = f"""
WITH {SEEDED_DIMENSIONS_CTE}, {observations(*_LATEST_BATCHES, "seeded_indicators")},
{winners(_valid_observations_sql("seeded_stations", "seeded_indicators"))}, merged AS ({_UPSERT_SQL})
SELECT *, CASE rows_changed WHEN 0 THEN 'before' ELSE 'after' END AS state_seen, rows_after AS rows_seen
FROM ({_recovery_summary_sql("dim_station", "seeded_stations")} UNION ALL {_recovery_summary_sql("dim_indicator", "seeded_indicators")}
      UNION ALL {_recovery_summary_sql("hourly_facts", "merged")})"""

IMPORT_FACTS = f"""
WITH keyed AS (SELECT * REPLACE (to_timestamp(floor(epoch(ts_hour) / 3600) * 3600) AS ts_hour) FROM fact_imports),
stored AS (SELECT {FACT_KEY}, value AS old_value, true AS is_stored FROM hourly_facts),
judged AS (
    SELECT row_id, old_value,
           CASE WHEN station_id IS NULL OR indicator_id IS NULL OR ts_hour IS NULL OR observation_type IS NULL
                THEN 'null_key'
                WHEN observation_type NOT IN ('measured', 'forecast') THEN 'bad_type'
                WHEN station_id NOT IN (SELECT station_id FROM dim_station) THEN 'unknown_station'
                WHEN indicator_id NOT IN (SELECT indicator_id FROM dim_indicator) THEN 'unknown_indicator'
                WHEN is_stored THEN 'already_stored'
                WHEN row_number() OVER same_key > 1 THEN 'repeated' ELSE 'added' END AS outcome,
           first_value(CASE observation_type WHEN 'measured' THEN {CLAMPED_VALUE} ELSE value END)
               OVER same_key AS new_value
    FROM keyed LEFT JOIN stored USING ({FACT_KEY})
    WINDOW same_key AS (PARTITION BY {FACT_KEY} ORDER BY row_id))
SELECT row_id, outcome,
       CASE WHEN outcome = 'already_stored' THEN old_value
            WHEN outcome IN ('added', 'repeated') THEN new_value END AS stored_value
FROM judged"""

NETWORK_HOURS_SQL = f"""
WITH {PAIRS_CTE}, {LEVELS_CTE},
in_week AS (SELECT * FROM scored WHERE {IN_REPORT_WEEK}),
fits AS (
    SELECT ts_hour, indicator_id, count(*) AS n_stations, avg(abs_error) AS mae, avg(diff) AS bias,
           {CORRELATION} AS correlation
    FROM in_week GROUP BY ts_hour, indicator_id),
peaks AS (
    SELECT *, 'measured' AS observation_type FROM in_week
    QUALIFY row_number() OVER (PARTITION BY ts_hour, indicator_id ORDER BY measured_value DESC, station_id) = 1)
SELECT ts_hour, indicator_id, indicator_name, n_stations, mae, bias, correlation, station_id AS peak_station_id,
       station_name AS peak_station_name, measured_value AS peak_measured, forecast_value AS peak_forecast,
       level AS peak_index
FROM fits JOIN peaks USING (ts_hour, indicator_id) JOIN levelled USING ({FACT_KEY})
LEFT JOIN dim_indicator USING (indicator_id) LEFT JOIN dim_station USING (station_id)"""

MERGE_DRY_RUN = f"""
WITH {STORED_BATCHES}, {winners("observations")},
changes AS (
    SELECT observation_type,
           CASE WHEN w.station_id IS NULL THEN 'untouched' WHEN f.station_id IS NULL THEN 'added'
                WHEN w.value IS NOT DISTINCT FROM f.value THEN 'unchanged'
                WHEN w.value IS NULL THEN 'blanked' ELSE 'revised' END AS change,
           change <> 'untouched' AND (station_id NOT IN (SELECT station_id FROM dim_station)
                                      OR indicator_id NOT IN (SELECT indicator_id FROM dim_indicator)) AS is_unknown
    FROM winners w FULL JOIN hourly_facts f USING ({FACT_KEY})),
feeds(feed, observation_type) AS (VALUES ('monitoring', 'measured'), ('forecast', 'forecast'))
SELECT feed AS source, (SELECT max(run_id) FROM load_runs WHERE source = feed AND status = 'success') AS run_id,
       count(*) FILTER (is_unknown) > 0 AS rejected, count(*) FILTER (change <> 'untouched') AS n_offered,
       count(*) FILTER (is_unknown) AS n_unknown, count(*) FILTER (change = 'added') AS n_added,
       count(*) FILTER (change = 'revised') AS n_revised, count(*) FILTER (change = 'blanked') AS n_blanked,
       count(*) FILTER (change = 'unchanged') AS n_unchanged, count(*) FILTER (change = 'untouched') AS n_untouched
FROM feeds LEFT JOIN changes USING (observation_type) GROUP BY feed"""

COMPACT_STAGING = """
WITH staged AS (
    SELECT 'monitoring' AS source, run_id, station_id, indicator_id::VARCHAR AS indicator, measured_at AS observed_at,
           loaded_at, value, raw
    FROM stg_measurements
    UNION ALL
    SELECT 'forecast', run_id, station_id, indicator_code, forecast_at, loaded_at, value, raw FROM stg_forecasts),
judged AS (SELECT staged.*, coalesce(status, 'none') AS state FROM staged LEFT JOIN load_runs USING (source, run_id))
SELECT * EXCLUDE (state) FROM judged a
WHERE state <> 'failed' AND NOT (state = 'success' AND EXISTS (
    FROM judged b
    WHERE b.state = 'success' AND b.run_id > a.run_id AND b.source = a.source AND b.station_id = a.station_id
      AND b.indicator = a.indicator AND b.observed_at = a.observed_at))"""

HOURLY_REFRESH = f"""
WITH {SEEDED_DIMENSIONS_CTE}, {LOAD_CTES}, {_RELOADED_BATCHES},
{winners(_valid_observations_sql("seeded_stations", "seeded_indicators"))}
{_UPSERT_SQL}"""

REFRESH_RESTART = f"""
WITH {SEEDED_DIMENSIONS_CTE}, {LOAD_CTES},
{observations("loaded_measurements", "loaded_forecasts", "seeded_indicators")},
{winners(_valid_observations_sql("seeded_stations", "seeded_indicators"))}
{_UPSERT_SQL}"""


def _replay_sql(stations_table: str, indicators_table: str) -> str:
    return f"""
{SUCCESSFUL_ROWS_CTE}, {observations("good_measurements", "good_forecasts")},
{winners(f"observations SEMI JOIN {stations_table} USING (station_id) SEMI JOIN {indicators_table} USING (indicator_id)")}
SELECT * EXCLUDE (is_staged)
FROM (SELECT *, true AS is_staged FROM winners UNION ALL SELECT *, false FROM hourly_facts)
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY source_run_id DESC NULLS LAST, is_staged DESC) = 1"""


REPLAY_STAGED_RUNS = f"WITH {_replay_sql('dim_station', 'dim_indicator')}"

RELEASE_QUARANTINE = f"WITH {SEEDED_DIMENSIONS_CTE}, {_replay_sql('seeded_stations', 'seeded_indicators')}"

CLOSE_ABANDONED_RUNS = """
WITH overdue AS (FROM load_runs WHERE status = 'running' AND started_at < TIMESTAMPTZ '2025-10-29 16:00:00+00')
FROM load_runs ANTI JOIN overdue USING (run_id)
UNION ALL
SELECT * REPLACE (TIMESTAMPTZ '2025-10-30 16:00:00+00' AS finished_at, 'failed' AS status,
                  'abandoned: still running after 24 hours' AS error_message)
FROM overdue"""

MAINTAINED_METRICS = f"""
WITH merged AS MATERIALIZED ({MERGE_FACTS})
FROM ({verification_sql.FORECAST_METRICS.replace("hourly_facts", "merged")})"""

PUBLISH_MART = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation_name, count(*) AS row_count FROM ({relation})"
    for name, relation in {
        "dim_station": "FROM dim_station",
        "dim_indicator": "FROM dim_indicator",
        "fact_air_quality_observation": "FROM hourly_facts",
        "fact_pollutant_index": index_sql.POLLUTANT_INDEX,
        "fact_air_quality_comparison": verification_sql.FORECAST_COMPARISON,
        "fact_air_quality_metrics": verification_sql.FORECAST_METRICS,
        "fact_hourly_error": verification_sql.HOURLY_ERROR,
        "fact_air_quality_index": index_sql.OVERALL_INDEX,
        "fact_index_match": index_sql.INDEX_MATCH,
    }.items()
)

TIME_DIMENSION = f"""
WITH all_hours AS (
    SELECT unnest(generate_series(min(ts_hour), max(ts_hour), INTERVAL 1 HOUR)) AS ts_hour FROM hourly_facts)
SELECT ts_hour, {LOCAL_TIME}::DATE AS local_date, hour({LOCAL_TIME})::INT AS hour_local,
       isodow({LOCAL_TIME})::INT AS weekday,
       ((epoch({LOCAL_TIME}) - epoch(ts_hour)) / 3600)::INT AS utc_offset_hours,
       count(*) FILTER (observation_type = 'measured') AS n_measured,
       count(*) FILTER (observation_type = 'forecast') AS n_forecast
FROM all_hours LEFT JOIN hourly_facts USING (ts_hour) GROUP BY ALL"""
