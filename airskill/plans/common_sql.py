"""Common table expressions and SQL fragments shared by the DuckDB queries."""

LOCAL_TIME = "(ts_hour AT TIME ZONE 'Europe/Tallinn')"
IN_REPORT_PERIOD = f"{LOCAL_TIME}::DATE BETWEEN '2025-01-01' AND '2025-10-26'"
IN_REPORT_WEEK = f"{LOCAL_TIME}::DATE BETWEEN '2025-10-20' AND '2025-10-26'"
LEVEL_LABELS = "['Hea', 'Rahuldav', 'Keskmine', 'Halb', 'Väga halb', 'Eriti halb']"

CORRELATION = """
CASE WHEN count(DISTINCT forecast_value) > 1 AND count(DISTINCT measured_value) > 1
     THEN corr(forecast_value, measured_value) END"""

PAIRS_CTE = """
measured AS (SELECT * FROM hourly_facts WHERE observation_type = 'measured'),
forecast AS (SELECT * FROM hourly_facts WHERE observation_type = 'forecast'),
pairs AS (
    SELECT station_id, indicator_id, ts_hour, m.value AS measured_value, f.value AS forecast_value,
           f.value - m.value AS diff, abs(f.value - m.value) AS abs_error
    FROM measured m JOIN forecast f USING (station_id, indicator_id, ts_hour)),
scored AS (SELECT * FROM pairs WHERE diff IS NOT NULL)"""

LEVELS_CTE = """
scale(indicator_id, limits) AS (VALUES
    (1, [20, 40, 125, 190, 275]), (3, [10, 25, 60, 100, 150]), (6, [60, 100, 120, 160, 180]),
    (21, [15, 45, 120, 195, 270]), (23, [5, 15, 50, 90, 140])),
levelled AS (
    SELECT f.*, limits,
           CASE WHEN value IS NOT NULL THEN 1 + len(list_filter(limits, lambda b: b <= value)) END::INT AS level
    FROM hourly_facts f LEFT JOIN scale USING (indicator_id)),
graded AS (SELECT * FROM levelled WHERE level IS NOT NULL),
overall AS (SELECT station_id, ts_hour, observation_type, max(level) AS overall_index FROM graded GROUP BY ALL),
matches AS (
    SELECT station_id, ts_hour, m.overall_index AS measured_index, f.overall_index AS forecast_index,
           m.overall_index = f.overall_index AS levels_match
    FROM overall m JOIN overall f USING (station_id, ts_hour)
    WHERE m.observation_type = 'measured' AND f.observation_type = 'forecast')"""

SUCCESSFUL_ROWS_CTE = """
good_measurements AS (
    SELECT * FROM stg_measurements
    WHERE run_id IN (SELECT run_id FROM load_runs WHERE source = 'monitoring' AND status = 'success')),
good_forecasts AS (
    SELECT * FROM stg_forecasts
    WHERE run_id IN (SELECT run_id FROM load_runs WHERE source = 'forecast' AND status = 'success'))"""

CLAMPED_VALUE = "CASE WHEN value >= -0.5 AND value < 0 THEN 0 ELSE value END"
FACT_KEY = "station_id, indicator_id, ts_hour, observation_type"


def observations(
    measurements: str, forecasts: str, indicators: str = "dim_indicator"
) -> str:
    """Build the ``observations`` CTE, which unions staged measurements and forecasts in the fact schema."""
    return f"""
observations AS (
    SELECT station_id, indicator_id, to_timestamp(floor(epoch(measured_at) / 3600) * 3600) AS ts_hour,
           'measured' AS observation_type, {CLAMPED_VALUE} AS value, run_id AS source_run_id,
           measured_at AS observed_at
    FROM {measurements}
    UNION ALL
    SELECT station_id, indicator_id, to_timestamp(floor(epoch(forecast_at) / 3600) * 3600),
           'forecast', value, run_id, forecast_at
    FROM {forecasts} JOIN {indicators} ON forecast_code = indicator_code)"""


def winners(candidates: str) -> str:
    """Build the ``winners`` CTE, which deduplicates on the fact key by highest run ID, then latest timestamp."""
    return f"""
winners AS (
    SELECT {FACT_KEY}, value, source_run_id FROM {candidates}
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY source_run_id DESC, observed_at DESC) = 1)"""


def build_reconciliation_sql(stored: str, incoming: str) -> str:
    """Build a query comparing the latest ``incoming`` observation per fact key with the latest ``stored`` one."""
    dedup_clause = f"QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY source_run_id DESC, observed_at DESC) = 1"
    return f"""
SELECT {FACT_KEY}, o.source_run_id AS offered_run_id, o.value AS offered_value,
       s.source_run_id AS stored_run_id, s.value AS stored_value,
       CASE WHEN s.ts_hour IS NULL THEN 'missing'
            WHEN s.source_run_id > o.source_run_id
              OR s.source_run_id = o.source_run_id AND s.observed_at > o.observed_at THEN 'superseded'
            WHEN s.value IS NOT DISTINCT FROM o.value THEN 'current'
            WHEN s.source_run_id = o.source_run_id THEN 'conflicting'
            ELSE 'outdated' END AS state
FROM (FROM {incoming} {dedup_clause}) o LEFT JOIN (FROM {stored} {dedup_clause}) s USING ({FACT_KEY})"""


def unnest_json_array(array: str) -> str:
    """Return SELECT expressions that unnest a JSON array into a zero-based ``position`` and an ``item``."""
    items = (
        f"CASE WHEN json_type({array}) = 'ARRAY' THEN json_extract({array}, '$[*]') END"
    )
    return f"(generate_subscripts({items}, 1) - 1)::INT AS position, unnest({items}) AS item"
