"""Those results of :mod:`airskill.plans.steps` that have fixed columns, in DuckDB SQL."""

from airskill.plans.catalogs_sql import ENTRIES_CTE, FORECAST_CODE
from airskill.plans.common_sql import FACT_KEY, winners
from airskill.plans.feeds_sql import FORECAST_RAW_JSON, VALIDATION_CTES
from airskill.plans.warehouse_sql import STORED_BATCHES, latest_batch_sql

PARSE_STATIONS = f"""
WITH {ENTRIES_CTE}
SELECT payload_id, loaded_at, position, station_id, station_name, station_code, station_type,
       coordinates[2] AS lat, coordinates[1] AS lon, indicators
FROM features"""

PARSE_INDICATORS = f"""
WITH {ENTRIES_CTE}
SELECT payload_id, loaded_at, position, indicator_id, (item ->> 'name') AS indicator_name,
       (item ->> 'formula') AS formula, unit, (item ->> 'description') AS description,
       {FORECAST_CODE} AS forecast_code
FROM pollutants"""

PARSE_MEASUREMENTS = f"""
WITH {VALIDATION_CTES}
SELECT payload_id, position, run_id, station_id, indicator_id, measured_at, value, item::TEXT AS raw
FROM measurement_items
WHERE payload_id IN (SELECT payload_id FROM verdicts WHERE source = 'monitoring' AND verdict = 'ok')"""

PARSE_FORECASTS = f"""
WITH {VALIDATION_CTES}
SELECT payload_id, run_id, station_id, position::INT AS position, indicator_code, forecast_at, value,
       {FORECAST_RAW_JSON} AS raw
FROM forecast_items
WHERE payload_id IN (SELECT payload_id FROM verdicts WHERE source = 'forecast' AND verdict = 'ok')"""

APPEND_STAGING = f"""
SELECT * EXCLUDE (payload_id, position)
FROM (SELECT * FROM stg_measurements
      UNION ALL BY NAME
      SELECT *, TIMESTAMPTZ '2025-10-30 16:00:00+00' AS loaded_at FROM ({PARSE_MEASUREMENTS}))
QUALIFY row_number() OVER (PARTITION BY run_id, station_id, indicator_id, measured_at
                           ORDER BY payload_id NULLS FIRST, position) = 1"""

LATEST_SUCCESSFUL_BATCH = (
    f"SELECT * FROM {latest_batch_sql('stg_measurements', 'load_runs', 'monitoring')}"
)

COMBINE_OBSERVATIONS = (
    f"WITH {STORED_BATCHES}, {winners('observations')} SELECT * FROM winners"
)

MEASURED_FACTS = f"{COMBINE_OBSERVATIONS} WHERE observation_type = 'measured'"

FORECAST_FACTS = f"{COMBINE_OBSERVATIONS} WHERE observation_type = 'forecast'"

DISTINCT_COUNT = "SELECT count(DISTINCT indicator_id) AS n_distinct FROM hourly_facts"

PREVIEW = f"SELECT * FROM hourly_facts ORDER BY {FACT_KEY} LIMIT 20"
