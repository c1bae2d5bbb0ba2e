"""The results of :mod:`airskill.plans.reconciliation` in DuckDB SQL."""

from airskill.plans.common_sql import (
    SUCCESSFUL_ROWS_CTE,
    observations,
    build_reconciliation_sql,
)

_RECONCILIATION_CTES = f"""
{SUCCESSFUL_ROWS_CTE}, {observations("good_measurements", "good_forecasts")},
stored_facts AS (SELECT *, NULL::TIMESTAMPTZ AS observed_at FROM hourly_facts),
reconciled AS ({build_reconciliation_sql("stored_facts", "observations")})"""

_IS_UNRECONCILED = "state IN ('missing', 'outdated', 'conflicting')"

RECONCILE_FACTS = f"""
WITH {_RECONCILIATION_CTES}
SELECT (ts_hour AT TIME ZONE 'UTC')::DATE AS day, observation_type, count(*) AS n_offered,
       count(*) FILTER (state = 'current') AS n_current, count(*) FILTER (state = 'superseded') AS n_superseded,
       count(*) FILTER (state = 'missing') AS n_missing, count(*) FILTER (state = 'outdated') AS n_outdated,
       count(*) FILTER (state = 'conflicting') AS n_conflicting,
       min(offered_run_id) FILTER ({_IS_UNRECONCILED}) AS first_run_id,
       max(abs(offered_value - stored_value)) FILTER ({_IS_UNRECONCILED}) AS largest_gap,
       NOT bool_or({_IS_UNRECONCILED}) AS in_step
FROM reconciled GROUP BY ALL"""

UNRECONCILED_FACTS = f"""
WITH {_RECONCILIATION_CTES}
SELECT *, nullif(concat_ws(',',
    CASE WHEN indicator_id NOT IN (SELECT indicator_id FROM dim_indicator) THEN 'unknown_indicator' END,
    CASE WHEN station_id NOT IN (SELECT station_id FROM dim_station) THEN 'unknown_station' END), '') AS reason
FROM reconciled WHERE {_IS_UNRECONCILED}"""
