"""Table schemas and constraints. Timestamps are UTC instants."""

from airskill.domain import FAILED, FORECAST, MEASURED, PASSED, RUNNING, SUCCESS

SERIES_KEY = ["station_id", "indicator_id"]
PAIR_KEY = [*SERIES_KEY, "ts_hour"]
FACT_KEY = [*PAIR_KEY, "observation_type"]
FACT_COLUMNS = [*FACT_KEY, "value", "source_run_id"]
OBSERVATION_KEY = [*FACT_KEY, "source_run_id", "observed_at"]
READING_KEY = [*SERIES_KEY, "measured_at"]
FORECAST_KEY = ["station_id", "indicator_code", "forecast_at"]

DIMENSIONS = ("dim_station", "dim_indicator")

RESPONSE_SCHEMA = "http_status int, error_text string, body string"
_CATALOG_PAGE_SCHEMA = "payload_id bigint, loaded_at timestamp, payload string"

TABLE_SCHEMAS = {
    "station_payloads": _CATALOG_PAGE_SCHEMA,
    "indicator_payloads": _CATALOG_PAGE_SCHEMA,
    "station_csv_files": "file_id bigint, exported_at timestamp, content string",
    "measurement_payloads": (
        "payload_id bigint, run_id bigint, station_id bigint, indicator_id bigint, date_range string, "
        f"fetched_at timestamp, {RESPONSE_SCHEMA}"
    ),
    "forecast_payloads": (
        "payload_id bigint, run_id bigint, station_id bigint, start_date date, end_date date, "
        f"fetched_at timestamp, {RESPONSE_SCHEMA}"
    ),
    "load_runs": (
        "run_id bigint, source string, started_at timestamp, finished_at timestamp, status string, "
        "rows_loaded bigint, params string, error_message string"
    ),
    "stg_measurements": (
        "run_id bigint, loaded_at timestamp, station_id bigint, indicator_id bigint, "
        "measured_at timestamp, value double, raw string"
    ),
    "stg_forecasts": (
        "run_id bigint, loaded_at timestamp, station_id bigint, indicator_code string, "
        "forecast_at timestamp, value double, raw string"
    ),
    "hourly_facts": (
        "station_id bigint, indicator_id bigint, ts_hour timestamp, observation_type string, "
        "value double, source_run_id bigint"
    ),
    "fact_imports": (
        "row_id bigint, station_id bigint, indicator_id bigint, ts_hour timestamp, observation_type string, "
        "value double"
    ),
    "dim_station": (
        "station_id bigint, station_name string, station_code string, station_type string, "
        "lat double, lon double, is_active boolean, updated_at timestamp"
    ),
    "dim_indicator": (
        "indicator_id bigint, indicator_name string, formula string, unit string, "
        "forecast_code string, description string, updated_at timestamp"
    ),
    "test_results": (
        "test_id bigint, run_at timestamp, test_name string, status string, "
        "rows_checked bigint, rows_failing bigint, details string"
    ),
}

PRIMARY_KEYS = {
    "load_runs": ["run_id"],
    "stg_measurements": ["run_id", *READING_KEY],
    "stg_forecasts": ["run_id", *FORECAST_KEY],
    "hourly_facts": FACT_KEY,
    "dim_station": ["station_id"],
    "dim_indicator": ["indicator_id"],
    "test_results": ["test_id"],
}
REQUIRED_COLUMNS = {
    "load_runs": ["source", "started_at", "status"],
    "stg_measurements": ["loaded_at"],
    "stg_forecasts": ["loaded_at"],
    "hourly_facts": [],
    "dim_station": ["station_name", "lat", "lon", "is_active", "updated_at"],
    "dim_indicator": ["indicator_name", "updated_at"],
    "test_results": ["run_at", "test_name", "status"],
}
ALLOWED_VALUES = {
    "load_runs": {"status": (RUNNING, SUCCESS, FAILED)},
    "hourly_facts": {"observation_type": (MEASURED, FORECAST)},
    "test_results": {"status": (PASSED, FAILED)},
}
FOREIGN_KEYS = {
    "stg_measurements": {"run_id": "load_runs"},
    "stg_forecasts": {"run_id": "load_runs"},
    "hourly_facts": {"station_id": "dim_station", "indicator_id": "dim_indicator"},
}

# Stored facts keep the event time of their source reading (observed_at), so readings within an hour can
# arrive out of order. Stored runs record the response count of each run loaded by this warehouse
# (n_responses), and stored check results identify the streaming micro-batch they ran after (occasion).
# These columns are null in rows imported from elsewhere.
STORED_FACTS_SCHEMA = f"{TABLE_SCHEMAS['hourly_facts']}, observed_at timestamp"
STORED_RUNS_SCHEMA = f"{TABLE_SCHEMAS['load_runs']}, n_responses bigint"
STORED_RESULTS_SCHEMA = f"{TABLE_SCHEMAS['test_results']}, occasion string"
RUN_EVENTS_SCHEMA = f"{STORED_RUNS_SCHEMA}, recorded_ns bigint"
REJECTED_BATCHES_SCHEMA = "observation_type string, run_id bigint, rule string, rows_failing bigint, rejected_at timestamp"
FACT_SUMMARIES_SCHEMA = (
    "day string, indicator_id bigint, n_rows bigint, n_values bigint, n_negative bigint, n_repeated bigint, "
    "newest_measured timestamp, change_id bigint"
)
FACT_CHANGES_SCHEMA = (
    "change_id bigint, merged_at timestamp, day date, "
    "n_added bigint, n_revised bigint, n_restamped bigint, n_facts bigint"
)
WEEKLY_SCORES_SCHEMA = (
    "station_id bigint, indicator_id bigint, week bigint, n bigint, mae double, bias double, mse double, "
    "mean_f double, min_f double, max_f double, mean_m double, min_m double, max_m double, "
    "cov_ff double, cov_fm double, cov_mm double"
)
SCORED_CHANGES_SCHEMA = "change_id bigint"
QUARANTINED_IMPORTS_SCHEMA = f"{TABLE_SCHEMAS['fact_imports']}, outcome string"
QUARANTINED_FACTS_SCHEMA = f"{STORED_FACTS_SCHEMA}, reason string"
TIME_DIMENSION_SCHEMA = (
    "ts_hour timestamp, local_date date, hour_local int, weekday int, utc_offset_hours int, "
    "n_measured bigint, n_forecast bigint"
)
STORAGE_USAGE_SCHEMA = "table_name string, live_bytes bigint, replaced_bytes bigint, incoming_bytes bigint, needs_recovery boolean"
