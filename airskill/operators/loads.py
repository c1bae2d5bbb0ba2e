"""Feed health and data quality reports based on the run ledger and the overlapping loads in staging.

A reading is identified by station, indicator and exact timestamp. Each run stages it at most once, so a window
partitioned by reading is bounded by the number of runs, regardless of how much data the station reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from airskill.domain import (
    FAILED,
    FORECAST_SOURCE,
    LATENESS_HOURS,
    MONITORING_SOURCE,
    RUNNING,
    SUCCESS,
)
from airskill.functions.scores import mean_error_metrics
from airskill.functions.times import SECONDS_PER_HOUR, truncate_to_hour, utc_date
from airskill.operators.constraints import ForeignKey, UniqueKey, check_constraints
from airskill.operators.facts import filter_successful_rows, with_indicator_ids
from airskill.operators.quantiles import medians
from airskill.operators.relational import drop_null_rows
from airskill.operators.series import measurements
from airskill.schemas import FORECAST_KEY, PAIR_KEY, READING_KEY
from airskill.session import materialize

RUN_KEY = ["source", "run_id"]


def check_staged_constraints(
    stg_measurements: DataFrame,
    stg_forecasts: DataFrame,
    runs: DataFrame,
    dim_station: DataFrame,
    dim_indicator: DataFrame,
) -> DataFrame:
    """Check every staged run, regardless of status, for foreign key violations and duplicate hourly keys."""

    def check_feed(
        staged: DataFrame, source: str, indicator_column: str, time_column: str
    ) -> DataFrame:
        indicators = dim_indicator.withColumnRenamed("forecast_code", "indicator_code")
        rules = [
            ForeignKey("run_known", RUN_KEY, runs),
            ForeignKey("station_known", ["station_id"], dim_station),
            ForeignKey("indicator_known", [indicator_column], indicators),
            UniqueKey("hour_unique", ["station_id", indicator_column, "ts_hour"]),
        ]
        rows = staged.withColumns(
            {"source": lit(source), "ts_hour": truncate_to_hour(time_column)}
        )
        return check_constraints(rows, rules, by=RUN_KEY)

    return check_feed(
        stg_measurements, MONITORING_SOURCE, "indicator_id", "measured_at"
    ).unionByName(
        check_feed(stg_forecasts, FORECAST_SOURCE, "indicator_code", "forecast_at")
    )


def load_run_health(
    runs: DataFrame, stg_measurements: DataFrame, stg_forecasts: DataFrame
) -> DataFrame:
    """Summarize each feed: run counts by status, the latest successful run, and staged rows with no successful run."""
    row_counts = [
        staged.groupBy(lit(source).alias("source"), "run_id").agg(
            count("*").alias("n_staged")
        )
        for source, staged in (
            (MONITORING_SOURCE, stg_measurements),
            (FORECAST_SOURCE, stg_forecasts),
        )
    ]
    status = col("status")
    n_staged = coalesce("n_staged", lit(0))
    last_success = runs.groupBy("source").agg(
        F.max(when(status == SUCCESS, col("run_id"))).alias("last_success_run_id")
    )
    run_stats = runs.join(
        row_counts[0].unionByName(row_counts[1]), RUN_KEY, "full"
    ).join(last_success, "source")

    is_last_success = col("run_id") == col("last_success_run_id")
    is_after_success = status.isNotNull() & coalesce(
        col("run_id") > col("last_success_run_id"), lit(True)
    )
    return run_stats.groupBy("source").agg(
        count(status).alias("n_runs"),
        *(
            count_if(status == outcome).alias(f"n_{outcome}")
            for outcome in (SUCCESS, FAILED, RUNNING)
        ),
        F.max("last_success_run_id").alias("last_success_run_id"),
        F.max(when(is_last_success, col("finished_at"))).alias("last_success_at"),
        count_if(is_after_success).alias("runs_since_success"),
        F.sum(when(is_last_success, n_staged).otherwise(0)).alias("last_success_rows"),
        F.sum(when(status == SUCCESS, 0).otherwise(n_staged)).alias("leftover_rows"),
    )


def run_change_report(
    stg_measurements: DataFrame, stg_forecasts: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the new, unchanged and revised rows in each successful run."""

    def build_report(staged: DataFrame, source: str, keys: list[str]) -> DataFrame:
        previous = lag(struct("value")).over(
            Window.partitionBy(*keys).orderBy("run_id")
        )
        rows = filter_successful_rows(staged, runs, source)
        has_previous = col("previous").isNotNull()
        is_unchanged = col("value").eqNullSafe(col("previous.value"))
        changes = (
            rows.withColumn("previous", previous)
            .groupBy("run_id")
            .agg(
                count_if(~has_previous).alias("n_new"),
                count_if(has_previous & is_unchanged).alias("n_unchanged"),
                count_if(has_previous & ~is_unchanged).alias("n_revised"),
            )
        )
        # Count distinct stations directly on the scan, where each station's rows are still co-located.
        totals = rows.groupBy("run_id").agg(
            count("*").alias("n_rows"), count_distinct("station_id").alias("n_stations")
        )
        return totals.join(changes, "run_id").select(lit(source).alias("source"), "*")

    return build_report(stg_measurements, MONITORING_SOURCE, READING_KEY).unionByName(
        build_report(stg_forecasts, FORECAST_SOURCE, FORECAST_KEY)
    )


def reading_revision_history(stg_measurements: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the version history of every reading whose value changed between successful runs.

    All window functions share one shuffle and one sort.
    """
    window = Window.partitionBy(*READING_KEY).orderBy("run_id")
    snapshots = filter_successful_rows(
        stg_measurements, runs, MONITORING_SOURCE
    ).withColumns(
        {
            "copy": row_number().over(window),
            "n_copies": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "previous_value": lag("value").over(window),
        }
    )
    changes = snapshots.filter(
        (col("copy") == 1) | ~col("value").eqNullSafe(col("previous_value"))
    )
    versions = changes.select(
        *READING_KEY,
        row_number().over(window).alias("version"),
        "value",
        col("run_id").alias("from_run_id"),
        lead("run_id").over(window).alias("to_run_id"),
        (coalesce(lead("copy").over(window), col("n_copies") + 1) - col("copy")).alias(
            "n_runs"
        ),
    )
    return versions.filter((col("version") > 1) | col("to_run_id").isNotNull())


def reading_arrival_delay(
    stg_measurements: DataFrame, runs: DataFrame, late_hours: int = LATENESS_HOURS
) -> DataFrame:
    """Summarize ingestion latency per station, in hours from measurement to the first load with a non-null value."""
    first_value_at = F.min(when(col("value").isNotNull(), col("loaded_at")))
    delay_hours = (unix_micros(first_value_at) - unix_micros("measured_at")) / (
        SECONDS_PER_HOUR * 1e6
    )
    snapshots = filter_successful_rows(stg_measurements, runs, MONITORING_SOURCE)
    delays = materialize(
        snapshots.groupBy(*READING_KEY)
        .agg(delay_hours.alias("delay"))
        .select("station_id", "delay")
    )
    station_stats = delays.groupBy("station_id").agg(
        count("*").alias("n_readings"),
        count_if(isnull("delay")).alias("n_without_value"),
        count_if(col("delay") > late_hours).alias("n_late"),
        F.max("delay").alias("max_delay_hours"),
    )
    return station_stats.join(
        medians(delays, ["station_id"], "delay", "median_delay_hours"),
        "station_id",
        "left",
    ).select(
        "station_id",
        "n_readings",
        "n_without_value",
        "n_late",
        "median_delay_hours",
        "max_delay_hours",
    )


def forecast_run_scores(
    stg_forecasts: DataFrame,
    runs: DataFrame,
    dim_indicator: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Compute forecast error metrics per run, indicator and age (UTC days from the forecast hour to its load)."""
    valid_forecasts = drop_null_rows(
        filter_successful_rows(stg_forecasts, runs, FORECAST_SOURCE), ["value"]
    )
    forecasts = with_indicator_ids(valid_forecasts, dim_indicator).select(
        "run_id",
        "station_id",
        "indicator_id",
        truncate_to_hour("forecast_at").alias("ts_hour"),
        datediff(utc_date("loaded_at"), utc_date("forecast_at")).alias("age_days"),
        col("value").alias("forecast_value"),
    )
    pairs = forecasts.join(measurements(facts).hint("merge"), PAIR_KEY)
    return pairs.groupBy("run_id", "indicator_id", "age_days").agg(
        count("*").alias("n"), *mean_error_metrics(col("forecast_value") - col("value"))
    )


def approx_distinct_readings(
    stg_measurements: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct readings and stations per UTC day, and for ``all`` days, in a single pass.

    The total is the union of the daily HyperLogLog sketches. A ``precision`` of 14 gives about 0.8% relative error.
    """
    daily_sketches = stg_measurements.groupBy(utc_date("measured_at").alias("day")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64(*READING_KEY), precision).alias("readings"),
        hll_sketch_agg("station_id", precision).alias("stations"),
    )
    periods = daily_sketches.withColumn(
        "period", explode(array(col("day").cast("string"), lit("all")))
    )
    return periods.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("readings", "stations")
        ),
    )
