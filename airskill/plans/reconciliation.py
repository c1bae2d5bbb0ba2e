"""Query plans that reconcile stored facts with successful loads. Use ``replay`` to repair discrepancies."""

from pyspark.sql import DataFrame, SparkSession

from airskill.domain import FORECAST_SOURCE, MONITORING_SOURCE
from airskill.functions.times import utc_date
from airskill.operators.facts import (
    staged_observations,
    filter_successful_rows,
    flag_unknown_members,
)
from airskill.operators.reconciliation import (
    OUT_OF_SYNC_STATES,
    reconcile,
    reconciliation_by_day,
)
from airskill.operators.relational import filter_by_values
from airskill.plans.common import STAGING_TABLES
from airskill.sources.layers import read_fact_days, read_layer, read_tables


def _reconcile_staged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    measurements, forecasts, runs = read_tables(
        spark, data_dir, *STAGING_TABLES, "load_runs"
    )
    observations = staged_observations(
        filter_successful_rows(measurements, runs, MONITORING_SOURCE),
        filter_successful_rows(forecasts, runs, FORECAST_SOURCE),
        read_layer(spark, data_dir, "dim_indicator", required=True),
    )
    days = (
        observations.select(utc_date("ts_hour").alias("day"))
        .distinct()
        .selectExpr("string(day)")
        .collect()
    )
    return reconcile(
        read_fact_days(spark, data_dir, [day for (day,) in days]), observations
    )


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts that are in sync with successful runs, missing or stale, per staged day and observation type."""
    return reconciliation_by_day(_reconcile_staged_days(spark, data_dir))


def unreconciled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, outdated and conflicting facts, with a ``reason`` for any that a replay would quarantine."""
    dimensions = (
        read_layer(spark, data_dir, name, required=True)
        for name in ("dim_station", "dim_indicator")
    )
    return flag_unknown_members(
        filter_by_values(
            _reconcile_staged_days(spark, data_dir), "state", OUT_OF_SYNC_STATES
        ),
        *dimensions
    )
