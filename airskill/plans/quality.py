"""Query plans for data quality checks on the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airskill.jobs.checks import append_check_results
from airskill.operators import loads, quality
from airskill.plans.common import CHECK_TIME, STAGING_TABLES, create_warehouse
from airskill.schemas import DIMENSIONS, PRIMARY_KEYS
from airskill.sources.layers import read_layer, read_tables


def run_quality_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Run the four standard quality checks and return the rows appended to the check history."""
    facts, indicators = read_tables(spark, data_dir, "hourly_facts", "dim_indicator")
    results = quality.run_standard_checks(
        quality.summarize_facts(facts), indicators, as_of
    )
    appended = append_check_results(
        create_warehouse(spark, data_dir, "test_results").test_results, results
    )
    return appended.select(
        "test_name", "run_at", "status", "rows_checked", "rows_failing", "details"
    )


def check_fact_imports(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Validate the manually created rows in ``fact_imports.parquet`` against the fact table's checks and rules."""
    return quality.check_imports(
        *read_tables(spark, data_dir, "fact_imports", *DIMENSIONS), as_of
    )


def quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result of each check and whether all checks passed."""
    return quality.quality_status(read_layer(spark, data_dir, "test_results"))


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures of each check into incidents, from first failure to recovery."""
    return quality.quality_incidents(read_layer(spark, data_dir, "test_results"))


def quality_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that fail validation, with the failure reasons and the load run that wrote them."""
    return quality.find_invalid_facts(
        *read_tables(spark, data_dir, "hourly_facts", *DIMENSIONS, "load_runs")
    )


def check_staged_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged run for foreign key violations and rows that would produce duplicate fact keys."""
    return loads.check_staged_constraints(
        *read_tables(spark, data_dir, *STAGING_TABLES, "load_runs", *DIMENSIONS)
    )


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored tables against the key, not-null and allowed-value constraints in their schemas."""
    return quality.check_table_constraints(
        {table: read_layer(spark, data_dir, table) for table in PRIMARY_KEYS}
    )
