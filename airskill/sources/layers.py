"""Read tables from a data folder using their declared schemas.

The folder is either a warehouse or contains one ``<table>.parquet`` per table.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airskill.functions.times import utc_date
from airskill.operators.relational import filter_by_values
from airskill.operators.series import Selection, select_stations
from airskill.schemas import FACT_COLUMNS, TABLE_SCHEMAS
from airskill.sources.warehouse import scan_table


def read_layer(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] | None = None,
    required: bool = False,
) -> DataFrame:
    """Read a table, optionally selecting a subset of its columns.

    Warehouse reads return the complete latest commit, even if its writer was interrupted. A table that was never
    written reads as empty unless it is ``required``. A previously written table whose folder is missing always raises.
    """
    return scan_table(spark, data_dir, table, required).select(
        *(columns or StructType.fromDDL(TABLE_SCHEMAS[table]).names)
    )


def read_selected_facts(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Read the facts matching ``selection``, with predicate pushdown and, in a warehouse, partition pruning by day."""
    facts = selection.in_period(scan_table(spark, data_dir, "hourly_facts"))
    if selection.stations is not None:
        facts = select_stations(
            facts, read_layer(spark, data_dir, "dim_station"), selection.stations
        )
    return filter_by_values(facts, "indicator_id", selection.indicator_ids).select(
        FACT_COLUMNS
    )


def read_fact_days(
    spark: SparkSession, data_dir: str, days: Collection[str]
) -> DataFrame:
    """Read all stored fact columns for the given UTC days (ISO strings). Other warehouse partitions are pruned."""
    facts = scan_table(spark, data_dir, "hourly_facts")
    day = col("day") if "day" in facts.columns else utc_date("ts_hour")
    return facts.filter(
        day.isin([lit(iso_date).cast("date") for iso_date in days])
    ).drop("day")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read each of the given tables."""
    return [read_layer(spark, data_dir, table) for table in tables]


def read_payloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of raw payloads for parsing.

    JSON compresses so well that one small file can take minutes to parse. Repartition if the table has fewer
    files than the default parallelism; otherwise keep the input partitioning.
    """
    payloads = read_layer(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        payloads.repartition(parallelism)
        if len(payloads.inputFiles()) < parallelism
        else payloads
    )
