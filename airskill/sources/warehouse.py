"""Warehouse folder layout: raw response, staging, mart and data quality tables."""

import time
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from airskill import schemas
from airskill.operators.relational import keep_last
from airskill.schemas import (
    FACT_KEY,
    FORECAST_KEY,
    PAIR_KEY,
    READING_KEY,
    SERIES_KEY,
    TABLE_SCHEMAS,
)
from airskill.session import create_literal_df, run_concurrently
from airskill.sources import files
from airskill.sources.folders import (
    COMMITTED,
    INCOMING,
    REPLACED,
    TableFolder,
    TableUnavailableError,
)
from airskill.sources.tables import (
    DayPartitioning,
    NumericPartitioning,
    ChangeLoggedTable,
    PartitionedTable,
    Table,
)

# Most scans filter on one observation type, and this sort order lets them skip the other type's Parquet pages.
_FACT_SORT_COLUMNS = ["observation_type", *PAIR_KEY]


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is a warehouse root rather than a folder of ``<table>.parquet`` tables."""
    return files.exists(spark, f"{folder}/mart")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a plain Parquet table in ``data_dir``, which may be a file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def scan_table(
    spark: SparkSession, data_dir: str, table_name: str, required: bool = False
) -> DataFrame:
    """Read a warehouse or plain Parquet table. Warehouse tables may have extra columns, such as ``day``."""
    warehouse = Warehouse(spark, data_dir)
    if table_name not in warehouse.tables or not is_warehouse(spark, data_dir):
        return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            table_path(data_dir, table_name)
        )
    if required:
        warehouse.require(table_name)
    return warehouse.tables[table_name].scan()


class RunLedger(Table):
    """A log with one row appended per run state change. Reads return the latest state of each run."""

    def scan(self) -> DataFrame:
        return keep_last(super().scan(), ["source", "run_id"], ["recorded_ns"]).drop(
            "recorded_ns"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return super()._writer(rows.withColumn("recorded_ns", lit(time.time_ns())))


class Warehouse:
    """The tables under one root folder. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

        def define_table(
            path: str, schema: str | None = None, *partition_args
        ) -> Table:
            table_cls = PartitionedTable if partition_args else Table
            return table_cls(
                spark,
                f"{root}/{path}",
                schema or TABLE_SCHEMAS[path.partition("/")[2]],
                *partition_args,
            )

        def define_run_partitioned_table(
            path: str, sort_by: list[str]
        ) -> PartitionedTable:
            return define_table(path, None, NumericPartitioning("run_id"), sort_by)

        self.station_payloads = define_table("raw/station_payloads")
        self.indicator_payloads = define_table("raw/indicator_payloads")
        self.measurement_payloads = define_run_partitioned_table(
            "raw/measurement_payloads", ["payload_id"]
        )
        self.forecast_payloads = define_run_partitioned_table(
            "raw/forecast_payloads", ["payload_id"]
        )

        self.load_runs = RunLedger(
            spark, f"{root}/staging/load_run_events", schemas.RUN_EVENTS_SCHEMA
        )
        self.stg_measurements = define_run_partitioned_table(
            "staging/stg_measurements", READING_KEY
        )
        self.stg_forecasts = define_run_partitioned_table(
            "staging/stg_forecasts", FORECAST_KEY
        )
        self.archived_measurements = define_run_partitioned_table(
            "archive/stg_measurements", READING_KEY
        )
        self.archived_forecasts = define_run_partitioned_table(
            "archive/stg_forecasts", FORECAST_KEY
        )

        self.dim_station = define_table("mart/dim_station")
        self.dim_indicator = define_table("mart/dim_indicator")
        self.dim_time = define_table("mart/dim_time", schemas.TIME_DIMENSION_SCHEMA)
        self.fact_changes = define_table(
            "mart/fact_changes", schemas.FACT_CHANGES_SCHEMA
        )
        self.hourly_facts = ChangeLoggedTable(
            spark,
            f"{root}/mart/hourly_facts",
            schemas.STORED_FACTS_SCHEMA,
            DayPartitioning("ts_hour"),
            _FACT_SORT_COLUMNS,
            self.fact_changes,
        )
        self.weekly_scores = define_table(
            "mart/weekly_scores",
            schemas.WEEKLY_SCORES_SCHEMA,
            NumericPartitioning("week"),
            SERIES_KEY,
        )
        self.scored_changes = define_table(
            "mart/scored_changes", schemas.SCORED_CHANGES_SCHEMA
        )

        self.test_results = define_table(
            "quality/test_results", schemas.STORED_RESULTS_SCHEMA
        )
        self.fact_summaries = define_table(
            "quality/fact_summaries", schemas.FACT_SUMMARIES_SCHEMA
        )
        self.rejected_batches = define_table(
            "quality/rejected_batches", schemas.REJECTED_BATCHES_SCHEMA
        )
        self.quarantined_imports = define_table(
            "quality/quarantined_imports", schemas.QUARANTINED_IMPORTS_SCHEMA
        )
        self.quarantined_facts = define_table(
            "quality/quarantined_facts",
            schemas.QUARANTINED_FACTS_SCHEMA,
            NumericPartitioning("source_run_id"),
            FACT_KEY,
        )

    @property
    def tables(self) -> dict[str, Table]:
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def folders(self) -> dict[str, TableFolder]:
        """Return the warehouse tables by name, plus tables created by streaming jobs as ``<job>/<table>``."""
        table_folders = dict(self.tables)
        for job in files.list_entry_names(
            self.spark, streams_dir := f"{self.root}/streams"
        ):
            for subfolder in (INCOMING, COMMITTED):
                for name in files.list_entry_names(
                    self.spark, f"{streams_dir}/{job}/{subfolder}"
                ):
                    table_folders[f"{job}/{name}"] = TableFolder(
                        self.spark, f"{streams_dir}/{job}/{name}"
                    )
        return table_folders

    def recover(self) -> list[str]:
        """Complete all interrupted writes and return the names of the recovered tables.

        Every job that writes to the warehouse calls this first. Recovery does not change the rows visible to
        readers, and is safe to interrupt and retry.
        """
        return [name for name, folder in self.folders().items() if folder.recover()]

    def require(self, *table_names: str) -> None:
        """Raise :class:`TableUnavailableError` if any named table was never written. Empty tables are accepted.

        A job that treated a missing dimension as empty would drop rows or request nothing, yet report success.
        """
        if missing := [
            name for name in table_names if not self.tables[name].is_written()
        ]:
            raise TableUnavailableError(
                f"{self.root} has no {' and no '.join(missing)} yet"
            )

    def storage(self) -> DataFrame:
        """Return the bytes each table uses for live data, replaced files, and in-progress or abandoned writes."""
        usage_rows = [
            {
                "table_name": name,
                "live_bytes": sum(
                    files.get_size_bytes(self.spark, path)
                    for path in (folder.path, folder.side(COMMITTED))
                ),
                "replaced_bytes": files.get_size_bytes(
                    self.spark, folder.side(REPLACED)
                ),
                "incoming_bytes": files.get_size_bytes(
                    self.spark, folder.side(INCOMING)
                ),
                "needs_recovery": folder.unfinished_write() is not None,
            }
            for name, folder in self.folders().items()
        ]
        return create_literal_df(self.spark, schemas.STORAGE_USAGE_SCHEMA, usage_rows)

    def create_missing(self) -> None:
        """Run recovery, then create any missing tables, preserving existing ones."""
        self.recover()
        for table in self.tables.values():
            table.create()

    def take_over(self, data_dir: str, table_names: Collection[str]) -> "Warehouse":
        """Import the named tables from ``data_dir``, skipping those that already have data files in the warehouse."""

        def import_table(name: str) -> None:
            table = self.tables[name]
            source_df = scan_table(self.spark, data_dir, name)
            if not (table.is_written() and table.scan().inputFiles()):
                table.replace(
                    source_df.withColumns(
                        {
                            c: lit(None)
                            for c in table.fields.names
                            if c not in source_df.columns
                        }
                    )
                )

        run_concurrently(
            self.spark, [partial(import_table, name) for name in table_names]
        )
        return self
