"""Compaction jobs that keep the staging tables from growing with every overlapping reload."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from airskill.domain import FAILED, SUCCESS
from airskill.jobs.load import FORECAST_FEED, MEASUREMENT_FEED, Feed
from airskill.operators.relational import lookup_join, upsert_rows, filter_by_values
from airskill.session import materialize, run_concurrently
from airskill.sources.tables import PartitionedTable
from airskill.sources.warehouse import Warehouse


def flag_obsolete_rows(staged: DataFrame, runs: DataFrame, feed: Feed) -> DataFrame:
    """Add an ``obsolete`` flag for rows whose run failed, or succeeded but whose key is in a later successful run."""
    statuses = runs.filter(col("source") == feed.source).select("run_id", "status")
    successful_run_id = when(col("status") == SUCCESS, col("run_id"))
    # A key has at most one row per run whose lookback period covers it, so the window partitions are small.
    superseded = successful_run_id < F.max(successful_run_id).over(
        Window.partitionBy(*feed.key)
    )
    obsolete = coalesce(superseded, col("status") == FAILED, lit(False)).alias(
        "obsolete"
    )
    return lookup_join(staged, statuses, ["run_id"], feed.key[-1], "left").select(
        *staged.columns, obsolete
    )


def compact_staging(warehouse: Warehouse) -> None:
    """Move obsolete rows from both staging tables to the archive without affecting merge or replay results.

    Rows are upserted into the archive before they are deleted from staging, so the job is idempotent and can be
    interrupted at any point.
    """

    def compact_feed(feed: Feed, archive: PartitionedTable) -> None:
        staging = warehouse.tables[feed.staging_table]
        flagged = materialize(
            flag_obsolete_rows(staging.read(), warehouse.load_runs.read(), feed)
        )
        run_ids = archive.merge(
            flagged.filter("obsolete"),
            partial(upsert_rows, keys=["run_id", "loaded_at", *feed.key]),
        )
        staging.replace_partitions(
            filter_by_values(flagged.filter(~col("obsolete")), "run_id", run_ids),
            run_ids,
        )

    warehouse.recover()
    archives = (MEASUREMENT_FEED, warehouse.archived_measurements), (
        FORECAST_FEED,
        warehouse.archived_forecasts,
    )
    run_concurrently(
        warehouse.spark, [partial(compact_feed, *pair) for pair in archives]
    )


def compact_small_files(warehouse: Warehouse) -> None:
    """Compact the tables that gain a file with every run or merge, leaving their rows unchanged."""
    warehouse.recover()
    for name in (
        "load_runs",
        "fact_changes",
        "scored_changes",
        "rejected_batches",
        "test_results",
    ):
        if (table := warehouse.tables[name]).is_written():
            table.rewrite(lambda df: df.hint("rebalance"))
