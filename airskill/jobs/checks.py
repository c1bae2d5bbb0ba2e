"""Run the standard data quality checks and record their history.

The checks aggregate one stored summary per day and indicator. The summaries track the last processed change log
id, and only days changed since then are listed and rescanned. The cost of the checks therefore scales with the
size of recent merges rather than the full history.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, col, lit

from airskill.operators.quality import (
    STANDARD_CHECKS,
    run_standard_checks,
    summarize_facts,
)
from airskill.sources.tables import Table
from airskill.sources.warehouse import Warehouse


def refresh_summaries(warehouse: Warehouse, recount: bool = False) -> list[str]:
    """Incrementally refresh the stored fact summaries and return the days that were scanned.

    ``recount`` forces a full refresh, which is required after external tools modify the fact table's files.
    """
    warehouse.recover()
    table = warehouse.fact_summaries
    facts = warehouse.hourly_facts
    checkpoint = (
        None
        if recount or not table.is_written()
        else table.read().select("change_id").dropna().first()
    )
    change_id, days = facts.changes_since(checkpoint.change_id if checkpoint else 0)
    if checkpoint is None or days is None:
        table.replace(
            summarize_facts(facts.read()).withColumn("change_id", lit(change_id))
        )
        return facts.partitions()
    if days:
        unchanged_df = table.read().filter(~col("day").isin(days)).drop("change_id")
        table.replace(
            unchanged_df.unionByName(summarize_facts(facts.read(days))).withColumn(
                "change_id", lit(change_id)
            )
        )
    return days


def append_check_results(
    history: Table, results: DataFrame, occasion: str | None = None
) -> DataFrame:
    """Append the standard check results with new ids and return the appended rows.

    ``occasion`` is an idempotency key: if it already has results, as with a replayed micro-batch, nothing is added.
    """
    last_id, already_recorded = (
        history.read()
        .agg(F.max("test_id"), bool_or(col("occasion") == occasion))
        .first()
    )
    if not already_recorded:
        test_id = array_position(lit(list(STANDARD_CHECKS)), col("test_name")) + (
            last_id or 0
        )
        history.append(
            results.withColumns({"test_id": test_id, "occasion": lit(occasion)})
        )
    return history.read().filter(col("test_id") > (last_id or 0)).drop("occasion")


def record_quality_results(
    warehouse: Warehouse,
    as_of: datetime,
    occasion: str | None = None,
    recount: bool = False,
) -> DataFrame:
    """Check the fact table and record the results via :func:`append_check_results`. Failed checks do not raise."""
    refresh_summaries(warehouse, recount)
    results = run_standard_checks(
        warehouse.fact_summaries.read(), warehouse.dim_indicator.read(), as_of
    )
    return append_check_results(warehouse.test_results, results, occasion)
