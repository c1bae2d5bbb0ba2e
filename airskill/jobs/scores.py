"""Forecast error metrics over the full history, computed incrementally.

``weekly_scores`` stores one row of moments per series and UTC week, aggregating up to 336 facts, and
``scored_changes`` stores the watermark of the processed change log. Only weeks that changed after the watermark are
recomputed from the facts, so the metrics are exact no matter when the scores were last refreshed.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airskill.functions.times import utc_date, to_epoch_week
from airskill.operators.relational import drop_null_rows
from airskill.operators.series import build_pairs
from airskill.operators.verification import (
    forecast_metrics,
    pooled_scores,
    score_moments,
)
from airskill.schemas import SERIES_KEY
from airskill.session import create_literal_df
from airskill.sources.warehouse import Warehouse


def _get_changed_weeks(warehouse: Warehouse) -> tuple[int, list[int] | None]:
    """Return the latest fact ``change_id`` and the weeks with stale scores (None if all weeks are stale)."""
    watermark_table = warehouse.scored_changes
    watermark = (
        watermark_table.read().agg(F.max("change_id")).first()[0]
        if watermark_table.is_written()
        else None
    )
    new_changes_df = warehouse.fact_changes.read().filter(
        col("change_id") > (watermark or 0)
    )
    weeks = dict(
        new_changes_df.groupBy(to_epoch_week(col("day")))
        .agg(F.max("change_id"))
        .collect()
    )
    return max(weeks.values(), default=watermark or 0), (
        None if watermark is None or None in weeks else sorted(weeks)
    )


def _compute_weekly_moments(
    warehouse: Warehouse, weeks: Collection[int] | None, as_view: bool = False
) -> DataFrame:
    """Compute the moments of ``weeks`` (None for all) from the facts. Partitions of other weeks are pruned."""
    if weeks is not None and not weeks:
        return create_literal_df(warehouse.spark, warehouse.weekly_scores.schema)
    facts_df = drop_null_rows(warehouse.hourly_facts.scan(), ["value"])
    facts_df = (
        facts_df
        if weeks is None
        else facts_df.filter(to_epoch_week(col("day")).isin(weeks))
    )
    return score_moments(
        build_pairs(facts_df, as_view), to_epoch_week(utc_date("ts_hour")).alias("week")
    )


def refresh_scores(warehouse: Warehouse, recount: bool = False) -> list[int]:
    """Recompute and write the scores of changed weeks, and return those weeks. Writes nothing if none changed.

    ``recount`` forces a full refresh, which is required after external tools modify the fact table's files. The
    watermark is committed last, so an interrupted job is safe to rerun.
    """
    warehouse.recover()
    if not warehouse.hourly_facts.is_written():
        return []
    scores_table, (change_id, weeks) = warehouse.weekly_scores, _get_changed_weeks(
        warehouse
    )
    if recount or weeks is None:
        scores_table.replace(_compute_weekly_moments(warehouse, None))
        weeks = scores_table.partitions()
    elif weeks:
        scores_table.replace_partitions(
            _compute_weekly_moments(warehouse, weeks), weeks
        )
    else:
        return []
    watermark_table = warehouse.scored_changes
    watermark_table.append(
        create_literal_df(
            warehouse.spark, watermark_table.schema, [{"change_id": change_id}]
        )
    )
    return weeks


def get_current_metrics(warehouse: Warehouse, as_view: bool = False) -> DataFrame:
    """Return ``forecast_metrics`` for all facts by combining the stored scores with the recomputed stale weeks.

    With ``as_view``, facts are not read until the result is evaluated.
    """
    fact_table, weeks = warehouse.hourly_facts, None
    # Days from an interrupted write are already visible to readers, but may be missing from the change log.
    if warehouse.scored_changes.is_written() and not fact_table.unfinished_write():
        _, weeks = _get_changed_weeks(warehouse)
    if weeks is None:
        return forecast_metrics(
            build_pairs(drop_null_rows(fact_table.read(), ["value"]), as_view)
        )
    unchanged_df = warehouse.weekly_scores.read().filter(~col("week").isin(weeks))
    pooled_df = pooled_scores(
        unchanged_df.unionByName(_compute_weekly_moments(warehouse, weeks, as_view)),
        SERIES_KEY,
        "week",
    )
    return pooled_df.select(
        *SERIES_KEY, col("n").alias("n_observations"), "mae", "bias", "correlation"
    )
