"""Reconcile stored facts against their source observations to detect data loss.

Quality checks on the fact table only cover rows that were loaded. A skipped merge, a rejected batch or a
late-arriving row can only be detected by comparing the table with its source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from airskill.functions.times import utc_date
from airskill.schemas import FACT_KEY

IN_SYNC_STATES = ("current", "superseded")
OUT_OF_SYNC_STATES = ("missing", "outdated", "conflicting")


def _select_versions(df: DataFrame, side: str) -> DataFrame:
    observed_at = (
        col("observed_at")
        if "observed_at" in df.columns
        else lit(None).cast("timestamp")
    )
    return df.select(
        *FACT_KEY,
        struct("source_run_id", observed_at.alias("observed_at"), "value").alias(side),
    )


def reconcile(facts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare the latest observation for each fact key in ``observations`` with the stored fact.

    The fact's ``state`` is the first of these that applies:

    - ``missing``: no fact is stored for the key.
    - ``superseded``: the fact comes from a newer run, or has a later timestamp within the same run.
    - ``current``: the fact matches the source value, using null-safe equality.
    - ``conflicting``: the fact comes from the same run but has a different value.
    - ``outdated``: the fact has a different value and an older or null run id.

    Uses a single aggregation, so reloads of an hour are combined before the shuffle and no station is a hot key.
    """
    versions = _select_versions(facts, "stored").unionByName(
        _select_versions(observations, "offered"), allowMissingColumns=True
    )
    latest = versions.groupBy(*FACT_KEY).agg(
        *(F.max(side).alias(side) for side in ("offered", "stored"))
    )
    source, stored = col("offered"), col("stored")
    state = (
        when(stored.isNull(), "missing")
        .when(stored.dropFields("value") > source.dropFields("value"), "superseded")
        .when(stored["value"].eqNullSafe(source["value"]), "current")
        .when(stored["source_run_id"] == source["source_run_id"], "conflicting")
        .otherwise("outdated")
    )
    return latest.filter(source.isNotNull()).select(
        *FACT_KEY,
        source["source_run_id"].alias("offered_run_id"),
        source["value"].alias("offered_value"),
        stored["source_run_id"].alias("stored_run_id"),
        stored["value"].alias("stored_value"),
        state.alias("state"),
    )


def reconciliation_by_day(reconciled: DataFrame) -> DataFrame:
    """Count the rows of :func:`reconcile` in each state, per UTC day and observation type.

    Among out-of-sync rows, ``first_run_id`` is the earliest run to replay and ``largest_gap`` is the maximum
    absolute difference between stored and source values. Each is null if no row supplies a value for it.
    """
    state = col("state")
    is_out_of_sync = state.isin(*OUT_OF_SYNC_STATES)
    abs_diff = F.abs(col("offered_value") - col("stored_value"))
    return reconciled.groupBy(utc_date("ts_hour").alias("day"), "observation_type").agg(
        count("*").alias("n_offered"),
        *(
            count_if(state == name).alias(f"n_{name}")
            for name in (*IN_SYNC_STATES, *OUT_OF_SYNC_STATES)
        ),
        F.min(when(is_out_of_sync, col("offered_run_id"))).alias("first_run_id"),
        F.max(when(is_out_of_sync, abs_diff)).alias("largest_gap"),
        (~bool_or(is_out_of_sync)).alias("in_step"),
    )
