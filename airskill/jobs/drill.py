"""Crash recovery drill that verifies interrupted writes are safe on a warehouse's actual file system."""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from airskill.operators.relational import repartition_by_keys
from airskill.session import materialize
from airskill.sources.folders import TableFolder
from airskill.sources.layers import read_layer
from airskill.sources.warehouse import Warehouse

# Crash after the first old directory has been moved aside but before its replacement is in place.
# Fact table writes take one extra rename because they append to the change log first.
DEFAULT_CRASH_RENAMES = 2
FACT_CRASH_RENAMES = 3


class _SimulatedCrash(BaseException):
    """Simulates a process kill by bypassing the ``except Exception`` handlers that clean up after ordinary errors."""


def crash_after_renames(
    num_renames: int, table: TableFolder, write_fn: Callable[[], object]
) -> bool:
    """Run ``write_fn``, inject a crash after ``num_renames`` table file renames and return whether it was triggered."""
    rename_counter = count(1)
    original_hook = table.after_rename

    def maybe_crash() -> None:
        if next(rename_counter) == num_renames:
            raise _SimulatedCrash

    table.after_rename = maybe_crash
    try:
        write_fn()
    except _SimulatedCrash:
        return True
    finally:
        table.after_rename = original_hook
    return False


def compare_snapshots(
    before: DataFrame, after: DataFrame, observed: DataFrame
) -> DataFrame:
    """Return one row with each snapshot's row count, the number of new rows and the snapshot ``observed`` matches.

    Rows are compared on all columns with null-safe equality. ``state_seen`` is ``before``, ``after`` or ``mixed``.
    """
    snapshots = {"before": before, "after": after, "seen": observed}
    tagged = reduce(
        DataFrame.unionByName,
        (df.withColumn("state", lit(name)) for name, df in snapshots.items()),
    )
    # Spark normalizes floating-point keys before grouping, so partitioning by them would cause a second shuffle.
    non_float_cols = [
        column for column, dtype in before.dtypes if dtype not in ("float", "double")
    ]
    grouped = repartition_by_keys(tagged, *(non_float_cols or before.columns)).groupBy(
        before.columns
    )
    row_counts = grouped.agg(
        *(count_if(col("state") == name).alias(name) for name in snapshots)
    )
    matches_observed = {
        name: count_if(col(name) != col("seen")) == 0 for name in ("before", "after")
    }
    return row_counts.agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(when(col("before") == 0, col("after"))).alias("rows_changed"),
        coalesce(
            *(when(is_match, name) for name, is_match in matches_observed.items()),
            lit("mixed")
        ).alias("state_seen"),
        F.sum("seen").alias("rows_seen"),
    ).fillna(0)


def simulate_crash_recovery(
    warehouse: Warehouse,
    table_name: str,
    write_fn: Callable[[Warehouse], object],
    num_renames: int,
) -> DataFrame:
    """Crash a table write after ``num_renames`` renames, then recover, read the table and retry the write.

    The steps after the crash rely only on the warehouse's persisted state. Returns :func:`compare_snapshots` for
    the table before the crash, after the retry and as observed right after recovery.
    """
    spark, root = warehouse.spark, warehouse.root
    before = materialize(read_layer(spark, root, table_name))
    crash_after_renames(
        num_renames, warehouse.tables[table_name], lambda: write_fn(warehouse)
    )
    restarted = Warehouse(spark, root)
    restarted.recover()
    observed = materialize(read_layer(spark, root, table_name))
    write_fn(restarted)
    return compare_snapshots(
        before, read_layer(spark, root, table_name), observed
    ).select(lit(table_name).alias("table_name"), "*")
