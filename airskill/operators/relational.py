"""Generic partitioning, filtering, join, ranking and upsert helpers used by the other operators."""

import math
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from airskill.session import fits_broadcast

SALTS = 16
# Spark applies its window group limit optimisation before the shuffle only up to this rank.
TRIMMED_RANKS = 1000
# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 500_000


def repartition_by_keys(
    rows: DataFrame,
    *keys: Column | str,
    n_rows: int | None = None,
    per_task: int | None = None,
) -> DataFrame:
    """Hash-partition by ``keys``, targeting at most ``per_task`` rows per partition (default ``ROWS_PER_TASK``).

    Spark sizes partitions by compressed bytes, and readings compress so well that a task would get many millions of
    rows. Downstream aggregations, windows and joins on ``keys`` reuse this shuffle. Triggers an eager count
    unless ``n_rows`` is given.
    """
    n_partitions = math.ceil(
        (rows.count() if n_rows is None else n_rows) / (per_task or ROWS_PER_TASK)
    )
    if n_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_range(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Like :func:`repartition_by_keys`, but range-partition by ``order`` so each task writes few table partitions."""
    return rows.repartitionByRange(_num_range_partitions(rows, rows.count()), *order)


def in_known_ranges(
    rows: DataFrame, group_index: Column, sizes: Sequence[int], *keys: Column | str
) -> tuple[DataFrame, Column]:
    """Like :func:`repartition_by_range`, but skip counting and sampling for 0-indexed groups of known ``sizes``.

    Groups are concatenated in order and split into equal partitions. Within a group, rows are distributed by the hash
    of ``keys``. Also returns the partition id expression: an aggregation that groups by it reuses this shuffle.
    """
    n_rows = sum(sizes)
    n_partitions = _num_range_partitions(rows, n_rows)
    widths = [n_partitions * size / n_rows for size in sizes]
    start, width = (
        get(lit(values), group_index) for values in ([0.0, *accumulate(widths)], widths)
    )
    partition_id = (start + width * (F.hash(*keys) / 2**32 + 0.5)).cast("int")
    return rows.repartitionById(n_partitions, partition_id), partition_id


def _num_range_partitions(rows: DataFrame, n_rows: int) -> int:
    full_partitions = n_rows / ROWS_PER_TASK
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Use idle cores too, as long as each partition gets at least a tenth of ROWS_PER_TASK.
    return max(1, math.ceil(full_partitions), min(n_cores, int(10 * full_partitions)))


def collect_hot_keys(key: str, n_rows: str) -> Column:
    """Collect the values of ``key`` whose ``n_rows`` exceeds 1% of ``ROWS_PER_TASK``, so at most 100 per task."""
    return collect_set(when(col(n_rows) > ROWS_PER_TASK / 100, col(key)))


def filter_by_values(
    rows: DataFrame, column: str, values: Collection | DataFrame | None
) -> DataFrame:
    """Keep rows whose ``column`` exactly matches one of ``values``, a collection or DataFrame. None keeps all rows."""
    if values is None:
        return rows
    if isinstance(values, DataFrame):
        return rows.join(values.select(column), column, "left_semi").select(
            rows.columns
        )
    return rows.filter(col(column).isin(list(values)))


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    for column in columns:
        rows = rows.filter(col(column).isNotNull())
    return rows


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it. Wrapping it in a generator prevents that.
    """
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(record)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup`` table on potentially skewed join keys.

    The lookup is broadcast if it is small enough. Otherwise each key is salted into ``SALTS`` buckets
    by hashing the ``spread_by`` column. Salting also gives the join dedicated shuffles, which adaptive
    query execution needs in order to split any partitions that are still skewed.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    salted_rows = rows.withColumn("salt", pmod(F.hash(spread_by), lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might otherwise broadcast the lookup.
    return salted_rows.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def with_membership_flag(
    rows: DataFrame, members: DataFrame, name: str, spread_by: str | None = None
) -> DataFrame:
    """Add a boolean column ``name`` that is true if the row has a match in ``members`` on all of that table's columns.

    Pass ``spread_by`` if the join keys may be skewed; see :func:`lookup_join`.
    """
    flagged_members = members.distinct().withColumn(name, lit(True))
    keys = members.columns
    joined = (
        lookup_join(rows, flagged_members, keys, spread_by, "left")
        if spread_by
        else rows.join(flagged_members, keys, "left")
    )
    return joined.select(*rows.columns, col(name).isNotNull().alias(name))


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] | Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order``: column names (nulls first) or a non-null expression.

    Implemented as an aggregation, so a hot key is reduced to one row per task before the shuffle. With an
    expression and fixed-width columns it also avoids a sort.
    """
    return _deduplicate(rows, keys, order, max_by)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] | Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``; see :func:`keep_last`."""
    return _deduplicate(rows, keys, order, min_by)


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | Column,
    agg_fn: Callable,
) -> DataFrame:
    grouped = rows.groupBy(*keys)
    non_key_columns = [column for column in rows.columns if column not in keys]
    if isinstance(order, Column):
        deduplicated = grouped.agg(
            *(agg_fn(column, order).alias(column) for column in non_key_columns)
        )
    else:
        deduplicated = grouped.agg(
            agg_fn(struct(*non_key_columns), struct(*order)).alias("winner")
        ).select(*keys, "winner.*")
    return deduplicated.select(rows.columns)


def upsert_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``stored`` by ``keys``. Matched rows are replaced entirely, including with null values."""
    unchanged = stored.join(batch.select(*keys), list(keys), "left_anti")
    return unchanged.select(stored.columns).unionByName(batch.select(stored.columns))


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key with their ``position``, without shuffling all of a hot key's rows to one task."""

    def take_top_k(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn("position", position).filter(col("position") <= k)

    if k > TRIMMED_RANKS:
        rows = take_top_k(rows, *keys, pmod(F.hash(*rows.columns), lit(SALTS**2)))
    return take_top_k(rows, *keys)


def sort_for_display(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort ``rows`` in ascending order, nulls last. Intended as the final step before display or export."""
    return rows.orderBy(*(col(column).asc_nulls_last() for column in by))


def preview(rows: DataFrame, n: int, by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in :func:`sort_for_display` order without a full sort."""
    return sort_for_display(rows, by).limit(n)
