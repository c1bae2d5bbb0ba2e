"""Skew-resistant window operations for groups of any size.

A plain window processes an entire group in one task. These operators split each group into consecutive
blocks and apply windows per block. Values from outside a block come either from a summary with one row
per block, or from overlap rows copied from the adjacent blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    floor,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from airskill.functions.times import to_epoch_hour
from airskill.operators.relational import repartition_by_keys
from airskill.session import materialize

BLOCK_HOURS = 1024


@dataclass(frozen=True)
class BlockOrdering:
    """Grouping keys, sort order and block assignment for a block-wise window.

    ``keys`` must be non-null, ``position`` unique within a group, and ``block`` non-decreasing in ``position``.
    """

    keys: Sequence[str]
    position: Column
    block: Column


def hour_block(ts: Column | str = "ts_hour", hours: int = BLOCK_HOURS) -> Column:
    """Return the index of the block of ``hours`` consecutive hours that contains ``ts``."""
    return floor(to_epoch_hour(ts) / hours)


def by_hour(keys: Sequence[str]) -> BlockOrdering:
    """Return the ordering for series with at most one row per ``ts_hour``."""
    return BlockOrdering(keys, col("ts_hour"), hour_block())


def sort_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, BlockOrdering]:
    """Sort ``rows`` across the cluster, for orders that offer no natural blocks.

    Range partitioning splits a hot key like any other range. Its bounds come from a sample, so the
    result is materialised to keep the blocks the same for every reader and every retry.
    """
    sorted_df = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "sort_position": monotonically_increasing_id(),
                "sort_block": spark_partition_id(),
            }
        )
    )
    return materialize(sorted_df), BlockOrdering(
        keys, col("sort_position"), col("sort_block")
    )


def with_next(
    df: DataFrame,
    ordering: BlockOrdering,
    columns: Sequence[str],
    output_col: str,
    where: Column | None = None,
) -> DataFrame:
    """Add a struct ``output_col`` with ``columns`` from the group's next row matching ``where``, or null if none."""
    return _with_nearest(df, ordering, columns, output_col, where, ahead=True)


def with_successor(
    df: DataFrame, ordering: BlockOrdering, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct ``output_col`` with ``columns`` from the next row, dropping the last row of each group.

    Unlike :func:`with_next`, this needs no join: only the first and last row of each block are shuffled again.
    """
    next_row = lead(struct(*columns))
    block_window = Window.partitionBy(*ordering.keys, "block").orderBy(
        ordering.position
    )
    with_lead = df.withColumn("block", ordering.block).withColumns(
        {
            output_col: next_row.over(block_window),
            "opens_block": row_number().over(block_window) == 1,
        }
    )
    is_last_in_block = col(output_col).isNull()
    next_across_blocks = next_row.over(
        Window.partitionBy(*ordering.keys).orderBy(ordering.position)
    )
    edge_rows = with_lead.filter(is_last_in_block | col("opens_block")).withColumn(
        output_col, when(is_last_in_block, next_across_blocks)
    )
    return (
        with_lead.unionByName(edge_rows)
        .filter(col(output_col).isNotNull())
        .select(*df.columns, output_col)
    )


def with_previous(
    df: DataFrame,
    ordering: BlockOrdering,
    columns: Sequence[str],
    output_col: str,
    where: Column | None = None,
) -> DataFrame:
    """Like :func:`with_next`, but for the previous matching row."""
    return _with_nearest(df, ordering, columns, output_col, where, ahead=False)


def _with_nearest(
    df: DataFrame,
    ordering: BlockOrdering,
    columns: Sequence[str],
    output_col: str,
    where: Column | None,
    ahead: bool,
) -> DataFrame:
    direction, nearest_by = (desc, min_by) if ahead else (asc, max_by)
    is_eligible = lit(True) if where is None else where
    block_key = [*ordering.keys, "block"]
    with_blocks = df.withColumn("block", ordering.block)

    edge_row = struct(
        *(nearest_by(c, when(is_eligible, ordering.position)).alias(c) for c in columns)
    )
    block_edges = with_blocks.groupBy(*block_key).agg(
        when(bool_or(is_eligible), edge_row).alias("edge")
    )
    nearest_outside_block = last("edge", ignorenulls=True).over(
        rows_before(ordering.keys, direction("block"))
    )
    block_fallbacks = block_edges.select(
        *block_key, nearest_outside_block.alias("outside")
    )

    candidate = when(is_eligible, struct(*columns))
    nearest_in_block = last(candidate, ignorenulls=True).over(
        rows_before(block_key, direction(ordering.position))
    )
    joined = repartition_by_keys(with_blocks, *block_key).join(
        block_fallbacks, block_key
    )
    return joined.select(
        *df.columns, coalesce(nearest_in_block, "outside").alias(output_col)
    )


def with_running_total(
    df: DataFrame, ordering: BlockOrdering, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of a non-null ``amount`` within each group, including the current row."""
    block_key = [*ordering.keys, "block"]
    with_blocks = df.withColumn("block", ordering.block)
    block_offset = coalesce(
        F.sum("subtotal").over(rows_before(ordering.keys, "block")), lit(0)
    )
    subtotals = with_blocks.groupBy(*block_key).agg(F.sum(amount).alias("subtotal"))
    offsets = subtotals.select(*block_key, block_offset.alias("earlier"))
    cumulative_window = (
        Window.partitionBy(*block_key)
        .orderBy(ordering.position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("earlier") + F.sum(amount).over(cumulative_window)
    return with_blocks.join(offsets, block_key).select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame, ordering: BlockOrdering, output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as a bigint."""
    return with_running_total(df, ordering, lit(1), output_col)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number for an arbitrary sort order, globally or within each group of ``keys``."""
    sorted_df, ordering = sort_into_blocks(df, keys, order_by)
    return with_row_number(sorted_df, ordering, output_col).select(
        *df.columns, output_col
    )


def rows_before(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_block_overlap(
    df: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    n_rows: int | None = None,
) -> tuple[DataFrame, WindowSpec]:
    """Prepare hourly series for a window that looks ``before`` hours back and ``after`` hours ahead.

    Rows near a block boundary are copied into the adjacent block and flagged ``in_margin``. Returns the
    padded DataFrame and a per-block window ordered by hour. Drop the flagged rows after applying the window.

    Triggers an eager count to size the partitions, unless ``n_rows`` gives the expected row count.
    """
    hours = max(BLOCK_HOURS, 4 * (before + after))
    hour = to_epoch_hour("ts_hour")
    block_ids = sequence(floor((hour - after) / hours), floor((hour + before) / hours))
    n_rows = df.count() if n_rows is None else n_rows
    padded = repartition_by_keys(
        df.withColumn("block", explode(block_ids)), *keys, "block", n_rows=n_rows
    )
    padded = padded.withColumns(
        {"hour": hour, "in_margin": col("block") != hour_block(hours=hours)}
    )
    return padded, Window.partitionBy(*keys, "block").orderBy("hour")
