"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from airskill.functions.numbers import log_bucket
from airskill.operators.relational import (
    drop_null_rows,
    repartition_by_keys,
    lookup_join,
)
from airskill.operators.sequences import sort_into_blocks, with_running_total
from airskill.session import materialize

RankFunction = Callable[[Column], Column]

VALUES_PER_TASK = 50_000

_BAND_STEPS = 16


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
    per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return the non-null count ``n`` and the values at the given ascending ranks for each key.

    ``ranks`` maps each output column to a function from ``n`` to a 1-based rank. A histogram identifies
    the bucket (``band``) containing each rank, and only the distinct values in those buckets are sorted.
    If a bucket has more than ``per_task`` distinct values, a distributed sort is used.

    ``df`` is read more than once, so materialise it first if it is expensive to compute.
    """
    bucket_keys = [*keys, "band"]
    # Most values in a group are distinct, so map-side aggregation would hold nearly all of them in memory.
    value_counts = (
        repartition_by_keys(drop_null_rows(df, [*keys, value_col]), *keys, value_col)
        .groupBy(*keys, value_col)
        .count()
    )
    value_counts = value_counts.withColumn(
        "band", log_bucket(col(value_col), _BAND_STEPS)
    )
    target_ranks = {name: rank_fn(col("n")) for name, rank_fn in ranks.items()}

    running_window = Window.partitionBy(*keys).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = value_counts.groupBy(*bucket_keys).agg(
        F.sum("count").alias("size"), count("*").alias("n_distinct")
    )
    histogram = buckets.withColumns(
        {
            "below": F.sum("size").over(running_window) - col("size"),
            "n": F.sum("size").over(full_window),
        }
    )
    contains_target_rank = reduce(
        or_,
        (
            (rank - col("below")).between(1, col("size"))
            for rank in target_ranks.values()
        ),
    )
    candidates = materialize(
        lookup_join(
            value_counts, histogram.filter(contains_target_rank), bucket_keys, value_col
        )
    )

    if candidates.filter(col("n_distinct") > per_task).isEmpty():
        ranked = candidates.withColumn(
            "in_band",
            F.sum("count").over(Window.partitionBy(*bucket_keys).orderBy(value_col)),
        )
    else:
        ranked = with_running_total(
            *sort_into_blocks(candidates, bucket_keys, [value_col]),
            col("count"),
            "in_band",
        )
    cumulative_count = col("below") + col("in_band")
    return ranked.groupBy(*keys, "n").agg(
        *(
            F.min(when(cumulative_count >= rank, col(value_col))).alias(name)
            for name, rank in target_ranks.items()
        )
    )


def quartiles(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``q1`` and ``q3`` per key as the values at ranks ceil(n/4) and ceil(3n/4)."""
    ranks = {"q1": lambda n: ceil(n / 4), "q3": lambda n: ceil(n * 3 / 4)}
    return order_statistics(df, keys, value_col, ranks).drop("n")


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median per key, averaging the two middle values when the count is even."""
    ranks = {"lower": lambda n: ceil(n / 2), "upper": lambda n: floor(n / 2) + 1}
    middle_values = order_statistics(df, keys, value_col, ranks)
    return middle_values.select(
        *keys, ((col("lower") + col("upper")) / 2).alias(output_col)
    )


def classify_iqr_outlier(value: Column, iqr_multiplier: float) -> Column:
    """Label a value ``high`` or ``low`` if it is more than ``iqr_multiplier`` IQRs above ``q3`` or below ``q1``.

    Returns null otherwise, including when a value exceeds a fence only by floating-point error.
    """
    margin = iqr_multiplier * (col("q3") - col("q1"))
    above_upper_fence = value - (col("q3") + margin)
    below_lower_fence = (col("q1") - margin) - value
    return when(above_upper_fence > 1e-9, "high").when(below_lower_fence > 1e-9, "low")
