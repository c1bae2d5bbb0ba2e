"""Mix data sources to target weights, meeting each source's word budget by solving a subset sum problem.

Each source is repeated for as many full epochs as fit its target. For the remaining budget, its documents are
counted by exact length. Most of that budget is allocated proportionally, which preserves the length distribution,
and a bounded knapsack fills the rest to the exact word count. Each length's quota of documents is sampled in
seeded hash order. The sampling plan stores only the cutoff hash, so each row can be decided within its partition.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from airskill.functions.text import quoted_col
from airskill.llm.execution import stored
from airskill.operators.sequences import BlockOrdering, with_row_number

KNAPSACK_WORDS = 1 << 16
SLICE_BITS = 12
# Each plan row takes about 100 bytes, regardless of the length of the source name.
BROADCAST_LENGTHS = 1 << 19

_LENGTH = ["group", "size"]


def _word_count() -> Column:
    return (
        coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
        .cast("long")
        .alias("size")
    )


def _source_key() -> Column:
    """Hash the source into a fixed-size, null-safe join key."""
    return coalesce(unhex(sha2(col("source").cast("string"), 256)), lit(b"")).alias(
        "group"
    )


def fit_subset_sum(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Return how many items of each length, up to ``counts``, sum closest to ``budget``. Ties go to the lower sum.

    Solves the bounded knapsack by splitting each count into power-of-two bundles. Only the bundle that first
    reached each sum is recorded, so memory is limited to one row of the dynamic programming table.
    """
    max_sum = min(2 * budget, budget + max(lengths, default=0))
    reachable = np.zeros(max_sum + 1, bool)
    first_bundle = np.zeros(max_sum + 1, np.int32)
    bundles = []
    reachable[0] = True
    for index, (length, remaining) in enumerate(zip(lengths, counts)):
        bundle_size = 1
        while (
            (bundle_size := min(bundle_size, remaining))
            and 0 < bundle_size * length <= max_sum
            and not reachable[budget]
        ):
            bundle_words = bundle_size * length
            new_sums = bundle_words + np.flatnonzero(
                reachable[:-bundle_words] & ~reachable[bundle_words:]
            )
            reachable[new_sums], first_bundle[new_sums] = True, len(bundles)
            bundles.append((index, bundle_size))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    sums = np.flatnonzero(reachable)
    selected_counts = [0] * len(lengths)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        index, bundle_size = bundles[first_bundle[total]]
        selected_counts[index] += bundle_size
        total -= bundle_size * lengths[index]
    return selected_counts


def compute_length_quotas(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents to sample per length to reach ``budget`` words. ``lengths`` must be ascending."""
    total = int(lengths @ counts)
    quotas = np.zeros(len(lengths), np.int64)
    if 2 * budget > total:
        return (
            counts - compute_length_quotas(lengths, counts, total - budget, seed)
        ) * (lengths > 0)
    proportional_budget = budget - max(KNAPSACK_WORDS, 4 * int(lengths.max()))
    if proportional_budget > 0:
        # Rounding the cumulative count, longest first, avoids bias against rare lengths and never exceeds the budget.
        cumulative_quotas = np.floor(
            np.cumsum(counts[::-1]) * (proportional_budget / total)
        ).astype(np.int64)
        quotas = np.diff(cumulative_quotas, prepend=0)[::-1] * (lengths > 0)
    order = np.random.default_rng(seed).permutation(len(lengths))
    remaining = counts - quotas
    quotas[order] += fit_subset_sum(
        lengths[order].tolist(),
        remaining[order].tolist(),
        budget - int(lengths @ quotas),
    )
    return quotas


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights``, round-robin in code point order with nulls last."""
    order = asc_nulls_last("source")
    sources = (
        docs.select(col("source").cast("string")).distinct().repartitionByRange(order)
    )
    sources = stored(sources.withColumn("range", spark_partition_id()))
    counts = dict(sources.groupBy("range").count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
        ]
    ).tolist()
    index = (
        lit(offsets)[col("range")]
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    return sources.select(
        "source",
        lit([float(weight) for weight in weights])[index % len(weights)].alias(
            "weight"
        ),
    )


def _allocate_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Allocate word targets by weight, redistributing any excess over a source's cap until no source exceeds it."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > size * max_epochs
        sums = sources.agg(
            F.sum(size), F.sum(when(is_capped, size)), F.sum(when(~is_capped, weight))
        ).first()
        total_size, capped_size, uncapped_weight = (value or 0 for value in sums)
        next_words_per_weight = (
            (volume * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                least(weight * words_per_weight, (size * max_epochs).cast("double")),
            )
        words_per_weight = next_words_per_weight


def _build_sampling_plan(
    histogram: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of documents in the partial epoch, per source and length."""

    def plan_source(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        total = source["source_size"][0].as_py()
        target = source["target"][0].as_py()
        epochs, budget = divmod(round(target), total) if total else (0, 0)
        quotas = compute_length_quotas(
            source["size"].to_numpy(), source["n"].to_numpy(), budget, seed
        )
        source = source.select(
            ["group", "size", "n", "source_size", "target"]
        ).rename_columns({"n": "n_rows"})
        return source.append_column(
            "epochs", [np.full(len(quotas), epochs)]
        ).append_column("quota", [quotas])

    schema = "group binary, size long, n_rows long, source_size long, target double, epochs long, quota long"
    return (
        histogram.join(targets, "group")
        .groupBy("group")
        .applyInArrow(plan_source, schema)
    )


def _find_quota_boundary(counts: DataFrame, order: str) -> DataFrame:
    """Per length, return the row where the running sum of ``n`` by ``order`` reaches ``quota``, with the quota left."""
    preceding_count = col("earlier")
    last_rank = greatest("quota", lit(1))
    cumulative = counts.withColumn(
        "earlier",
        F.sum("n").over(Window.partitionBy(*_LENGTH).orderBy(order)) - col("n"),
    )
    boundary = cumulative.filter(
        (preceding_count < last_rank) & (last_rank <= preceding_count + col("n"))
    )
    return boundary.withColumn("quota", col("quota") - preceding_count).drop("earlier")


def _with_cutoffs(plan: DataFrame, hash_counts: DataFrame) -> DataFrame:
    """Add each length's ``cutoff`` hash: all rows below it are sampled, plus ``quota`` of the ``n`` rows equal to it.

    Bucketing by the hash's leading bits leaves only one bucket to rank, which avoids skew from frequent lengths.
    """
    hash_counts = hash_counts.withColumn("slice", shiftright("draw", 64 - SLICE_BITS))
    bucket_counts = hash_counts.groupBy(*_LENGTH, "slice").agg(F.sum("n").alias("n"))
    boundary_buckets = _find_quota_boundary(
        bucket_counts.join(plan, _LENGTH), "slice"
    ).drop("n")
    boundary_hashes = _find_quota_boundary(
        hash_counts.join(boundary_buckets, [*_LENGTH, "slice"]), "draw"
    )
    return boundary_hashes.drop("slice").withColumnRenamed("draw", "cutoff")


def _join_sampling_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows to the plan on source and length, broadcasting the ``BROADCAST_LENGTHS`` most frequent keys.

    Only rows with rarer keys are shuffled, and those keys are too infrequent to cause skew.
    """
    if plan.count() <= BROADCAST_LENGTHS:
        return rows.join(broadcast(plan), _LENGTH)
    broadcast_plan = broadcast(
        stored(plan.orderBy(desc("n_rows"), *_LENGTH).limit(BROADCAST_LENGTHS))
    )
    rare_rows = rows.join(broadcast_plan, _LENGTH, "left_anti").join(
        plan.hint("shuffle_hash"), _LENGTH
    )
    return rows.join(broadcast_plan, _LENGTH).unionByName(rare_rows)


def _flag_sampled_rows(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the sampling plan and add ``chosen``, which flags the rows sampled for the final, partial epoch."""
    joined = _join_sampling_plan(rows, plan)
    row_hash = col("draw")
    cutoff = col("cutoff")
    quota = col("quota")
    flagged = joined.withColumn(
        "chosen", (row_hash < cutoff) | ((row_hash == cutoff) & (quota > 0))
    )
    splits_duplicates = (quota > 0) & (quota < col("n"))
    if plan.filter(splits_duplicates).isEmpty():
        return flagged
    # Duplicate rows share a hash. If the quota covers only some of them, number them by partition to break the tie.
    is_tied = splits_duplicates & (row_hash == cutoff)
    ordering_cols = {
        "position": monotonically_increasing_id(),
        "block": spark_partition_id(),
    }
    tied = stored(joined.filter(is_tied).withColumns(ordering_cols))
    numbered = with_row_number(
        tied, BlockOrdering(_LENGTH, col("position"), col("block")), "number"
    )
    return flagged.filter(~is_tied).union(
        numbered.select(*joined.columns, col("number") <= quota)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and ``n_copies``, the row's frequency in the mix.

    Sizes count words separated by ASCII whitespace. A budget of ``volume`` times the total word count is allocated
    using the ``source`` and ``weight`` columns of ``weights``, capping each source at ``max_epochs`` times its size.
    Null is treated as a regular source, and a source without a weight gets a target of 0. A null text has size 0 and
    is included only in full epochs. Duplicate rows count separately. Sampling depends on ``seed``, ids and texts,
    not on partitioning. Existing output columns are overwritten, others pass through, and empty input gives empty
    output. Texts are shuffled only for the rarest (source, length) pairs beyond the top ``BROADCAST_LENGTHS``.
    """
    sampling_cols = [
        _source_key(),
        _word_count(),
        xxhash64("doc_id", "text", lit(seed)).alias("draw"),
    ]
    hash_counts = stored(
        docs.select(*sampling_cols).groupBy(*_LENGTH, "draw").agg(count("*").alias("n"))
    )
    histogram = stored(hash_counts.groupBy(*_LENGTH).agg(F.sum("n").alias("n")))

    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = histogram.groupBy("group").agg(
        F.sum(col("size") * col("n")).alias("source_size")
    )
    sources = stored(sources.join(weights, "group", "left").fillna(0, "weight"))
    plan = stored(
        _with_cutoffs(
            _build_sampling_plan(
                histogram, _allocate_targets(sources, volume, max_epochs), seed
            ),
            hash_counts,
        )
    )

    added_cols = ["size", "source_size", "target", "n_copies"]
    passthrough_cols = {
        f"c{index}": name
        for index, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    }
    rows = docs.select(
        *(quoted_col(name).alias(alias) for alias, name in passthrough_cols.items()),
        *sampling_cols,
    )
    rows = _flag_sampled_rows(rows, plan).withColumn(
        "n_copies", col("epochs") + col("chosen").cast("long")
    )
    return rows.select(*passthrough_cols, *added_cols).toDF(
        *passthrough_cols.values(), *added_cols
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbering the copies with a 1-based ``epoch``."""
    return mixed.filter(col("n_copies") > 0).withColumn(
        "epoch", explode(sequence(lit(1), "n_copies"))
    )
