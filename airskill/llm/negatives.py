"""Mine hard negatives: rows of a different label that score almost as high against an anchor as one of its positives.

Anchors are hash-partitioned into blocks and candidates into shards, both of bounded size, and each task processes
one block-shard pair. It multiplies them tile by tile with Strassen's algorithm (1969) in 64-bit integers, so every
score is exact, and pushes the scores into top-k heaps, which can be merged in any order.

1. Anchors are scored against the shards of their own label. One heap per anchor keeps its top positives.
2. Each positive defines a score window. Anchors are scored against all shards, and one heap per window keeps its
   top negatives.

Tasks emit only their heap entries, which Spark merges by taking the top k per key before and after the shuffle.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from airskill.llm.execution import stored
from airskill.llm.vectors import as_matrix, is_valid_vector, quantize
from airskill.operators.relational import lookup_join, top_k_per_key

SHARD_ROWS = 16384
BLOCK_ROWS = 16384
TILE_ANCHORS = 64
TILE_CANDIDATES = 2048
LEAF_SIZE = 16

_LARGEST = np.iinfo(np.int64).max
_ENTRIES = "anchor long, place long, vec_id long, score long"


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split a matrix into four equal quadrants in row-major order, zero-padding odd dimensions."""
    n_rows, n_columns = matrix.shape
    padded = (
        np.pad(matrix, ((0, n_rows % 2), (0, n_columns % 2)))
        if n_rows % 2 or n_columns % 2
        else matrix
    )
    mid_row = padded.shape[0] // 2
    mid_col = padded.shape[1] // 2
    return (
        padded[:mid_row, :mid_col],
        padded[:mid_row, mid_col:],
        padded[mid_row:, :mid_col],
        padded[mid_row:, mid_col:],
    )


def strassen_multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Multiply two int64 matrices with Strassen's algorithm, using seven quadrant products instead of eight.

    Integers wrap around, so the result is exact whenever it fits in int64, even if an intermediate sum overflows.
    """
    if min(*left.shape, right.shape[1]) <= leaf_size:
        return left @ right
    (a, b, c, d), (e, f, g, h) = _split_quadrants(left), _split_quadrants(right)
    factors = (
        (a + d, e + h),
        (c + d, e),
        (a, f - h),
        (d, g - e),
        (a + b, h),
        (c - a, e + f),
        (b - d, g + h),
    )
    p1, p2, p3, p4, p5, p6, p7 = (
        strassen_multiply(*pair, leaf_size) for pair in factors
    )
    product = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return product[: len(left), : right.shape[1]]


class BestHeap:
    """Min-heap of the top ``k`` rows, ranked by highest score, then smallest id. The root is the lowest ranked."""

    def __init__(self, k: int, rows: Iterable[tuple[int, int]] = ()):
        self.k, self.entries = k, []
        self._take((score, -vec_id) for vec_id, score in rows)

    @property
    def floor(self) -> int:
        """The minimum score a row needs to enter the heap."""
        return self.entries[0][0] if len(self.entries) == self.k else -_LARGEST

    def merge(self, other: "BestHeap") -> "BestHeap":
        """Merge another heap into this one. Merging is commutative and associative."""
        self._take(other.entries)
        return self

    def rows(self) -> list[tuple[int, int]]:
        """Return the (id, score) pairs, best first."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self.entries, reverse=True)
        ]

    def _take(self, entries: Iterable[tuple[int, int]]) -> None:
        for entry in entries:
            (heapq.heappush if len(self.entries) < self.k else heapq.heappushpop)(
                self.entries, entry
            )


class Meeting:
    """Top-k search of an anchor block against a candidate shard, with a heap per (anchor row, slot) that has a match."""

    def __init__(self, block: pa.Table, shard: pa.Table, k: int):
        shard, self.block, self.k = shard.sort_by("vec_id"), block, k
        self.heaps: dict[tuple[int, int], BestHeap] = {}
        self.vectors = as_matrix(shard["vector"])
        self.anchors = as_matrix(block["vector"], self.vectors.shape[1])
        self.anchor_ids = block["vec_id"].to_numpy()
        self.ids = shard["vec_id"].to_numpy()
        label_codes = (
            pc.index_in(table["label"], block["label"].unique()).fill_null(-1)
            for table in (block, shard)
        )
        self.anchor_labels, self.labels = (codes.to_numpy() for codes in label_codes)
        max_norms = (
            np.linalg.norm(matrix.astype(float), axis=1).max()
            for matrix in (self.anchors, self.vectors)
        )
        if np.prod(list(max_norms)) > 0.999 * _LARGEST:
            raise OverflowError(
                "the inner products of these vectors may be too large for 64-bit integers"
            )

    def tiles(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (anchor indices, candidate indices, scores) for each tile of the ``rows`` by ``columns`` matrix."""
        for column_start in range(0, len(columns), TILE_CANDIDATES):
            tile_columns = columns[column_start : column_start + TILE_CANDIDATES]
            candidates = self.vectors[tile_columns].T
            for row_start in range(0, len(rows), TILE_ANCHORS):
                tile_rows = rows[row_start : row_start + TILE_ANCHORS]
                yield tile_rows, tile_columns, strassen_multiply(
                    self.anchors[tile_rows], candidates
                )

    def offer(
        self,
        slot: int,
        rows: np.ndarray,
        columns: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge each tile row's top scores, among those selected by ``mask``, into that anchor's heap for ``slot``."""
        keys = [(row, slot) for row in rows.tolist()]
        min_scores = np.array(
            [self.heaps[key].floor if key in self.heaps else -_LARGEST for key in keys]
        )
        mask = mask & (scores >= min_scores[:, None])
        for tile_row in np.flatnonzero(mask.any(axis=1)):
            hits = np.flatnonzero(mask[tile_row])
            # Candidates are sorted by id, so a stable sort breaks score ties by id.
            top_hits = hits[
                np.argsort(-scores[tile_row, hits], kind="stable")[: self.k]
            ]
            tile_heap = BestHeap(
                self.k,
                zip(
                    self.ids[columns[top_hits]].tolist(),
                    scores[tile_row, top_hits].tolist(),
                ),
            )
            self.heaps.setdefault(keys[tile_row], BestHeap(self.k)).merge(tile_heap)

    def find_positives(self) -> None:
        """Collect each anchor's top same-label candidates in slot 0, excluding its own id. Other labels are not scored."""
        for label in np.intersect1d(self.anchor_labels, self.labels):
            label_indices = np.flatnonzero(self.anchor_labels == label), np.flatnonzero(
                self.labels == label
            )
            for rows, columns, scores in self.tiles(*label_indices):
                self.offer(
                    0,
                    rows,
                    columns,
                    scores,
                    self.anchor_ids[rows, None] != self.ids[columns],
                )

    def find_negatives(self) -> None:
        """Collect the top candidates of other labels within each positive's score window, in slots numbered from 1."""
        lows = as_matrix(self.block["lows"])
        highs = as_matrix(self.block["highs"])
        has_window = (
            np.arange(highs.shape[1])
            < pc.list_value_length(self.block["highs"]).to_numpy()[:, None]
        )
        lows[~has_window] = _LARGEST
        for rows, columns, scores in self.tiles(
            np.arange(len(self.anchors)), np.arange(len(self.vectors))
        ):
            is_negative = self.anchor_labels[rows, None] != self.labels[columns]
            for slot, (low, high) in enumerate(zip(lows[rows].T, highs[rows].T), 1):
                self.offer(
                    slot,
                    rows,
                    columns,
                    scores,
                    is_negative & (low[:, None] <= scores) & (scores <= high[:, None]),
                )

    def entries(self) -> list[tuple[int, int, int, int]]:
        """Return (anchor, slot, id, score) for every heap entry."""
        anchors = self.block["anchor"].to_pylist()
        return [
            (anchors[row], slot, *entry)
            for (row, slot), heap in self.heaps.items()
            for entry in heap.rows()
        ]


def _join_grid(rows: DataFrame, grid: DataFrame) -> DataFrame:
    """Inner join each ``lane``'s block and shard counts from ``grid``. A single lane uses a filter instead of a join."""
    if len(grid_rows := grid.take(2)) != 1:
        return lookup_join(rows, grid, ["lane"], "vec_id")
    count_cols = {
        name: lit(grid_rows[0][name]).cast("long") for name in ("n_blocks", "n_shards")
    }
    return rows.filter(col("lane") == grid_rows[0].lane).withColumns(count_cols)


def _search_shards(
    anchors: DataFrame,
    candidates: DataFrame,
    group_key: Column,
    search_fn: Callable,
    k: int,
    block_rows: int,
    shard_rows: int,
) -> DataFrame:
    """Run ``search_fn`` on every anchor block and candidate shard that share a ``group_key``, and merge the top ``k``.

    Each group is partitioned by its own row counts, so a skewed key gets more tasks rather than larger ones.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        entries = []
        if block.num_rows and shard.num_rows:
            search_fn(searcher := Meeting(block, shard, k))
            entries = searcher.entries()
        return pa.table(
            list(np.array(entries, np.int64).reshape(-1, 4).T),
            ["anchor", "place", "vec_id", "score"],
        )

    def count_partitions(
        rows: DataFrame, partition_col: str, partition_size: int
    ) -> DataFrame:
        return rows.groupBy("lane").agg(
            ceil(count("*") / partition_size).alias(f"n_{partition_col}s")
        )

    def partition_and_replicate(
        rows: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        partition_id = pmod(
            xxhash64("vec_id", "label", "vector"), col(f"n_{partition_col}s")
        )
        replica_ids = explode(sequence(lit(0), col(f"n_{replica_col}s") - 1))
        return _join_grid(rows, grid).select(
            *rows.columns,
            partition_id.alias(partition_col),
            replica_ids.alias(replica_col),
        )

    anchors, candidates = anchors.withColumn("lane", group_key), candidates.withColumn(
        "lane", group_key
    )
    grid = stored(
        count_partitions(anchors, "block", block_rows).join(
            count_partitions(candidates, "shard", shard_rows), "lane"
        )
    )
    # Block-shard pairs are small but CPU-heavy, so set the partition count to stop Spark from coalescing them by size.
    n_tasks = 2 * (grid.agg(expr("sum(n_blocks * n_shards)")).first()[0] or 1)
    task_keys = ["lane", "block", "shard"]
    blocks, shards = (
        partition_and_replicate(*side)
        .repartition(n_tasks, *task_keys)
        .groupBy(*task_keys)
        for side in ((anchors, "block", "shard"), (candidates, "shard", "block"))
    )
    matches = blocks.cogroup(shards).applyInArrow(search_shard, _ENTRIES)
    return top_k_per_key(matches, ["anchor", "place"], [desc("score"), "vec_id"], k)


def _scale_score(ratio: float, round_fn: Callable[[Column], Column]) -> Column:
    """Multiply ``score`` by ``ratio`` without floating-point error, round to an integer and clamp to the score range."""
    numerator, denominator = Fraction(ratio).limit_denominator(10**5).as_integer_ratio()
    scaled = round_fn(col("score").cast("decimal(19,0)") * numerator / denominator)
    return greatest(least(scaled, lit(_LARGEST)), lit(-_LARGEST)).cast("long")


def _with_score_windows(
    anchors: DataFrame, positives: DataFrame, window: tuple[float, float]
) -> DataFrame:
    """Add the window bounds ``lows`` and ``highs``, ordered by positive rank. Anchors without positives are dropped."""
    bounds = struct(
        "position",
        _scale_score(window[0], ceil).alias("low"),
        _scale_score(window[1], F.floor).alias("high"),
    )
    windows = positives.groupBy("anchor").agg(
        sort_array(collect_list(bounds)).alias("windows")
    )
    return anchors.join(
        windows.selectExpr("anchor", "windows.low AS lows", "windows.high AS highs"),
        "anchor",
    )


def _prepare_labelled_vectors(rows: DataFrame, steps: int) -> DataFrame:
    vector = quantize(col("embedding"), steps).alias("vector")
    labelled = rows.select(
        col("vec_id").cast("long"), col("label").cast("string"), "embedding"
    ).dropna()
    return (
        labelled.filter(is_valid_vector(col("embedding")))
        .select("vec_id", "label", vector)
        .distinct()
    )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    window: tuple[float, float] = (0.8, 1.0),
    steps: int = 256,
    block_rows: int = BLOCK_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return triplets: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, both scores and ``positive_rank``.

    Both inputs need ``vec_id``, ``embedding`` and ``label``; other columns are ignored regardless of name. Each
    component x is quantized to floor(``steps`` * x), and a score is the exact inner product with the anchor. Positives
    are an anchor's top ``n_positives`` candidates with the same label and a different id. Each is paired with up to
    ``n_negatives`` top candidates of other labels that score within ``window`` times its own score, inclusive. Ties go
    to the smaller id. Anchors and positives without a negative are omitted, and empty input gives empty output.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Duplicate rows are
    deduplicated, but distinct rows that share an id are kept. Shorter vectors are zero-padded, and vectors large
    enough that a score might overflow 64 bits raise an error. Block and shard sizes do not affect the result.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= window[0] <= window[1]:
        raise ValueError(
            "the numbers of rows must be positive, and the window must rise from 0 or above"
        )
    anchors = stored(
        _prepare_labelled_vectors(anchors, steps).withColumn(
            "anchor", monotonically_increasing_id()
        )
    )
    candidates = stored(_prepare_labelled_vectors(candidates, steps))
    partition_sizes = (block_rows, shard_rows)

    label_bucket = pmod(xxhash64("label"), lit(anchors.count() // block_rows + 1))
    positives = stored(
        _search_shards(
            anchors,
            candidates,
            label_bucket,
            Meeting.find_positives,
            n_positives,
            *partition_sizes,
        )
    )
    anchors_with_windows = stored(_with_score_windows(anchors, positives, window))
    negatives = _search_shards(
        anchors_with_windows,
        candidates,
        lit(0),
        Meeting.find_negatives,
        n_negatives,
        *partition_sizes,
    )

    pairs = positives.join(
        anchors.select("anchor", col("vec_id").alias("anchor_id")), "anchor"
    ).selectExpr(
        "anchor",
        "position AS place",
        "anchor_id",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return pairs.join(negatives, ["anchor", "place"]).selectExpr(
        "anchor_id",
        "positive_id",
        "position AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
        "place AS positive_rank",
    )
