"""Exact top-k maximum inner product search using best-first traversal of M-trees (Ciaccia et al., VLDB 1997).

Candidates are augmented with one extra coordinate so that they all have the same norm. The largest inner product
then corresponds to the smallest Euclidean distance, so the triangle inequality applies.

The tree is distributed across the cluster. Its root page is broadcast, and the cells of its routing objects are
packed into bounded-size shards, keeping nearby cells together. Each shard has its own subtree. A query first searches
its home shard, that of its nearest routing object, and then only the shards that its k-th best score there cannot
prune. A visit is a (query, shard) pair, and each task processes one shard with one bounded block of its visits.
"""

import heapq
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from airskill.llm.execution import stored, with_arrow_columns
from airskill.llm.vectors import as_matrix, is_valid_vector
from airskill.operators.relational import lookup_join, top_k_per_key

SHARD_ROWS = 16384
BLOCK_ROWS = 8192
CELLS_PER_SHARD = 64
# Limits on the root page's routing objects and total values. A single routing object may exceed the value limit.
MAX_ROUTING_OBJECTS = 4096
MAX_ROOT_VALUES = 1 << 22
LEAF_ENTRIES = 128
ROUTING_ENTRIES = 16

_QUERIES_PER_TRAVERSAL = 1024
_ROUTING_BATCH_ROWS = 256
_MAX_TASKS = 1 << 20
# Relax bounds by this fraction of the norms so that rounding errors never prune a tie.
_TOLERANCE = 1e-6


def _augment_to_equal_norm(vectors: np.ndarray, squared_norm: float) -> np.ndarray:
    """Append a coordinate to each vector so that its squared norm equals ``squared_norm``."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(squared_norm - (vectors**2).sum(axis=1), 0))]
    )


def _distances_from_products(
    sq_norm_sums: np.ndarray | float, products: np.ndarray
) -> np.ndarray:
    """Compute pairwise Euclidean distances from each pair's summed squared norms and inner product."""
    return np.sqrt(np.maximum(sq_norm_sums - 2 * products, 0))


def _search_radius(sq_norm_sums: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return, as a column vector, the maximum distance at which a candidate can still match each query's score."""
    return (
        _distances_from_products(sq_norm_sums, scores)
        + _TOLERANCE * np.sqrt(sq_norm_sums)
    )[:, None]


class Page(NamedTuple):
    """An M-tree node with its objects, their distances to the parent object and, for internal nodes, their subtrees."""

    objects: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: list["Page"]


class MTree:
    """A bulk-loaded M-tree over the rows of ``vectors``. ``n_products`` counts the inner products computed by searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_entries: int = LEAF_ENTRIES
    ):
        self.ids = ids
        self.vectors = vectors
        self.leaf_entries = leaf_entries
        self.n_products = 0
        self.square = (vectors**2).sum(axis=1).max()
        self.lifted = _augment_to_equal_norm(vectors, self.square)
        self.random = np.random.default_rng(0)
        self.root = self._load(np.arange(len(ids)), np.zeros(len(ids)))

    def _load(self, rows: np.ndarray, parent_distances: np.ndarray) -> Page:
        if len(rows) <= self.leaf_entries:
            return Page(rows, parent_distances, np.zeros(len(rows)), [])
        n_routers = min(ROUTING_ENTRIES, len(rows), 2 * len(rows) // self.leaf_entries)
        routers = self.random.choice(len(rows), n_routers, replace=False)
        distances = _distances_from_products(
            2 * self.square, self.lifted[rows] @ self.lifted[rows[routers]].T
        )
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(rows):
            # Duplicate vectors all map to one routing object. Any split is valid, and an even one keeps the tree shallow.
            assignments[np.argsort(assignments, kind="stable")] = (
                np.arange(len(rows)) * n_routers // len(rows)
            )
        used_routers = np.unique(assignments)
        clusters = [
            (rows[assignments == router], distances[assignments == router, router])
            for router in used_routers
        ]
        radii = np.array([cluster_distances.max() for _, cluster_distances in clusters])
        children = [self._load(*cluster) for cluster in clusters]
        return Page(
            rows[routers[used_routers]],
            parent_distances[routers[used_routers]],
            radii,
            children,
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        min_scores: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top ``k``. Unfilled slots have a score of -inf.

        Queries traverse the tree as a batch. The page with the smallest lower bound is expanded next, and only for
        queries whose k-th best score it could still match. Each query skips its id in ``excluded_ids`` and any score
        below its threshold in ``min_scores``.
        """
        rows = np.zeros((len(queries), k), np.intp)
        scores = np.full((len(queries), k), -np.inf)
        sq_norm_sums = (queries**2).sum(axis=1) + self.square
        min_scores = (
            np.full(len(queries), -np.inf) if min_scores is None else min_scores
        )

        def get_radius(active: np.ndarray) -> np.ndarray:
            return _search_radius(
                sq_norm_sums[active], np.maximum(scores[active, -1], min_scores[active])
            )

        tiebreaker = itertools.count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self.root,
                np.arange(len(queries)),
                np.zeros(len(queries)),
            )
        ]
        while heap:
            _, _, page, active, dist_to_parent = heapq.heappop(heap)
            may_match = np.abs(
                dist_to_parent[:, None] - page.parent_distances
            ) - page.covering_radii <= get_radius(active)
            active, entries = active[may_match.any(axis=1)], np.flatnonzero(
                may_match.any(axis=0)
            )
            objects = page.objects[entries]
            products = queries[active] @ self.vectors[objects].T
            self.n_products += products.size
            if not page.children:
                if excluded_ids is not None:
                    products[excluded_ids[active, None] == self.ids[objects]] = -np.inf
                products[products < min_scores[active, None]] = -np.inf
                self._keep_best(rows, scores, active, objects, products)
                continue
            distances = _distances_from_products(sq_norm_sums[active, None], products)
            bounds = distances - page.covering_radii[entries]
            for entry, in_range, bound, distance in zip(
                entries, (bounds <= get_radius(active)).T, bounds.T, distances.T
            ):
                if in_range.any():
                    child_state = (
                        page.children[entry],
                        active[in_range],
                        distance[in_range],
                    )
                    heapq.heappush(
                        heap, (bound[in_range].min(), next(tiebreaker), *child_state)
                    )
        return rows, scores

    def _keep_best(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        active: np.ndarray,
        objects: np.ndarray,
        products: np.ndarray,
    ) -> None:
        hits = products >= np.maximum(scores[active, -1:], np.finfo(float).min)
        has_hits = hits.any(axis=1)
        if not has_hits.any():
            return
        active = active[has_hits]
        hits = hits[has_hits]
        products = products[has_hits]
        columns = np.argsort(~hits, axis=1, kind="stable")[:, : hits.sum(axis=1).max()]
        merged_rows = np.hstack([rows[active], objects[columns]])
        merged_scores = np.hstack(
            [scores[active], np.take_along_axis(products, columns, 1)]
        )
        top_k = np.lexsort((self.ids[merged_rows], -merged_scores))[:, : rows.shape[1]]
        rows[active] = np.take_along_axis(merged_rows, top_k, 1)
        scores[active] = np.take_along_axis(merged_scores, top_k, 1)


class RootPage(NamedTuple):
    """The top-level index over the shards, with each routing object's covering radius and its cell's shard range."""

    square: float
    routers: np.ndarray
    covering_radii: np.ndarray
    first_shards: np.ndarray
    last_shards: np.ndarray

    def open_shards(self, queries: np.ndarray, min_scores: np.ndarray) -> pa.ListArray:
        """For each query, return the shard ranges (``first`` to ``last``) that may reach its minimum score."""
        sq_norm_sums = (queries**2).sum(axis=1) + self.square
        bounds = (
            _distances_from_products(sq_norm_sums[:, None], queries @ self.routers.T)
            - self.covering_radii
        )
        query_indices, cells = np.nonzero(
            bounds <= _search_radius(sq_norm_sums, min_scores)
        )
        firsts = self.first_shards[cells]
        lasts = self.last_shards[cells]
        is_start = np.ones(len(cells), bool)
        is_start[1:] = (query_indices[1:] != query_indices[:-1]) | (
            firsts[1:] > lasts[:-1] + 1
        )
        shard_ranges = pa.StructArray.from_arrays(
            [firsts[is_start], lasts[np.roll(is_start, -1)]], ["first", "last"]
        )
        offsets = query_indices[is_start].searchsorted(np.arange(len(queries) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), shard_ranges)


def _nearest_neighbor_order(points: np.ndarray) -> list[int]:
    """Order equal-norm points by a greedy nearest-neighbor tour, which keeps clusters together."""
    order = [0]
    visited_penalty = np.zeros(len(points))
    for _ in points[1:]:
        visited_penalty[order[-1]] = -np.inf
        order.append(int((points @ points[order[-1]] + visited_penalty).argmax()))
    return order


def _iter_slices(n_rows: int, size: int = _ROUTING_BATCH_ROWS) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate the rest, recording the number of occurrences in ``count``."""
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    return (
        df.dropna(subset="vec_id")
        .filter(is_valid_vector(col("embedding")))
        .groupBy("vec_id", "embedding")
        .count()
    )


class ShardedMTree:
    """A distributed M-tree over a table of candidates, built once and reusable across searches.

    Cells are laid out contiguously and split into shards of about ``shard_rows`` rows, so a skewed cell spans more
    shards instead of producing a larger one. ``root`` is None if the candidates fit in one shard. Routing objects are
    sampled by hash, and their choice affects only performance.
    """

    def __init__(self, candidates: DataFrame, shard_rows: int = SHARD_ROWS):
        df = stored(_deduplicate_vectors(candidates))
        self.shard_rows = shard_rows
        self.root = None
        sq_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
        n_rows, dim, max_sq_norm = df.agg(
            count("*"), F.max(F.size("embedding")), F.max(sq_norm)
        ).first()
        self.n_shards = -(-n_rows // shard_rows)
        self.rows = df.withColumn("shard", lit(0).cast("long"))
        if self.n_shards > 1:
            self._branch(df, dim, max_sq_norm)

    def _branch(self, df: DataFrame, dim: int, max_sq_norm: float) -> None:
        n_routers = min(
            self.n_shards * CELLS_PER_SHARD,
            MAX_ROUTING_OBJECTS,
            max(MAX_ROOT_VALUES // (dim + 1), 1),
        )
        sample_df = df.orderBy(xxhash64("embedding", "vec_id")).limit(n_routers)
        sample = as_matrix(sample_df.toArrow()["embedding"], dim)
        routers = sample[
            _nearest_neighbor_order(_augment_to_equal_norm(sample, max_sq_norm))
        ]
        routers_bc = df.sparkSession.sparkContext.broadcast(
            _augment_to_equal_norm(routers, max_sq_norm)
        )

        def assign_cells(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            points = _augment_to_equal_norm(as_matrix(vectors, dim), max_sq_norm)
            cells = np.concatenate(
                [
                    (points[batch] @ routers_bc.value.T).argmax(axis=1)
                    for batch in _iter_slices(len(points))
                ]
            )
            return cells, np.linalg.norm(points - routers_bc.value[cells], axis=1)

        assigned = stored(
            with_arrow_columns(
                df, ["embedding"], assign_cells, "cell long, distance double"
            )
        )
        cell_stats = (
            assigned.groupBy("cell")
            .agg(count("*"), F.max("distance"))
            .toArrow()
            .sort_by("cell")
        )
        cells, sizes, radii = (column.to_numpy() for column in cell_stats.columns)
        starts = sizes.cumsum() - sizes
        shard_bounds = (
            starts // self.shard_rows,
            (starts + sizes - 1) // self.shard_rows,
        )
        self.root = df.sparkSession.sparkContext.broadcast(
            RootPage(max_sq_norm, routers[cells], radii, *shard_bounds)
        )
        self.cells = pa.table({"cell": cells, "start": starts, "size": sizes})
        self.rows = self._with_shard(assigned).select(self.rows.columns)

    def _with_shard(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column by hashing the rows of each ``cell`` evenly over that cell's range of positions."""
        position = col("start") + pmod(xxhash64("vec_id", "embedding"), col("size"))
        joined = df.join(broadcast(df.sparkSession.createDataFrame(self.cells)), "cell")
        return joined.select(
            *df.columns, floor(position / self.shard_rows).alias("shard")
        )

    def home_visits(self, queries: DataFrame) -> DataFrame:
        """Give each distinct query a unique ``query`` id, and the ``cell`` and a ``shard`` of its nearest routing object."""
        queries = _deduplicate_vectors(queries).drop("count")
        if self.root is None:
            visits = queries.withColumns(
                dict.fromkeys(["cell", "shard"], lit(0).cast("long"))
            )
        else:
            root = self.root
            cells = self.cells["cell"].to_numpy()

            def find_nearest_cells(vectors: pa.Array) -> list[np.ndarray]:
                matrix = as_matrix(vectors, root.value.routers.shape[1])
                nearest = [
                    (matrix[batch] @ root.value.routers.T).argmax(axis=1)
                    for batch in _iter_slices(len(matrix))
                ]
                return [cells[np.concatenate(nearest)]]

            visits = self._with_shard(
                with_arrow_columns(
                    queries, ["embedding"], find_nearest_cells, "cell long"
                )
            )
        return stored(
            visits.withColumns(
                {"query": monotonically_increasing_id(), "floor": lit(-np.inf)}
            )
        )

    def further_visits(
        self, home_visits: DataFrame, home_results: DataFrame, k: int
    ) -> DataFrame:
        """Return visits to the other shards that may match each query's ``k``-th best score in ``home_results``."""
        root = self.root

        def route_queries(vectors: pa.Array, min_scores: pa.Array) -> list[pa.Array]:
            matrix, min_scores = (
                as_matrix(vectors, root.value.routers.shape[1]),
                min_scores.to_numpy(),
            )
            return [
                pa.concat_arrays(
                    root.value.open_shards(matrix[batch], min_scores[batch])
                    for batch in _iter_slices(len(matrix))
                )
            ]

        kth_scores = home_results.groupBy("query").agg(
            when(count("*") >= k, F.min("score")).alias("kth")
        )
        bounded = home_visits.join(kth_scores, "query", "left").withColumn(
            "floor", coalesce("kth", "floor")
        )
        routed = with_arrow_columns(
            bounded,
            ["embedding", "floor"],
            route_queries,
            "open array<struct<first: long, last: long>>",
        )
        shard_ranges = stored(routed).select(
            *home_visits.columns, col("shard").alias("home"), inline("open")
        )
        visits = shard_ranges.withColumn("shard", explode(sequence("first", "last")))
        return visits.filter(col("shard") != col("home")).select(home_visits.columns)

    def visit(
        self,
        visits: DataFrame,
        k: int,
        exclude_own_id: bool = True,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return each visit's top ``k`` matches scoring at least its ``floor``. Shards without visits are not shuffled."""

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            results = [(*[np.empty(0, np.int64)] * 3, np.empty(0))]
            if block.num_rows and shard.num_rows:
                tree = MTree(shard["vec_id"].to_numpy(), as_matrix(shard["embedding"]))
                # Queries in the same cell expand mostly the same pages, so batch them together.
                counts, block = np.minimum(shard["count"].to_numpy(), k), block.sort_by(
                    "cell"
                )
                for batch in (
                    block[batch_slice]
                    for batch_slice in _iter_slices(
                        block.num_rows, _QUERIES_PER_TRAVERSAL
                    )
                ):
                    query_keys, ids, min_scores = (
                        batch[column].to_numpy()
                        for column in ("query", "vec_id", "floor")
                    )
                    vectors = as_matrix(batch["embedding"], tree.vectors.shape[1])
                    rows, scores = tree.search(
                        vectors, k, ids if exclude_own_id else None, min_scores
                    )
                    repeats = (counts[rows] * (scores > -np.inf)).ravel()
                    columns = (
                        np.repeat(query_keys, k),
                        np.repeat(ids, k),
                        tree.ids[rows],
                        scores,
                    )
                    results.append([np.repeat(column, repeats) for column in columns])
            return pa.table(
                list(map(np.concatenate, zip(*results))),
                ["query", "query_id", "vec_id", "score"],
            )

        block_counts = stored(
            visits.groupBy("shard").agg(ceil(count("*") / block_rows).alias("n_blocks"))
        )
        # Visits are small but compute-heavy, so set the partition count to stop Spark from coalescing blocks by size.
        n_tasks = min(
            2 * (block_counts.agg(F.sum("n_blocks")).first()[0] or 1), _MAX_TASKS
        )
        query_block = pmod(xxhash64("query"), "n_blocks")
        all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
        blocks, shards = (
            lookup_join(df, block_counts, ["shard"], "vec_id")
            .withColumn("block", block)
            .drop("n_blocks")
            .repartition(n_tasks, "shard", "block")
            .groupBy("shard", "block")
            for df, block in ((visits, query_block), (self.rows, all_blocks))
        )
        return blocks.cogroup(shards).applyInArrow(
            search_shard, "query long, query_id long, vec_id long, score double"
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_own_id: bool = True,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return the top ``k`` indexed candidates for each query. See :func:`top_inner_products` for details."""
        if k < 1:
            raise ValueError("k must be positive")
        home_visits = self.home_visits(queries)
        results = self.visit(home_visits, k, exclude_own_id, block_rows)
        if self.root is not None:
            results = stored(results)
            results = results.union(
                self.visit(
                    self.further_visits(home_visits, results, k),
                    k,
                    exclude_own_id,
                    block_rows,
                )
            )
        top_k = top_k_per_key(
            results.drop("query"), ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's ``k`` largest inner products.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by the smaller id. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate candidates are listed once per occurrence, while duplicate queries are deduplicated. Scores are doubles,
    which are exact for integers up to 2^53. The result is empty if either table is empty, and does not depend on
    shard or block sizes.
    """
    return ShardedMTree(candidates, shard_rows).search(
        queries, k, exclude_own_id, block_rows
    )
