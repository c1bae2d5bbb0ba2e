import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from airskill.llm import queries
from airskill.llm.search import MTree, ShardedMTree, top_inner_products
from tests.building import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import large_table_planning, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


@settings(deadline=None, max_examples=150)
@given(
    st.integers(1, 200),
    st.integers(1, 6),
    st.sampled_from([1, 2, 50]),
    st.integers(1, 9),
    st.integers(0, 2**32),
)
def test_mtree_search_matches_brute_force_including_ties(
    n_rows, n_dims, max_abs_value, k, seed
):
    random = np.random.default_rng(seed)
    vectors, query_vectors = (
        random.integers(-max_abs_value, max_abs_value, (n, n_dims)).astype(float)
        for n in (n_rows, 4)
    )
    ids = random.permutation(n_rows)
    indices, scores = MTree(ids, vectors, leaf_entries=4).search(query_vectors, k)
    for query, top_indices, top_scores in zip(query_vectors, indices, scores):
        assert (
            list(zip(-top_scores, ids[top_indices]))[:n_rows]
            == sorted(zip(-(vectors @ query), ids))[:k]
        )


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    random = np.random.default_rng(0)
    vectors = np.repeat(random.normal(0, 30, (50, 8)), 200, axis=0) + random.normal(
        size=(10_000, 8)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = MTree(np.arange(10_000), vectors, leaf_entries=32)
    assert (
        tree.search(vectors[:1], 5)[0][0].tolist()
        == np.argsort(-(vectors @ vectors[0]))[:5].tolist()
    )
    assert tree.n_products < 1_000


def test_sharded_and_blocked_search_matches_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (400, 5)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = add_conflicting_columns(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())),
        "score",
        "shard",
        "query_id",
    )
    expected = []
    for query_id in range(0, 400, 10):
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )[:7]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        7,
        shard_rows=150,
        block_rows=16,
    )
    assert collect_sorted_rows(result_df) == expected


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in query_rows:
        scores = (
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


def test_search_on_clustered_vectors_prunes_most_shards_and_stays_exact(spark):
    random = np.random.default_rng(2)
    centroids = random.normal(size=(60, 32))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[random.integers(60, size=6000)] + random.normal(
        0, 15, (6000, 32)
    )
    rows = list(enumerate(vectors.round().tolist()))
    tree = ShardedMTree(table(spark, VECTOR_SCHEMA, rows), shard_rows=400)
    queries_df = table(spark, VECTOR_SCHEMA, rows[::100])
    initial_probes_df = tree.home_visits(queries_df)
    assert (
        tree.n_shards == 15
        and tree.further_visits(
            initial_probes_df, tree.visit(initial_probes_df, 5), 5
        ).count()
        < initial_probes_df.count()
    )
    assert collect_sorted_rows(tree.search(queries_df, 5)) == brute_force_top_k(
        rows, rows[::100], 5
    )


def test_handles_ragged_duplicate_and_zero_vectors_with_shards_smaller_than_k(spark):
    random = np.random.default_rng(3)
    distinct_rows = [
        (vec_id, random.integers(-2, 3, vec_id % 4).astype(float).tolist())
        for vec_id in range(24)
    ]
    rows = distinct_rows + distinct_rows[:9]
    query_rows = [*distinct_rows, (99, [1.0, -1.0, 2.0, 5.0])]
    with large_table_planning(spark):
        result_df = top_inner_products(
            table(spark, VECTOR_SCHEMA, query_rows),
            table(spark, VECTOR_SCHEMA, rows),
            8,
            shard_rows=6,
        )
        assert collect_sorted_rows(result_df) == brute_force_top_k(rows, query_rows, 8)


def test_exact_search_handles_invalid_ragged_and_duplicate_vectors(spark, tmp_path):
    invalid_rows = [
        (20, None),
        (40, [1.0, None]),
        (60, [float("nan")]),
        (80, [float("-inf")]),
        (None, [9.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
        (4, [1e6]),
    ]
    table(spark, VECTOR_SCHEMA, valid_rows + invalid_rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = collect_sorted_rows(queries.exact_search(spark, str(tmp_path)))
    assert actual == [
        (0, 1, 4, 4_096_000_000),
        (0, 2, 1, 2048),
        (0, 3, 1, 2048),
        (0, 4, 2, 0),
        (0, 5, 3, -64),
    ]


@pytest.mark.parametrize("component", [1e7, 1e30])
def test_exact_search_rejects_inner_products_that_would_lose_precision(
    spark, tmp_path, component
):
    table(spark, VECTOR_SCHEMA, [(0, [component])]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with pytest.raises(PySparkException, match="too large"):
        queries.exact_search(spark, str(tmp_path))


def test_handles_empty_inputs_and_self_matches_and_rejects_invalid_k(spark):
    single_row_df = table(spark, VECTOR_SCHEMA, [(1, [2.0])])
    empty_df = table(spark, VECTOR_SCHEMA)
    assert (
        top_inner_products(single_row_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, single_row_df, 3).isEmpty()
    )
    assert collect_sorted_rows(
        top_inner_products(single_row_df, single_row_df, 3, exclude_own_id=False)
    ) == [(1, 1, 1, 4.0)]
    with pytest.raises(ValueError, match="positive"):
        top_inner_products(single_row_df, single_row_df, 0)
