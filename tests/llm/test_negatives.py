from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from airskill.llm import negatives, queries
from airskill.llm.negatives import BestHeap, mine_hard_negatives, strassen_multiply
from tests.building import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import large_table_planning, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"
COORDINATE_STRATEGY = st.integers(0, 23)


def brute_force_triplets(
    anchors: list[tuple],
    candidates: list[tuple],
    n_positives: int,
    n_negatives: int,
    window_percents: tuple,
) -> list:
    triplets = []
    for anchor_id, anchor_vector, anchor_label in anchors:
        ranked = sorted(
            (
                -sum(int(a) * int(b) for a, b in zip(anchor_vector, vector)),
                vec_id,
                label,
            )
            for vec_id, vector, label in candidates
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_rank, (positive_id, positive_score) in enumerate(
            positives[:n_positives], 1
        ):
            lower_bound, upper_bound = (
                percent * positive_score for percent in window_percents
            )
            hard_negatives = [
                (vec_id, -negated_score)
                for negated_score, vec_id, label in ranked
                if label != anchor_label
                and lower_bound <= -100 * negated_score <= upper_bound
            ]
            for negative_rank, (negative_id, negative_score) in enumerate(
                hard_negatives[:n_negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        negative_rank,
                        negative_id,
                        positive_score,
                        negative_score,
                        positive_rank,
                    )
                )
    return sorted(triplets)


@settings(deadline=None, max_examples=150)
@given(
    COORDINATE_STRATEGY,
    COORDINATE_STRATEGY,
    COORDINATE_STRATEGY,
    st.integers(2, 5),
    st.integers(0, 2**32),
)
def test_strassen_matches_matmul_for_any_shape(
    n_rows, inner_dim, n_columns, leaf_size, seed
):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(2**28), 2**28, shape)
        for shape in ((n_rows, inner_dim), (inner_dim, n_columns))
    )
    assert np.array_equal(strassen_multiply(left, right, leaf_size), left @ right)


def test_strassen_is_exact_when_intermediate_sums_overflow():
    left = np.diag([2**62 + 1] * 4)
    right = np.eye(4, dtype=np.int64)[::-1]
    assert np.array_equal(strassen_multiply(left, right, 1), left[:, ::-1])


@given(
    st.lists(st.lists(st.tuples(st.integers(-5, 5), st.integers(-3, 3)))),
    st.integers(1, 6),
)
def test_merged_heaps_return_global_top_k(partitions, k):
    expected = sorted(
        (row for partition in partitions for row in partition),
        key=lambda row: (-row[1], row[0]),
    )[:k]
    for merge_order in (partitions, partitions[::-1]):
        assert (
            reduce(
                BestHeap.merge,
                (BestHeap(k, partition) for partition in merge_order),
                BestHeap(k),
            ).rows()
            == expected
        )


@pytest.mark.parametrize(
    ("width", "spread", "percents"), [(3, 2, (80, 100)), (37, 10**8, (33, 150))]
)
def test_tiled_mining_matches_brute_force_with_ties_and_label_skew(
    spark, monkeypatch, width, spread, percents
):
    monkeypatch.setattr(negatives, "TILE_CANDIDATES", 41)
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread + 1, (360, width)).astype(float)
    labels = rng.integers(0, 40, 360)
    vectors[::4], labels[::3] = vectors[0], 0
    rows = list(zip(range(-100, 260), vectors.tolist(), labels.tolist()))
    embeddings_df = add_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows), "score", "anchor", "lane", "vector", "rank"
    )
    score_window = percents[0] / 100, percents[1] / 100
    with large_table_planning(spark):
        triplets_df = mine_hard_negatives(
            embeddings_df.filter("vec_id % 5 = 0"),
            embeddings_df,
            3,
            4,
            score_window,
            1,
            block_rows=30,
            shard_rows=90,
        )
        assert (
            collect_sorted_rows(triplets_df)
            == brute_force_triplets(rows[::5], rows, 3, 4, percents)
            != []
        )


def test_hard_negatives_query_handles_window_bounds_and_invalid_ragged_and_duplicate_rows(
    spark, tmp_path
):
    def make_row_with_score(vec_id: int | None, score: int, label: int | None) -> tuple:
        return vec_id, [score / 256], label

    anchors = [(0, [1 / 256, 0.0], 0)] * 2 + [
        make_row_with_score(100, 1, 5),
        make_row_with_score(200, 1, None),
    ]
    positives = [
        make_row_with_score(1, 101, 0),
        make_row_with_score(2, 0, 0),
        make_row_with_score(3, -10, 0),
    ]
    negative_candidates = [
        make_row_with_score(4, 102, 1),
        make_row_with_score(7, 101, 1),
        make_row_with_score(6, 80, 1),
        (8, [], 1),
        make_row_with_score(9, -9, 1),
    ]
    negative_candidates += [make_row_with_score(5, 81, 1)] * 2
    invalid_rows = [
        make_row_with_score(10, 90, None),
        make_row_with_score(None, 90, 1),
        (11, None, 1),
        (12, [0.35, None], 1),
        (13, [np.nan], 1),
    ]
    table(
        spark, VECTOR_SCHEMA, anchors + positives + negative_candidates + invalid_rows
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = collect_sorted_rows(queries.hard_negatives(spark, str(tmp_path)))
    assert actual == [
        (0, 1, 1, 7, 101, 101, 1),
        (0, 1, 2, 5, 101, 81, 1),
        (0, 2, 1, 8, 0, 0, 2),
    ]


def test_handles_empty_input_and_rejects_score_overflow_and_invalid_window(spark):
    overflow_df = table(spark, VECTOR_SCHEMA, [(1, [2.0**32], 0), (2, [2.0**32], 0)])
    empty_df = table(spark, VECTOR_SCHEMA)
    assert (
        mine_hard_negatives(overflow_df, empty_df).isEmpty()
        and mine_hard_negatives(empty_df, overflow_df).isEmpty()
    )
    with pytest.raises(PySparkException, match="too large"):
        mine_hard_negatives(overflow_df, overflow_df, steps=1)
    with pytest.raises(ValueError, match="window"):
        mine_hard_negatives(overflow_df, overflow_df, window=(1.0, 0.8))


def test_hard_negatives_query_plan_has_no_nested_loop_or_cartesian_join(
    spark, data_root
):
    plan = (
        queries.hard_negatives(spark, f"{data_root}/sf0.001")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan
